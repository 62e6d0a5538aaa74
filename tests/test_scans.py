"""Tests for running aggregates, checked against a pure Python reference, and for hot key skew handling."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    uuid,
    when,
)

from labeltrail.operators import scans
from labeltrail.operators.joins import lookup, semi_join
from labeltrail.operators.skew import (
    explode_salts,
    find_hot_keys,
    is_hot_key,
    assign_salt,
)
from labeltrail.sources.scratch import stage
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 60 + [f"lone {i}" for i in range(20)]
    return [
        {
            "key": key,
            "time": rng.choice([None, *range(30)]),
            "serial": serial,
            "lane": rng.choice(["a", "b", None]),
            "value": rng.choice([None, None, *range(-5, 9)]),
        }
        for serial, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    ("within", "backward"), [([], False), (["lane"], False), (["lane"], True)]
)
def test_running_aggregates(either_spark, rows, within, backward):
    value = col("value")
    aggs = {
        "rows": scans.count(),
        "total": scans.total(value),
        "low": scans.running_min(value),
        "earlier_high": scans.running_max(value).before(),
        "previous": scans.Lag(value),
    }

    def add_aggregates(df, scan):
        return scan.totals(
            scan.running(df, within=within, backward=backward, **aggs), size=count("*")
        )

    input_df = either_spark.createDataFrame(pa.Table.from_pylist(rows))
    result_df = scans.by_group(input_df, ["key"], ["time", "serial"], add_aggregates)
    expected = []
    values_by_group = {}
    group_sizes = Counter(row["key"] for row in rows)
    for row in sorted(
        rows,
        key=lambda row: (row["time"] is None, row["time"] or 0, row["serial"]),
        reverse=backward,
    ):
        values = values_by_group.setdefault(
            (row["key"], *[row[name] for name in within]), []
        )
        previous = values[-1] if values else None
        preceding = [x for x in values if x is not None]
        values.append(row["value"])
        non_null = [x for x in values if x is not None]
        stats = (
            len(values),
            sum(non_null) if non_null else None,
            min(non_null, default=None),
            max(preceding, default=None),
        )
        expected.append((row["serial"], *stats, previous, group_sizes[row["key"]]))
    assert_same_rows(result_df.select("serial", *aggs, "size").collect(), expected)


def test_tied_rows_share_dense_rank_across_slices(either_spark, rows):
    input_df = either_spark.createDataFrame(pa.Table.from_pylist(rows))
    result_df = scans.by_group(
        input_df, ["key"], ["lane"], lambda df, scan: scan.dense_rank(df, "rank")
    )
    keys = {row["key"] for row in rows}
    lanes_by_key = {
        key: sorted({row["lane"] or "z" for row in rows if row["key"] == key})
        for key in keys
    }
    expected = [
        (row["serial"], lanes_by_key[row["key"]].index(row["lane"] or "z") + 1)
        for row in rows
    ]
    assert_same_rows(result_df.select("serial", "rank").collect(), expected)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 900,000 skewed rows, a third with a null key, in a session with 16 uncoalesced shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(900_000, numPartitions=12).select(
        when(col("id") % 3 > 0, col("id") % 999).alias("key")
    )


def largest_task_fraction(df):
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_only_keys_above_skew_threshold_are_hot(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert lopsided.filter(is_hot_key(["key"], hot_keys)).distinct().collect() == [
        (None,)
    ]
    assert find_hot_keys(lopsided.dropna(), ["key"]) == []


def test_scan_splits_hot_group_across_tasks(lopsided):
    numbered_df = scans.by_group(
        lopsided,
        ["key"],
        ["key"],
        lambda df, scan: scan.running(df, place=scans.count()),
    )
    assert (
        largest_task_fraction(
            numbered_df.filter("place > 0").withColumn("task", spark_partition_id())
        )
        < 0.15
    )
    assert numbered_df.filter("key IS NULL").select(
        count_distinct("place"), F.max("place")
    ).first() == (300_000, 300_000)


def test_aqe_splits_skewed_lookup_against_aggregate_on_join_key(lopsided):
    wide_df = lopsided.withColumn("payload", uuid())
    joined_df = lookup(wide_df, lopsided.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    sizes = (
        joined_df.groupBy("key", "task")
        .agg(count("count").alias("rows"), F.max("payload"))
        .collect()
    )
    assert sum(row.rows for row in sizes) == 900_000
    assert max(row.rows for row in sizes) < 100_000


def test_salting_distributes_hot_key_without_duplicating_rows(lopsided):
    spark = lopsided.sparkSession
    is_hot = isnull("key")
    numbered_df = lopsided.withColumn("serial", monotonically_increasing_id())
    large_df = numbered_df.withColumn("salt", assign_salt(spark, is_hot, ["serial"]))
    small_df = lopsided.distinct().withColumn("salt", explode_salts(spark, is_hot))
    joined_df = lookup(large_df, small_df, ["key", "salt"]).withColumn(
        "task", spark_partition_id()
    )
    assert joined_df.count() == 900_000
    assert largest_task_fraction(joined_df) < 0.15


def test_bloom_filter_semi_join_keeps_all_matching_rows(splitting_spark):
    df = splitting_spark.range(20_000).select(
        nullif(col("id") % 5_000, lit(7)).alias("key")
    )
    matched_df = semi_join(df, df.filter("key % 7 = 1 OR key IS NULL"), ["key"])
    assert Counter(row.key for row in matched_df.collect()) == dict.fromkeys(
        [None, *range(1, 5_000, 7)], 4
    )


def test_highly_compressible_hot_key_is_detected_and_sliced(spark):
    duplicates_df = stage(
        spark.range(2_000_000, numPartitions=8).selectExpr("'hot' AS key", "7 AS id")
    )
    assert len(find_hot_keys(duplicates_df, ["key"])) == 1

    def add_row_number(df, scan):
        return scan.running(df, place=scans.count()).withColumn(
            "task", spark_partition_id()
        )

    task_stats = (
        scans.by_group(duplicates_df, ["key"], ["id"], add_row_number)
        .groupBy("task")
        .agg(count("*"), F.max("place"))
        .collect()
    )
    assert max(size for _, size, _ in task_stats) <= 1_500_000
    assert max(max_row_number for _, _, max_row_number in task_stats) == 2_000_000
