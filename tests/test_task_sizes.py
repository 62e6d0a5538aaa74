"""Tests that task count scales with input while task size stays bounded, regardless of shuffle partition settings."""

import re

import pytest
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from labeltrail.operators import audit, intervals, scans
from labeltrail.operators.attribution import enrich_intervals
from labeltrail.operators.history_checks import find_interval_anomalies
from tests.builders import make_source_df, make_history

ROWS_PER_TASK = 50_000


@pytest.fixture(scope="module")
def narrow_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.labeltrail.taskRows", str(ROWS_PER_TASK))
    return session


def make_undated_inserts(spark, num_transfers):
    """Build a synthetic change log with one undated label insert per transfer."""
    event_df = make_source_df(spark, "change_log", make_history(1, "I A@?")).drop(
        "id", "entity_id"
    )
    return (
        spark.range(num_transfers)
        .withColumn("entity_id", col("id").cast("string"))
        .crossJoin(broadcast(event_df))
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("count", [150_000, 300_000])
def test_strict_histories_have_bounded_task_size(narrow_spark, count):
    sizes = get_partition_sizes(
        intervals.strict_histories(make_undated_inserts(narrow_spark, count))
    )
    assert sum(sizes) == count and max(sizes) < 1.2 * ROWS_PER_TASK


def test_group_above_task_row_limit_is_sliced_even_below_average_partition_size(
    narrow_spark,
):
    input_df = narrow_spark.range(400_000).selectExpr(
        "id", "if(id < 150000, 0, id) AS key"
    )
    flagged_df = scans.by_group(
        input_df,
        ["key"],
        ["id"],
        lambda df, scan: df.withColumn(
            "sliced", lit(isinstance(scan, scans.SlicedScan))
        ),
    )
    assert flagged_df.filter("sliced").groupBy("key").count().collect() == [
        (0, 150_000)
    ]


def test_lifecycle_aggregation_has_bounded_task_size(narrow_spark, capsys):
    evidence_df = narrow_spark.range(5 * ROWS_PER_TASK).selectExpr(
        "string(id div 2) AS label_lifecycle_key",
        "string(id) AS label_value_interval_key",
        "string(id % 2) AS reconstruction_status",
        "'ANY' AS case_attribution_status",
        "id < 3 AS is_currently_active",
        "id AS label_id",
        "id AS candidate_origin_case_id",
    )
    report_df = audit.validation_report(evidence_df)
    counts = {
        row.status: (row.row_count, row.lifecycle_count) for row in report_df.collect()
    }
    assert (counts["TOTAL"], counts[audit.MULTIPLE_ACTIVE]) == (
        (250_000, 125_000),
        (2, 1),
    )
    report_df.explain()
    assert re.search(
        r"hashpartitioning\(label_lifecycle_key#\d+, 5\)", capsys.readouterr().out
    )


def test_interval_label_id_join_has_bounded_task_size(narrow_spark):
    keyed_df = narrow_spark.range(4 * ROWS_PER_TASK).withColumn(
        "label_lifecycle_key", col("id").cast("string")
    )
    histories_df = keyed_df.withColumn(
        "label_value_active_to", lit(None).cast("timestamp_ntz")
    )
    enriched_df = enrich_intervals(
        histories_df,
        keyed_df.selectExpr("label_lifecycle_key", "array(id) AS label_ids"),
    )
    sizes = get_partition_sizes(enriched_df.filter("coalesce(label_id - id, 1) = 0"))
    assert sum(sizes) == 4 * ROWS_PER_TASK and max(sizes) < 1.2 * ROWS_PER_TASK


def test_lenient_interval_deduplication_and_anomaly_checks_have_bounded_task_size(
    narrow_spark,
):
    lenient_df = intervals.lenient_intervals(
        make_undated_inserts(narrow_spark, 200_000)
    )
    for df in (
        intervals.distinct_intervals(lenient_df),
        find_interval_anomalies(lenient_df),
    ):
        sizes = get_partition_sizes(df)
        assert sum(sizes) == 200_000 and max(sizes) < 1.2 * ROWS_PER_TASK
