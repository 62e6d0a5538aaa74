"""Hot key detection and salting for skewed data."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from labeltrail.sources.scratch import stage
from labeltrail.sources.sizes import is_small

logger = logging.getLogger(__name__)

HOT_ROWS_SETTING = "spark.labeltrail.hotKeyRows"

# Below this row count, processing a key in one task is faster than splitting it.
MIN_HOT_ROWS = 100_000

# Expected sample size for the smallest hot key, enough to estimate its row count to within a few percent.
PROBE_ROWS_PER_HOT_KEY = 1_000
MIN_HOT_KEY_CAPACITY = 1_000

# Salt buckets are hash-partitioned across tasks, so using several per task balances the load.
SALT_BUCKETS_PER_TASK = 4

# A task that chains several sorts and aggregations uses about 1 kB per row, far more than the shuffled size.
TASK_ROWS_SETTING = "spark.labeltrail.taskRows"
DEFAULT_TASK_ROWS = 200_000

# Beyond this many tasks, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_TASKS = 20_000


class KeyStats(NamedTuple):
    """A table's hot key hashes and its estimated total and hot row counts. Empty and zero for a small table."""

    hot: list[int]
    row_count: int = 0
    hot_row_count: int = 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets that a hot key's rows are split into."""
    return SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """How many tasks it takes for each to get no more than ``spark.labeltrail.taskRows`` of that many rows."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return min(
        math.ceil(row_count / rows_per_task),
        max(MAX_TASKS, get_shuffle_partitions(spark)),
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to limit task size.

    By default, Spark uses no more tasks than the session's shuffle partitions, and coalesces
    them by compressed size.
    """
    spark = df.sparkSession
    if (task_count := estimate_task_count(spark, row_count)) <= 1:
        return df.repartition(*keys)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(max(task_count, min_partitions), *keys)


def estimate_key_stats(df: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Estimate the row count and find the hot keys, which have more rows than the average task.

    There cannot be more such keys than tasks. ``spark.labeltrail.hotKeyRows`` sets a fixed
    threshold instead. The estimate only affects partitioning, never query results, so a random
    sample of the key columns is enough.
    """
    if is_small(df):
        return KeyStats([])
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    fixed_threshold = spark.conf.get(HOT_ROWS_SETTING, None)
    min_rows = int(fixed_threshold or MIN_HOT_ROWS)
    fraction = PROBE_ROWS_PER_HOT_KEY / max(min_rows, PROBE_ROWS_PER_HOT_KEY)
    sampled_keys = (
        df.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    )
    key_counts = (
        sampled_keys.rollup("key")
        .agg(count("*").alias("size"))
        .filter(col("size") > min_rows * fraction)
    )
    top_counts = key_counts.orderBy(desc("size"), asc_nulls_first("key")).take(
        1 + max(MIN_HOT_KEY_CAPACITY, shuffle_partitions)
    )
    # The first row is the rollup's grand total.
    sample_size = top_counts[0].size if top_counts else 0
    row_count = round(sample_size / fraction)
    task_count = max(shuffle_partitions, estimate_task_count(spark, row_count))
    hot_key_counts = [
        row
        for row in top_counts[1:]
        if fixed_threshold or row.size * task_count > sample_size
    ]
    logger.info("found %d hot values of (%s)", len(hot_key_counts), ", ".join(keys))
    return KeyStats(
        [row.key for row in hot_key_counts],
        row_count,
        round(sum(row.size for row in hot_key_counts) / fraction),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys detected by ``estimate_key_stats``."""
    return estimate_key_stats(df, keys).hot


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], more_than: int
) -> DataFrame | None:
    """Return a staged table of the keys whose row count exceeds ``more_than``, or ``None`` if there are none.

    Use this when cost grows superlinearly with a key's row count. Such keys need not be hot and their number
    is unbounded, so they are joined rather than collected. ``shares`` is the number of salt buckets for each key.
    ``spark.labeltrail.hotKeyRows`` overrides the threshold.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_ROWS_SETTING, None) or more_than)
    key_counts = df.groupBy(*keys).count().filter(col("count") > threshold)
    salt_count = least(
        ceil(SALT_BUCKETS_PER_TASK * col("count") / threshold),
        lit(get_salt_bucket_count(spark)),
    ).cast("int")
    return (
        None
        if key_counts.isEmpty()
        else stage(key_counts.select(*keys, salt_count.alias("shares")))
    )


def is_hot_key(keys: Sequence[str], hot_hashes: Sequence[int]) -> Column:
    """Return whether the row's key hash is in ``hot_hashes``, as returned by ``find_hot_keys``."""
    # A SQL string passes thousands of literals in one JVM call instead of one call each.
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value:d}L" for value in hot_hashes)
    return (
        expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hot_hashes else lit(False)
    )


def assign_salt(
    spark: SparkSession, is_hot_row: Column, salt_columns: Sequence[str]
) -> Column:
    """Return a salt for the large side of a join that spreads a hot key's rows across tasks."""
    return when(
        is_hot_row, pmod(F.hash(*salt_columns), lit(get_salt_bucket_count(spark)))
    ).otherwise(0)


def explode_salts(spark: SparkSession, is_hot_row: Column) -> Column:
    """Return a generator that replicates hot rows on the small side of a join for each ``assign_salt`` value."""
    return explode(
        sequence(
            lit(0), when(is_hot_row, get_salt_bucket_count(spark) - 1).otherwise(0)
        )
    )
