"""Approximate aggregates from fixed-size, mergeable sketches, for queries too costly to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from labeltrail.functions.rows import explode_rows, alias_columns
from labeltrail.functions.times import month_start

# 2^14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Tracking this many values keeps the frequent-items sketch's count error under 0.05% of the rows.
MAX_TRACKED_VALUES = 6_000
SKETCH_MERGE_GROUPS = 256
LOG_KEY_COLUMNS = ("owner_entity_id", "actor", "label")


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Return one row per month, with HyperLogLog sketches of the owners and transactions in its events."""
    # Hash the values first because the sketch ignores empty strings.
    owner_hash = when(col("owner_entity_id").isNotNull(), xxhash64("owner_entity_id"))
    transaction_hash = when(
        col("entity_id").isNotNull(), xxhash64("entity_type", "entity_id")
    )
    return (
        events.filter(col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month"))
        .agg(
            hll_sketch_agg(owner_hash, DISTINCT_SKETCH_BITS).alias("owners"),
            hll_sketch_agg(transaction_hash, DISTINCT_SKETCH_BITS).alias(
                "transactions"
            ),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owners and transactions per month, per year and overall by merging the monthly sketches."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("ALL")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            hll_sketch_estimate(hll_union_agg("owners")).alias("owner_estimate"),
            hll_sketch_estimate(hll_union_agg("transactions")).alias(
                "transaction_estimate"
            ),
        )
    )


def estimate_delay_quantiles(labelled_payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 days from payment to first label, by transaction type and month."""
    quantiles = percentile_approx(
        "days", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    month = month_start("action_completed_at_timestamp").alias("completion_month")
    return (
        labelled_payments.filter(col("action_to_label_days").isNotNull())
        .groupBy("entity_type", month, "money_movement_id")
        .agg(F.min("action_to_label_days").alias("days"))
        .groupBy("entity_type", "completion_month")
        .agg(
            count("*").alias("movement_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str] = LOG_KEY_COLUMNS, min_share: float = 0.005
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of the rows, with estimated counts, in one pass.

    The threshold is lowered by 10% to allow for sketch error, so values just below it may be included.
    Per-task sketches are merged in two stages, so that no single task receives all of them.
    """
    threshold = 0.9 * min_share
    max_tracked = lit(MAX_TRACKED_VALUES)
    top_k = lit(math.ceil(2 / threshold))
    partial_sketches = df.groupBy(
        (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("row_count"),
        *[
            call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
            for name in columns
        ],
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        partial_sketches.select(
            "row_count",
            explode_rows(
                {"column_name": name, "sketch": col(name)} for name in columns
            ),
        )
        .groupBy("column_name")
        .agg(*alias_columns(row_count=F.sum("row_count"), sketch=merged_sketch))
        .select(
            "row_count",
            "column_name",
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
        )
        .filter(
            col("item").isNotNull() & (col("count") >= threshold * col("row_count"))
        )
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("row_estimate"),
        )
    )
