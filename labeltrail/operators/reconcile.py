"""Reconciliation of two SAR value metrics, per movement and in total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, get, lit, when

from labeltrail.functions.money import TOTAL_TYPE, percent, sum_amount
from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.functions.times import in_time_range
from labeltrail.operators.fact import action_fact, is_supporting_link
from labeltrail.operators.linking import has_alert_type
from labeltrail.operators.routes import filter_eligible_rows
from labeltrail.parameters import MaturePeriod
from labeltrail.vocabulary import BOTH, CURRENT_ONLY, PROPOSED_ONLY, TOTAL

# Reasons a movement is missing from the fact table, indexed by the number of checks it passed.
MISSING_REASONS = (
    "NOT_ELIGIBLE",
    "NO_LABEL",
    "NO_CASE",
    "RULES_NOT_MET",
    "OUTSIDE_PERIOD",
)


def filter_mature_period(df: DataFrame, period: MaturePeriod) -> DataFrame:
    """Filter to rows whose payment completed in the mature period."""
    return df.filter(
        in_time_range(col("action_completed_at_timestamp"), period.start, period.cutoff)
    )


def filter_counted_by_incumbent(incumbent: DataFrame) -> DataFrame:
    """Filter to rows that the incumbent metric counts, based on its own delay flag and alert type."""
    return incumbent.filter(col("included_in_90d_sar_vol_kri") & has_alert_type())


def reconcile(
    current: DataFrame, proposed: DataFrame, period: MaturePeriod
) -> DataFrame:
    """Return one row per movement found on either side in the period, with each side's maximum amount.

    Current rows with a null ID cannot be identified as current, so they are grouped together under
    ``PROPOSED_ONLY``.
    """
    movement_id = col("money_movement_id")

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        return filter_mature_period(df, period).select(
            movement_id.cast("string"),
            col("action_amount_gbp").alias(f"{side}_value_gbp"),
            lit(True).alias(side),
        )

    in_current = F.max("current") & movement_id.isNotNull()
    in_proposed = F.max("proposed")
    bucket = when(
        in_current, when(in_proposed, BOTH).otherwise(CURRENT_ONLY)
    ).otherwise(PROPOSED_ONLY)
    return (
        union_by_name(
            prepare_side(current, "current"), prepare_side(proposed, "proposed")
        )
        .groupBy(movement_id)
        .agg(
            *alias_columns(
                current_value_gbp=F.max("current_value_gbp"),
                proposed_value_gbp=F.max("proposed_value_gbp"),
                comparison_bucket=bucket,
            )
        )
    )


def compare_values(reconciliation: DataFrame) -> DataFrame:
    """Return the movement count, both values and their change per non-empty bucket, plus a total row."""
    # A single global aggregate yields the total row even when the input is empty.
    bucket_conditions = {
        name: col("comparison_bucket") == name
        for name in (BOTH, CURRENT_ONLY, PROPOSED_ONLY)
    }
    summary_rows = [
        {
            "comparison_bucket": name,
            "money_movement_count": count_if(in_bucket),
            **{
                value_column: when(
                    bool_or(in_bucket), sum_amount(when(in_bucket, col(value_column)))
                )
                for value_column in ("current_value_gbp", "proposed_value_gbp")
            },
        }
        for name, in_bucket in (bucket_conditions | {TOTAL: lit(True)}).items()
    ]
    current_value = col("current_value_gbp")
    change = (col("proposed_value_gbp") - current_value).cast(TOTAL_TYPE)
    change_pct = (
        when(current_value == 0, 0)
        .otherwise(percent(change, current_value, places=4))
        .cast("decimal(28,4)")
    )
    return (
        reconciliation.select(explode_rows(summary_rows))
        .filter((col("money_movement_count") > 0) | (col("comparison_bucket") == TOTAL))
        .withColumns({"value_change_gbp": change, "value_change_pct": change_pct})
        .orderBy("comparison_bucket")
    )


def explain_gaps(
    incumbent: DataFrame,
    movements: DataFrame,
    attempted_links: DataFrame,
    period: MaturePeriod,
) -> DataFrame:
    """Return each movement that differs between the incumbent metric and the fact table, with the reason.

    ``attempted_links`` holds the labelled payments left-joined to their cases, and is read twice.
    """
    movement_id = col("money_movement_id").cast("string")
    checks_passed = (
        when(is_supporting_link(), 4)
        .when(col("case_id_inv").isNotNull(), 3)
        .otherwise(2)
    )
    check_results = (
        union_by_name(
            filter_eligible_rows(movements).select(
                movement_id, lit(1).alias("cleared")
            ),
            attempted_links.select(movement_id, checks_passed.alias("cleared")),
            incumbent.select(
                movement_id,
                lit(0).alias("cleared"),
                lit(True).alias("known_to_incumbent"),
            ),
        )
        .groupBy("money_movement_id")
        .agg(
            *alias_columns(
                cleared=F.max("cleared"), known_to_incumbent=F.max("known_to_incumbent")
            )
        )
    )
    bucket = col("comparison_bucket")
    reason = (
        when(bucket == BOTH, "AMOUNT_DIFFERS")
        .when(bucket == CURRENT_ONLY, get(lit(list(MISSING_REASONS)), "cleared"))
        .when(col("known_to_incumbent"), "FILTERED_BY_INCUMBENT")
        .otherwise("UNKNOWN_TO_INCUMBENT")
    )
    reconciliation = reconcile(
        filter_counted_by_incumbent(incumbent), action_fact(attempted_links), period
    )
    mismatches = reconciliation.filter(
        (bucket != BOTH)
        | ~col("current_value_gbp").eqNullSafe(col("proposed_value_gbp"))
    )
    return mismatches.join(check_results, "money_movement_id").select(
        *reconciliation.columns, reason.alias("reason")
    )
