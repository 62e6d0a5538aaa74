"""Rank candidate origin cases for labels that the same-day rule cannot attribute.

The model is fitted on the rule's own results for all labels. It uses two signals: the lag between label
creation and case association, and whether the case is the unambiguous origin of other labels created that day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.functions.times import calendar_days_between
from labeltrail.operators import scans
from labeltrail.operators.attribution import filter_not_deleted
from labeltrail.operators.joins import lookup
from labeltrail.operators.scans import Scan, by_group
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import INSERT, OTHER_DAYS_ONLY, MULTIPLE_SAME_DAY_CASES

# Without other evidence, a case associated this long before or after label creation has even odds.
EVEN_ODDS_SECONDS = 86_400

# Default distance for associations with no timestamp; exceeds the gap between any two timestamps.
UNDATED_SECONDS = 10**14


def _get_candidate_cases(label_ids: DataFrame, case_bridge: DataFrame) -> DataFrame:
    """Return one row per observed lifecycle and case, keeping the association closest to label creation."""
    lag = (col("created_at") - col("lifecycle_created_at")).cast("bigint")
    is_other_day = ~calendar_days_between(
        "lifecycle_created_at", "created_at"
    ).eqNullSafe(0)
    sort_key = struct(
        *alias_columns(
            other_day=is_other_day,
            undated=lag.isNull(),
            distance=F.abs(lag),
            lag_seconds=lag,
        ),
        "created_at",
    )
    return (
        label_ids.filter(col("origin_event_type") == INSERT)
        .join(
            filter_not_deleted(case_bridge).filter(col("dd_case_id").isNotNull()),
            "label_id",
        )
        .groupBy(
            "label_lifecycle_key",
            to_date("lifecycle_created_at").alias("created_on"),
            "dd_case_id",
        )
        .agg(F.min(sort_key).alias("closest"))
        .select("*", "closest.*")
        .drop("closest")
    )


def _add_same_day_counts(candidates: DataFrame) -> DataFrame:
    """Add the lifecycle's same-day case count and the number of that day's other labels unambiguously attributed to the case."""
    is_same_day = ~col("other_day")
    same_day_counts = candidates.groupBy("label_lifecycle_key").agg(
        count_if(is_same_day).alias("same_day_cases")
    )
    with_counts = lookup(candidates, same_day_counts, ["label_lifecycle_key"])
    is_unambiguous = is_same_day & (col("same_day_cases") == 1)
    origin_counts = with_counts.groupBy("dd_case_id", "created_on").agg(
        count_if(is_unambiguous).alias("clear_origins")
    )
    derived_cols = {
        "is_clear": is_unambiguous,
        "sibling_origin_count": col("clear_origins") - is_unambiguous.cast("int"),
    }
    return lookup(with_counts, origin_counts, ["dd_case_id", "created_on"]).withColumns(
        derived_cols
    )


def _origin_odds(candidates: DataFrame) -> Column:
    """Return each candidate's odds of being the origin, estimated from averages and so independent of table size.

    The odds are flat within the typical lag of unambiguous origins and decay inversely with distance
    beyond it. Sibling evidence multiplies them by its likelihood ratio for unambiguous origins.
    """
    is_unambiguous = col("is_clear")
    is_other_day = col("other_day")
    has_siblings = col("sibling_origin_count") > 0

    def smoothed_sibling_rate(condition: Column) -> Column:
        return (count_if(condition & has_siblings) + 1) / (count_if(condition) + 2)

    mean_log_lag = coalesce(avg(when(is_unambiguous, log1p("distance"))), lit(0.0))
    typical_lag, origin_rate, other_day_rate = candidates.agg(
        exp(mean_log_lag),
        smoothed_sibling_rate(is_unambiguous),
        smoothed_sibling_rate(is_other_day),
    ).first()
    proximity_odds = (typical_lag + EVEN_ODDS_SECONDS) / (
        typical_lag + coalesce("distance", lit(UNDATED_SECONDS))
    )
    return proximity_odds * when(
        has_siblings, max(origin_rate / other_day_rate, 1.0)
    ).otherwise(1.0)


def rank_origin_cases(label_ids: DataFrame, case_bridge: DataFrame) -> DataFrame:
    """Rank all cases of each lifecycle with zero or multiple same-day cases, most likely origin first.

    A lifecycle's ``origin_probability`` values sum to less than 1; the remainder is the probability
    that the label originated in none of its cases.
    """
    candidates = stage(
        _add_same_day_counts(stage(_get_candidate_cases(label_ids, case_bridge)))
    )
    unresolved_df = candidates.filter(col("same_day_cases") != 1).withColumn(
        "odds", _origin_odds(candidates)
    )

    def add_rank_and_total_odds(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.totals(
            scan.running(df, origin_rank=scans.count()), all_odds=F.sum("odds")
        )

    ranked_df = by_group(
        unresolved_df.withColumn("doubt", -col("odds")),
        ["label_lifecycle_key"],
        ["doubt", "distance", "dd_case_id"],
        add_rank_and_total_odds,
    )
    status = when(col("same_day_cases") > 1, MULTIPLE_SAME_DAY_CASES).otherwise(
        OTHER_DAYS_ONLY
    )
    return ranked_df.select(
        "label_lifecycle_key",
        status.alias("case_attribution_status"),
        "dd_case_id",
        col("created_at").alias("associated_at"),
        "lag_seconds",
        "sibling_origin_count",
        (col("odds") / (1 + col("all_odds"))).alias("origin_probability"),
        "origin_rank",
    )
