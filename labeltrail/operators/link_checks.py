"""Data quality checks for linking labels to payments and cases: funnel drop-off, mismatches and near misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, lit, struct, when

from labeltrail.functions.money import TOTAL_TYPE, safe_divide, sum_amount
from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.operators import scans
from labeltrail.operators.fact import FACT_MAX_COLUMNS, action_fact, is_supporting_link
from labeltrail.operators.joins import skew_aware_left_join
from labeltrail.operators.linking import HotOwners, flag_label_delay, count_case_links
from labeltrail.operators.routes import ROUTE_KEY_COLUMNS, with_route_key
from labeltrail.operators.scans import Scan, by_group
from labeltrail.sources.scratch import stage_if_large
from labeltrail.vocabulary import FRAUD_LABEL_GROUP

# An interval's outcome, indexed by the number of funnel checks it passes.
FUNNEL_OUTCOMES = (
    "FRAUD_EXCLUDED",
    "NO_ROUTE",
    "NO_ELIGIBLE_MOVEMENT",
    "NO_CASE_IN_INTERVAL",
    "OUTSIDE_90_DAYS",
    "NO_ALERT_TYPE",
    "COUNTED",
)


def build_linkage_funnel(
    intervals: DataFrame,
    routed_payments: DataFrame,
    cases: DataFrame,
    hot_owners: HotOwners = HotOwners(),
) -> DataFrame:
    """Count distinct intervals by entity type and outcome: included in SAR value, or the step where they dropped out.

    ``routed_payments`` contains all routes, left-joined to their eligible payments.
    """
    is_fraud = col("typology_group_raw").eqNullSafe(FRAUD_LABEL_GROUP)
    keyed_intervals = with_route_key(intervals).withColumn("is_followed", ~is_fraud)
    required_cols = (
        *ROUTE_KEY_COLUMNS,
        "money_movement_id",
        "is_eligible",
        "transaction_profile_id",
        "action_completed_at_timestamp",
    )
    routes = stage_if_large(routed_payments.select(*required_cols)).withColumn(
        "is_followed", lit(True)
    )
    joined = skew_aware_left_join(
        keyed_intervals,
        routes,
        [*ROUTE_KEY_COLUMNS, "is_followed"],
        probe=routes,
        scatter_nulls_by=["entity_id"],
    )
    candidate_links = count_case_links(
        flag_label_delay(joined), cases, hot_owners, "left"
    )
    checks = [
        col("is_followed"),
        col("money_movement_id").isNotNull(),
        col("is_eligible"),
        col("case_id_inv").isNotNull(),
        col("case_id_inv").isNotNull() & col("included_in_90d_sar_value"),
        is_supporting_link(),
    ]
    passed_count = sum(when(check, 1).otherwise(0) for check in checks)
    # This window runs after aggregation, so each entity type has only one row per outcome.
    entity_type_total = F.sum("interval_count").over(Window.partitionBy("entity_type"))
    return (
        candidate_links.groupBy(
            "entity_type", "label_start_event_id", "label_end_event_id"
        )
        .agg(get(lit(list(FUNNEL_OUTCOMES)), F.max(passed_count)).alias("outcome"))
        .groupBy("entity_type", "outcome")
        .agg(count("*").alias("interval_count"))
        .withColumn(
            "interval_share", safe_divide(col("interval_count"), entity_type_total)
        )
    )


def find_owner_mismatches(labelled: DataFrame) -> DataFrame:
    """Summarize payments whose owner differs from the label's owner, for each pair of profiles."""
    owner_cols = ("label_owner_profile_id", "transaction_profile_id")
    return (
        labelled.filter(
            col("label_owner_profile_id")
            != col("transaction_profile_id").cast("string")
        )
        .groupBy(*owner_cols, "money_movement_id")
        .agg(
            *alias_columns(
                amount=F.max("action_amount_gbp"),
                labelled_at=F.min("label_value_active_from"),
            )
        )
        .groupBy(*owner_cols)
        .agg(
            *alias_columns(
                movement_count=count("*"),
                value_gbp=sum_amount("amount"),
                first_labelled_at=F.min("labelled_at"),
            )
        )
    )


def find_nearest_cases(candidate_links: DataFrame, cases: DataFrame) -> DataFrame:
    """Return labelled payments with no linked case, along with the owner's previous and next case.

    ``candidate_links`` contains the labelled payments left-joined to their cases. To avoid a pairwise
    join, payments and cases are unioned into one timeline per owner and scanned in both directions.
    """
    unlinked = (
        candidate_links.groupBy("money_movement_id")
        .agg(
            *alias_columns(
                profile_id=F.max("transaction_profile_id"),
                at=F.min("label_value_active_from"),
                links=count("case_id_inv"),
            )
        )
        .filter(col("links") == 0)
        .withColumn("is_case", lit(False))
    )
    case_events = (
        cases.filter(col("case_link_timestamp").isNotNull())
        .groupBy("profile_id", col("case_link_timestamp").alias("at"))
        .agg(*alias_columns(case_id=F.min("case_id_inv"), is_case=lit(True)))
    )
    case_struct = when(col("is_case"), struct("at", "case_id"))

    def add_adjacent_cases(timeline: DataFrame, scan: Scan) -> DataFrame:
        with_previous = scan.running(timeline, previous=scans.running_max(case_struct))
        return scan.running(
            with_previous, backward=True, next=scans.running_min(case_struct)
        ).filter(~col("is_case"))

    previous_case = when(col("at").isNotNull(), col("previous"))
    timeline = stage_if_large(union_by_name(unlinked, case_events))
    return by_group(
        timeline, ["profile_id"], ["at", "is_case"], add_adjacent_cases
    ).select(
        "money_movement_id",
        *alias_columns(
            transaction_profile_id=col("profile_id"),
            first_labelled_at=col("at"),
            previous_case_id=previous_case["case_id"],
            previous_case_at=previous_case["at"],
            next_case_id=col("next.case_id"),
            next_case_at=col("next.at"),
        ),
    )


def find_conflicting_payments(links: DataFrame) -> DataFrame:
    """Return counted payments whose supporting rows conflict, with minimum values beside the fact table's maximums."""
    min_to_max_cols = dict(
        zip(
            ("lowest_profile_id", "earliest_completed_at", "lowest_amount_gbp"),
            FACT_MAX_COLUMNS,
            strict=True,
        )
    )
    fact = action_fact(
        links,
        **{min_col: F.min(max_col) for min_col, max_col in min_to_max_cols.items()},
    )
    amount_range = (col("action_amount_gbp") - col("lowest_amount_gbp")).cast(
        TOTAL_TYPE
    )
    return fact.filter(
        greatest(
            *[
                col(min_col) < col(max_col)
                for min_col, max_col in min_to_max_cols.items()
            ]
        )
    ).select(
        "money_movement_id",
        *FACT_MAX_COLUMNS,
        *min_to_max_cols,
        amount_range.alias("value_in_doubt_gbp"),
    )
