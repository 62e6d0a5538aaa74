"""Build the SAR-value fact table: one row per qualifying payment, however many labels and cases support it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from labeltrail.functions.rows import first_per_key, alias_columns
from labeltrail.functions.text import typology_group
from labeltrail.operators.coverage import compute_coverage
from labeltrail.operators.linking import HotOwners, has_alert_type
from labeltrail.vocabulary import INSERT

FACT_MAX_COLUMNS = (
    "transaction_profile_id",
    "action_completed_at_timestamp",
    "action_amount_gbp",
)
FACT_VALUE_COLUMNS = (*FACT_MAX_COLUMNS, "supporting_label_case_row_count")
FACT_INPUT_COLUMNS = (
    "included_in_90d_sar_value",
    "subject_alert_type_enhanced",
    *FACT_MAX_COLUMNS,
)
LINK_ORDER = ("case_link_timestamp", "case_id_inv", "transaction_profile_id")


def is_supporting_link() -> Column:
    """Return whether a link qualifies its payment: it was labelled in time and the case has an alert type."""
    return col("included_in_90d_sar_value") & has_alert_type()


def action_fact(links: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate supporting links to one row per payment, with any additional ``measures``.

    If a payment's rows conflict, owner, time and amount each take their maximum independently.
    ``links`` may hold one row per link or be pre-aggregated by ``count_case_links``.
    """
    link_count = F.sum("link_count") if "link_count" in links.columns else count("*")
    max_aggregates = {name: F.max(name) for name in FACT_MAX_COLUMNS}
    return (
        links.filter(is_supporting_link())
        .groupBy("money_movement_id")
        .agg(
            *alias_columns(
                **max_aggregates, supporting_label_case_row_count=link_count, **measures
            )
        )
    )


def with_linking_columns(strict_intervals: DataFrame) -> DataFrame:
    """Add the two lenient-interval columns that linking requires to strict intervals.

    A left-censored lifecycle has no known creation time, so it can never pass the delay rule.
    """
    created_at = when(col("origin_event_type") == INSERT, col("lifecycle_created_at"))
    return strict_intervals.withColumns(
        {"typology_group_raw": typology_group(), "label_created_at": created_at}
    )


def canonical_case(
    labelled: DataFrame,
    cases: DataFrame,
    hot: HotOwners = HotOwners(),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the single case under which each qualifying payment is reported.

    ``order`` ranks the candidates by their case columns, and ``LINK_ORDER`` breaks ties.
    A heavy owner's links are never fully materialised, regardless of ``order``.
    """
    is_link_order_prefix = tuple(map(str, order)) == LINK_ORDER[: len(order)]
    reordered_cases = cases.select(
        "profile_id", "case_id_inv", *cases.drop("profile_id", "case_id_inv").columns
    )
    coverage = compute_coverage(labelled, reordered_cases, hot)
    sort_order = [*order, *LINK_ORDER]
    candidates = (
        coverage.links if is_link_order_prefix else coverage.contenders(sort_order)
    )
    canonical_links = first_per_key(candidates, ["money_movement_id"], sort_order)
    counts = coverage.case_counts().withColumnRenamed(
        "case_count", "candidate_case_count"
    )
    return canonical_links.join(counts, "money_movement_id").select(
        "money_movement_id",
        "transaction_profile_id",
        "case_id_inv",
        "case_id_reporting",
        "is_externally_reported",
        "case_link_timestamp",
        "candidate_case_count",
    )
