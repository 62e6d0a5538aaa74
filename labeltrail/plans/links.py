"""Standalone jobs for each step of linking labelled transactions to payments and cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from labeltrail.operators import fact, linking, routes
from labeltrail.operators.intervals import cast_interval_ends_to_string
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage_if_large


def _get_labelled_with_all_columns(lineage: Lineage) -> DataFrame:
    """Build labelled movements, deduplicating intervals with ``distinct``, which is cheaper when all columns are needed."""
    return linking.labelled_movements(
        lineage.lenient_intervals.distinct(), lineage.payments
    )


def entity_movement_links(spark: SparkSession, source: str) -> DataFrame:
    """Map labelled transfer, card and direct-debit ids to their movements, including the route used."""
    lineage = Lineage(spark, source)
    return routes.resolve_entities(lineage.events, lineage.routes)


def eligible_movements(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per eligible customer payment. These are the denominator of every value rate."""
    return Lineage(spark, source).eligible


def labelled_movements(spark: SparkSession, source: str) -> DataFrame:
    """Join non-fraud label intervals to their payments, flagging payments labelled within 90 days."""
    return cast_interval_ends_to_string(
        _get_labelled_with_all_columns(Lineage(spark, source))
    )


def case_link_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-ranked subject row per profile and investigation, with the timestamp used to join to labels."""
    return Lineage(spark, source).cases


def canonical_case(
    spark: SparkSession, source: str, order: Sequence[Column | str] = fact.LINK_ORDER
) -> DataFrame:
    """Select one reporting case per qualifying payment, taking the first when sorted by ``order``."""
    lineage = Lineage(spark, source)
    return fact.canonical_case(
        lineage.labelled, lineage.cases, lineage.hot_owners, order
    )


def decisive_case(spark: SparkSession, source: str) -> DataFrame:
    """Select the latest case per qualifying payment, preferring reported cases, then decided, then undecided."""
    return canonical_case(
        spark,
        source,
        [desc_nulls_last("is_externally_reported"), desc("case_link_timestamp")],
    )


def externally_reported_links(spark: SparkSession, source: str) -> DataFrame:
    """Return links to externally reported cases. Ranks are computed over all linked cases before filtering."""
    lineage = Lineage(spark, source)
    ranked_links = linking.rank_case_links(
        stage_if_large(lineage.every_link(_get_labelled_with_all_columns(lineage)))
    )
    return cast_interval_ends_to_string(
        linking.filter_externally_reported(ranked_links)
    )


def strict_case_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the strict fact table's audit trail: non-fraud strict intervals joined to their payments and cases."""
    lineage = Lineage(spark, source)
    return lineage.every_link(lineage.strict_labelled).select(
        "label_lifecycle_key",
        "label_value_interval_key",
        "label",
        "reconstruction_status",
        "bridge_path",
        "money_movement_id",
        *fact.FACT_MAX_COLUMNS,
        "action_to_label_days",
        "included_in_90d_sar_value",
        "case_id_inv",
        "is_externally_reported",
        "subject_alert_type_enhanced",
        "case_link_timestamp",
    )
