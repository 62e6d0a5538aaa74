"""Data quality jobs that report source data issues, and which rows the models drop and why."""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import (
    attribution,
    audit,
    history_checks,
    link_checks,
    routes,
    source_checks,
)
from labeltrail.operators.intervals import filter_resolved_intervals
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.reader import Sources
from labeltrail.sources.schemas import SCHEMAS
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import TRANSACTION_COLUMNS


def source_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Validate the schemas of all nine source tables and count nulls and distinct values per column."""
    sources = Sources(spark, source)
    sources.open(*SCHEMAS)
    return source_checks.profile_columns({name: sources[name] for name in SCHEMAS})


def dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """Count foreign keys that have no matching row in the referenced source table."""
    return source_checks.count_dangling_references(Sources(spark, source))


def late_event_report(spark: SparkSession, source: str) -> DataFrame:
    """Report, per load day, how late label events arrive and how many change previously loaded history."""
    return history_checks.count_late_events(Lineage(spark, source).events)


def interval_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Find lenient intervals that are reversed, empty, undated, impossible to close or created by a replayed event."""
    return history_checks.find_interval_anomalies(
        Lineage(spark, source).lenient_intervals
    )


def unresolved_scope_worklist(spark: SparkSession, source: str) -> DataFrame:
    """List each history that cannot be reconstructed and the event where it fails, for data stewards to review."""
    return history_checks.build_unresolved_worklist(Lineage(spark, source).events)


def lenient_strict_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return the events whose intervals differ between the lenient and strict reconstructions."""
    return history_checks.diff_lenient_and_strict(Lineage(spark, source).events)


def snapshot_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find labels whose current state in the change log differs from the snapshot."""
    lineage = Lineage(spark, source)
    histories = lineage.strict_histories.select(
        *TRANSACTION_COLUMNS, "label", "label_value_active_to", "reconstruction_status"
    )
    return history_checks.detect_snapshot_drift(
        stage(histories), lineage.current_labels
    )


def evidence_violations(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate interval keys and lifecycles with multiple active rows so they can be fixed."""
    lineage = Lineage(spark, source)
    histories = stage(
        lineage.strict_histories.drop(
            "interval_started_by", "interval_start_actor_type", "next_label"
        )
    )
    matches = attribution.match_live_labels(
        filter_resolved_intervals(histories), lineage.current_labels
    )
    lifecycles = matches.groupBy(attribution.LIFECYCLE_KEY).agg(
        attribution.collect_label_ids()
    )
    return audit.find_evidence_violations(
        attribution.enrich_intervals(histories, stage(lifecycles))
    )


def linkage_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the label intervals that contribute to SAR value and those dropped at each linkage step."""
    lineage = Lineage(spark, source)
    routed_payments = routes.join_routes_to_payments(
        lineage.routes, lineage.sources["movements"], "left"
    )
    return link_checks.build_linkage_funnel(
        lineage.distinct_intervals, routed_payments, lineage.cases, lineage.hot_owners
    )


def owner_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find labels whose profile differs from the payment's owner. These labels link to the owner's cases."""
    return link_checks.find_owner_mismatches(Lineage(spark, source).labelled)


def nearest_case_for_unlinked(spark: SparkSession, source: str) -> DataFrame:
    """Return labelled payments with no linked case, along with the owner's nearest earlier and later cases."""
    lineage = Lineage(spark, source)
    return link_checks.find_nearest_cases(lineage.attempted_links, lineage.cases)


def replayed_event_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report histories with duplicate event deliveries, and whether the duplicates alone change their status."""
    return history_checks.measure_replay_impact(Lineage(spark, source).events)


def label_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find spelling variants of the same label and flag those that the fraud exclusion misses."""
    return history_checks.find_label_spelling_variants(Lineage(spark, source).events)


def disputed_fact_values(spark: SparkSession, source: str) -> DataFrame:
    """Find counted payments whose source rows conflict on owner, time or amount, and report the value affected."""
    return link_checks.find_conflicting_payments(Lineage(spark, source).tallied_links)
