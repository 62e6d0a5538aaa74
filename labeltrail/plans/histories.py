"""Jobs for each stage of label history reconstruction, from the raw change log to attributed lifecycles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labeltrail.functions.times import timestamp_literal
from labeltrail.operators import attribution, backfill, history, label_reports, sampling
from labeltrail.operators.intervals import STRICT_COLUMNS, cast_interval_ends_to_string
from labeltrail.operators.linking import OWNER_COLUMN, HotOwners
from labeltrail.parameters import REPORTING_TIME, Sample
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage_if_large
from labeltrail.storage.warehouse import Warehouse
from labeltrail.vocabulary import TRANSACTION_COLUMNS


def label_event_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Build the audit trail: every label event in order, with its lifecycle and the running label count."""
    return history.sequence_events(Lineage(spark, source).events)


def sampled_scope_histories(
    spark: SparkSession, source: str, sample: Sample = Sample()
) -> DataFrame:
    """Return the log rows for a sample of complete histories, which an auditor can reproduce in any SQL engine."""
    return sampling.get_sampled_histories(Lineage(spark, source).events, sample)


def scope_history_status(spark: SparkSession, source: str) -> DataFrame:
    """Classify each history as exact, left-censored, ambiguous or incomplete, with the supporting counts."""
    return history.build_scope_diagnostics(Lineage(spark, source).events)


def backfill_change_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the missing log events inferred from the snapshot, and report which histories become exact."""
    lineage = Lineage(spark, source)
    table = Warehouse(spark, target).table("backfilled_events")
    backfilled_events = table.replace(
        backfill.infer_missing_events(lineage.events, lineage.current_labels)
    )
    return backfill.with_status_after(backfilled_events, lineage.events)


def strict_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return keyed label value intervals for the histories that can be reconstructed unambiguously."""
    return cast_interval_ends_to_string(
        Lineage(spark, source).strict_intervals.select(*STRICT_COLUMNS)
    )


def lifecycle_label_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return each lifecycle's stable label id, recovered from the snapshot, and how the lifecycle began."""
    lineage = Lineage(spark, source)
    return attribution.recover_label_ids(
        stage_if_large(lineage.strict_intervals), lineage.current_labels
    )


def lifecycle_case_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Return each lifecycle's direct case associations, and its origin case if exactly one matches."""
    lineage = Lineage(spark, source)
    return attribution.attribute_cases(
        lineage.label_matches, lineage.sources["case_bridge"]
    ).drop("label_ids")


def labels_as_of(
    spark: SparkSession, source: str, at: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the label values that were active on each transaction at the given reporting time."""
    return label_reports.labels_as_of(
        Lineage(spark, source).strict_intervals, timestamp_literal(at)
    ).select(
        "label_lifecycle_key",
        "label_value_interval_key",
        *TRANSACTION_COLUMNS,
        "label",
        "label_value_active_from",
        "reconstruction_status",
    )


def labels_at_report_date(spark: SparkSession, source: str) -> DataFrame:
    """For each filed report, return the labels active on the subject's transactions as of the report date."""
    lineage = Lineage(spark, source)
    hot_owners = HotOwners.for_listing(
        label_reports.with_owner_profile(lineage.events).withColumnRenamed(
            OWNER_COLUMN, "profile_id"
        ),
        lineage.sources["case_subjects"],
    )
    return label_reports.get_labels_at_report_date(
        lineage.strict_intervals, lineage.cases, hot_owners
    )
