"""Reports on how labels are used over time."""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import label_reports, overlaps
from labeltrail.operators.history import transaction_events
from labeltrail.operators.intervals import lenient_intervals
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.reader import Sources


def daily_active_labels(spark: SparkSession, source: str) -> DataFrame:
    """Count active labels, and owners with an active label, by day and typology group."""
    lineage = Lineage(spark, source)
    return label_reports.count_daily_active_labels(
        lineage.strict_intervals, lineage.sources["change_log"]
    )


def month_end_labelled_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the value of payments with an active non-fraud label at each month end."""
    lineage = Lineage(spark, source)
    return label_reports.compute_month_end_value(
        lineage.labelled, lineage.eligible, lineage.sources["change_log"]
    )


def label_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the frequency and timing of label reclassifications by old and new value."""
    return label_reports.summarize_label_transitions(
        Lineage(spark, source).strict_intervals
    )


def label_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate time to label removal, treating labels that are still active as right-censored."""
    lineage = Lineage(spark, source)
    return label_reports.estimate_label_survival(
        lineage.strict_intervals, lineage.sources["change_log"]
    )


def actor_reversal_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often each analyst's or rule's labels are changed or removed by another actor within a week."""
    return label_reports.compute_reversal_rates(
        Lineage(spark, source).distinct_intervals
    )


def owner_labelled_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each customer's label intervals into continuous labelled periods."""
    return overlaps.merge_owner_periods(Lineage(spark, source).strict_intervals)


def concurrent_label_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Count pairs of labels that are active at the same time on the same customer or transaction."""
    return overlaps.count_concurrent_labels(Lineage(spark, source).strict_intervals)


def cross_team_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Find transactions with overlapping label intervals from the AML team and another team."""
    events = transaction_events(Sources(spark, source)["change_log"], team=None)
    return overlaps.find_cross_team_overlaps(lenient_intervals(events))
