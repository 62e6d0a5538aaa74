"""Reports on SAR value: the value of payments labelled within the time limit and covered by an investigation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import crosswalk, value_reports
from labeltrail.operators.attribution import attribute_cases
from labeltrail.parameters import MaturePeriod
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage


def monthly_sar_value_rate(
    spark: SparkSession, source: str, period: MaturePeriod = MaturePeriod()
) -> DataFrame:
    """Compute the risk indicator: SAR value as a share of total payment value, by completion month."""
    lineage = Lineage(spark, source)
    return value_reports.compute_monthly_value_rate(
        lineage.eligible, lineage.fact, period
    )


def sar_value_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate SAR value by month, product and target currency, including all subtotals."""
    lineage = Lineage(spark, source)
    return value_reports.compute_value_breakdown(lineage.fact, lineage.eligible)


def typology_value(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate SAR value by typology, both in full and allocated across each payment's typologies."""
    return value_reports.compute_value_by_typology(Lineage(spark, source).tallied_links)


def delay_limit_sensitivity(
    spark: SparkSession, source: str, limits: Sequence[int] = value_reports.DELAY_LIMITS
) -> DataFrame:
    """Compute SAR value under alternatives to the 90-day limit between payment and label."""
    return value_reports.compute_delay_limit_sensitivity(
        Lineage(spark, source).tallied_links, limits
    )


def reporting_time_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Compute SAR value under four definitions of the timestamp used to link a case to labels."""
    lineage = Lineage(spark, source)
    return value_reports.compute_reporting_time_sensitivity(
        lineage.labelled, lineage.cases, lineage.hot_owners
    )


def value_maturity_triangle(spark: SparkSession, source: str) -> DataFrame:
    """Report how each month's SAR value accumulates as cases resolve, to show when the month is mature."""
    return value_reports.build_maturity_triangle(Lineage(spark, source).tallied_links)


def case_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compute each investigation's SAR value and the portion that no other case supports."""
    lineage = Lineage(spark, source)
    return value_reports.case_exposure(
        lineage.labelled, lineage.cases, lineage.hot_owners
    )


def top_profiles_by_value(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return each month's top customers by SAR value, with their share of the monthly total."""
    return value_reports.get_top_profiles(Lineage(spark, source).fact, count)


def trailing_profile_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the owner's trailing 90-day SAR value as of each counted payment."""
    return value_reports.compute_trailing_value(Lineage(spark, source).fact)


def origin_case_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute, per case, the value of payments with non-fraud labels that unambiguously originated in that case."""
    lineage = Lineage(spark, source)
    # Stage the strict intervals to avoid computing them twice: both the payments and the attribution depend on them.
    lineage.strict_intervals = stage(
        lineage.strict_intervals.drop("label_value_interval_key", "interval_started_by")
    )
    attribution = attribute_cases(lineage.label_matches, lineage.sources["case_bridge"])
    return value_reports.compute_origin_case_value(lineage.strict_labelled, attribution)


def report_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute lead times from a suspicious payment, and from its label, to the filed report."""
    lineage = Lineage(spark, source)
    return value_reports.report_lead_times(
        lineage.labelled, lineage.cases, lineage.hot_owners
    )


def case_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Map due-diligence cases to investigations through their shared labels."""
    lineage = Lineage(spark, source)
    lineage.strict_intervals = stage(
        lineage.strict_intervals.drop("label_value_interval_key", "interval_started_by")
    )
    attribution = attribute_cases(lineage.label_matches, lineage.sources["case_bridge"])
    return crosswalk.build_case_crosswalk(
        lineage.strict_labelled, lineage.cases, attribution, lineage.hot_owners
    )
