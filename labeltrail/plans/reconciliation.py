"""Jobs that reconcile different calculations of SAR value."""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import reconcile
from labeltrail.operators.fact import FACT_MAX_COLUMNS
from labeltrail.parameters import MaturePeriod
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage


def movement_reconciliation(
    spark: SparkSession, source: str, period: MaturePeriod = MaturePeriod()
) -> DataFrame:
    """Reconcile the incumbent metric with the fact table for each movement in a mature period."""
    lineage = Lineage(spark, source)
    incumbent = reconcile.filter_counted_by_incumbent(
        lineage.sources["incumbent_metric"]
    )
    return reconcile.reconcile(incumbent, lineage.fact, period)


def reconciliation_gap_reasons(
    spark: SparkSession, source: str, period: MaturePeriod = MaturePeriod()
) -> DataFrame:
    """Return the reason for each movement-level mismatch between the incumbent metric and the fact table."""
    lineage = Lineage(spark, source)
    attempted_links = lineage.attempted_links.select(
        "money_movement_id",
        *FACT_MAX_COLUMNS,
        "case_id_inv",
        "included_in_90d_sar_value",
        "subject_alert_type_enhanced"
    )
    incumbent = lineage.sources["incumbent_metric"]
    movements = lineage.sources["movements"]
    return reconcile.explain_gaps(incumbent, movements, stage(attempted_links), period)


def strict_value_comparison(
    spark: SparkSession, source: str, period: MaturePeriod = MaturePeriod()
) -> DataFrame:
    """Measure how mature SAR value changes when only histories that pass strict reconstruction are counted."""
    lineage = Lineage(spark, source)
    return reconcile.compare_values(
        reconcile.reconcile(lineage.fact, lineage.strict_fact, period)
    )
