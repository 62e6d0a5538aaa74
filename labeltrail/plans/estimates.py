"""Jobs that compute approximate results with bounded error, at a fraction of the cost of exact ones."""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import sampling, sketches
from labeltrail.parameters import Sample
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.reader import Sources
from labeltrail.storage.warehouse import Warehouse


def approx_labelled_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct labelled customers and transactions per month, year and overall."""
    monthly_sketches = sketches.build_monthly_sketches(Lineage(spark, source).events)
    return sketches.estimate_distinct(
        Warehouse(spark, target)
        .table("monthly_label_sketches")
        .replace(monthly_sketches)
    )


def approx_label_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail quantiles of the delay from payment to first label, by transaction type and month."""
    return sketches.estimate_delay_quantiles(Lineage(spark, source).labelled)


def heavy_log_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: the owners, actors and labels that each account for at least 0.5% of the change log."""
    return sketches.find_frequent_values(Sources(spark, source)["change_log"])


def sample_status_estimate(
    spark: SparkSession, source: str, sample: Sample = Sample()
) -> DataFrame:
    """Compare extrapolated and actual counts per status to show how representative the sample is of its period."""
    return sampling.estimate_status_counts(Lineage(spark, source).events, sample)
