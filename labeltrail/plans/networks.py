"""Graph analysis jobs on the network of customers linked by shared investigations."""

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import network
from labeltrail.sources.reader import Sources


def _load_memberships(spark: SparkSession, source: str) -> DataFrame:
    return network.build_case_memberships(Sources(spark, source)["case_subjects"])


def linked_profile_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers into connected components linked by shared investigations."""
    return network.find_linked_groups(_load_memberships(spark, source))


def hops_to_reported_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's shortest-path distance, in shared investigations, to a reported customer."""
    return network.compute_hops_to_reported(_load_memberships(spark, source))


def propagated_report_risk(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer's risk from their own reporting history and that of customers who share their cases."""
    return network.propagate_risk(_load_memberships(spark, source))
