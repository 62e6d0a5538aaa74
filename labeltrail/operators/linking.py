"""Link label intervals to payments, and payments to their owner's investigations.

A link means that the case belongs to the payment's owner and was resolved while the label was
active. It does not prove that the investigator reviewed that specific payment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    desc_nulls_last,
    least,
    lit,
    struct,
    when,
)

from labeltrail.functions.rows import first_per_key, union_by_name
from labeltrail.functions.times import calendar_days_between, day_start
from labeltrail.operators.joins import lookup, shuffle_if_large
from labeltrail.operators.ranges import count_points, join_points
from labeltrail.operators.routes import (
    MOVEMENT_ATTRIBUTES,
    ROUTE_KEY_COLUMNS,
    bridge_path,
    with_route_key,
)
from labeltrail.operators.scans import Scan, by_group
from labeltrail.operators.skew import (
    find_heavy_keys,
    explode_salts,
    find_hot_keys,
    is_hot_key,
    assign_salt,
)
from labeltrail.sources.scratch import stage
from labeltrail.sources.sizes import is_small
from labeltrail.vocabulary import FRAUD_LABEL_GROUP, MAX_LABEL_DELAY_DAYS

ACTIVE_PERIOD_COLUMNS = ("label_value_active_from", "label_value_active_to")
OWNER_COLUMN = "transaction_profile_id"
RANK_COLUMNS = (
    "investigation_case_link_rank",
    "is_first_investigation_case_linked_to_label_id",
)
RANK_ORDER = ("case_link_timestamp", "case_id_inv")

# Above this many cases per owner, counting a payment's links is cheaper than materializing them.
HEAVY_OWNER_CASE_THRESHOLD = 1_000

# Tie-breakers, applied after the primary subject flag, for deduplicating rows per profile and case.
SUBJECT_PREFERENCE_ORDER = (
    "subject_alert_type_enhanced",
    "investigation_case_creation_date",
    "case_link_timestamp",
    "case_id_reporting",
    "is_externally_reported",
    "subject_alert_type_grouped",
    "reporting_case_resolution_date",
    "external_report_date",
)


def exclude_typology(intervals: DataFrame, group: str = FRAUD_LABEL_GROUP) -> DataFrame:
    """Drop intervals whose typology group exactly matches ``group``. Null groups are kept."""
    return intervals.filter(~col("typology_group_raw").eqNullSafe(group))


def join_movements(intervals: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each interval to all payments for its transaction, using the route key."""
    return lookup(
        with_route_key(intervals),
        payments,
        ROUTE_KEY_COLUMNS,
        scatter_nulls_by=["entity_id"],
    ).select(
        *intervals.columns,
        bridge_path(),
        "money_movement_id",
        "transaction_profile_id",
        *MOVEMENT_ATTRIBUTES,
    )


def flag_label_delay(df: DataFrame, max_days: int = MAX_LABEL_DELAY_DAYS) -> DataFrame:
    """Add the delay in calendar days from payment to label creation, and flag delays of at most ``max_days``."""
    delay_days = calendar_days_between(
        "action_completed_at_timestamp", "label_created_at"
    )
    return df.withColumns(
        {
            "action_to_label_days": delay_days,
            "included_in_90d_sar_value": delay_days <= max_days,
        }
    )


def labelled_movements(intervals: DataFrame, payments: DataFrame) -> DataFrame:
    """Join non-fraud intervals to their payments and add delay flags. Duplicate intervals are preserved."""
    return flag_label_delay(join_movements(exclude_typology(intervals), payments))


def case_link_times(case_subjects: DataFrame, case_base: DataFrame) -> DataFrame:
    """Return one row per profile and investigation, with the timestamp used to link the case to labels.

    This is the case's resolution time or, if that is missing, midnight at the start of the day its
    reporting case was resolved. A reopened case uses the earliest such timestamp.
    """
    resolved_at = col("case_resolution_timestamp")
    resolutions = case_base.groupBy("case_id_inv").agg(
        F.min(resolved_at).alias("_first_resolved_at"),
        bool_and(resolved_at.isNotNull()).alias("_always_resolved"),
    )
    fallback = when(
        ~col("_always_resolved").eqNullSafe(True),
        day_start("reporting_case_resolution_date"),
    )
    subjects = case_subjects.filter(
        col("profile_id").isNotNull() & col("case_id_inv").isNotNull()
    )
    with_link_times = lookup(
        subjects, shuffle_if_large(resolutions), ["case_id_inv"], "left"
    ).select(
        *case_subjects.columns,
        least("_first_resolved_at", fallback).alias("case_link_timestamp"),
    )
    order_by = [
        desc_nulls_last("is_primary_alerted_profile"),
        *map(asc_nulls_last, SUBJECT_PREFERENCE_ORDER),
    ]
    return first_per_key(with_link_times, ["profile_id", "case_id_inv"], order_by)


@dataclass(frozen=True)
class HotOwners:
    """Profiles that need skew handling when joining payments to cases.

    ``with_many_payments`` lists hot owners in the format returned by ``find_hot_keys``. Each exceeds one
    task's share of the rows, so there are few. ``with_many_cases`` holds heavy owners, of which there
    may be any number, as a DataFrame from ``find_heavy_keys``.
    """

    with_many_payments: Sequence[int] = ()
    with_many_cases: DataFrame | None = None

    @classmethod
    def probe(cls, payments: DataFrame, cases: DataFrame) -> "HotOwners":
        """Detect hot and heavy owners. Both inputs must have a ``profile_id`` and should be cheap to read."""
        subjects = cases.select(col("profile_id").alias(OWNER_COLUMN)).dropna()
        return cls(
            find_hot_keys(payments, ["profile_id"]),
            find_heavy_keys(subjects, [OWNER_COLUMN], HEAVY_OWNER_CASE_THRESHOLD),
        )

    @classmethod
    def for_listing(cls, payments: DataFrame, cases: DataFrame) -> "HotOwners":
        """Run ``probe`` unless both inputs are small, where jobs that materialize every link gain nothing from it."""
        return (
            cls()
            if is_small(payments) and is_small(cases)
            else cls.probe(payments, cases)
        )

    def crowded(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to heavy owners. Requires ``with_many_cases`` to be set."""
        return lookup(df, self.with_many_cases, [OWNER_COLUMN], "left_semi")


def has_alert_type() -> Column:
    """Return whether a case originated from an alert. An empty string counts as an alert type."""
    return col("subject_alert_type_enhanced").isNotNull()


def link_cases(
    labelled: DataFrame,
    cases: DataFrame,
    hot_owners: HotOwners = HotOwners(),
    how: str = "inner",
) -> DataFrame:
    """Join each labelled payment to its owner's cases whose link timestamp falls in the label's active period.

    Payments of hot owners are salted. In an inner join, cases of heavy owners are also distributed across
    tasks. Any remaining skew is left to adaptive query execution.
    """
    salt_cols = ["entity_id", "label_value_active_from"]
    keys = [OWNER_COLUMN]
    cases = cases.withColumnRenamed("profile_id", OWNER_COLUMN)
    if hot_owners.with_many_payments:
        spark = labelled.sparkSession
        is_hot = is_hot_key([OWNER_COLUMN], hot_owners.with_many_payments)
        labelled = labelled.withColumn("_salt", assign_salt(spark, is_hot, salt_cols))
        keys = [OWNER_COLUMN, "_salt"]
        cases = cases.withColumn("_salt", explode_salts(spark, is_hot))
    skew_options = {
        "scatter_nulls_by": salt_cols,
        "crowded": hot_owners.with_many_cases if how == "inner" else None,
    }
    return join_points(
        labelled,
        cases,
        keys,
        ACTIVE_PERIOD_COLUMNS,
        "case_link_timestamp",
        how,
        **skew_options,
    ).drop("_salt")


def link_cases_excluding_heavy_owners(
    labelled: DataFrame, cases: DataFrame, hot_owners: HotOwners, how: str = "inner"
) -> DataFrame:
    """Run ``link_cases`` without the cases of heavy owners, to bound the number of links per payment."""
    cases = cases.withColumnRenamed("profile_id", OWNER_COLUMN)
    if hot_owners.with_many_cases is not None:
        cases = lookup(cases, hot_owners.with_many_cases, [OWNER_COLUMN], "left_anti")
    return link_cases(labelled, cases, HotOwners(hot_owners.with_many_payments), how)


def count_case_links(
    labelled: DataFrame,
    cases: DataFrame,
    hot_owners: HotOwners = HotOwners(),
    how: str = "inner",
    per: Sequence[str] = (),
) -> DataFrame:
    """Link cases for results that need only the existence, count and earliest time of a payment's links.

    Each row represents ``link_count`` links. Materializing every link of a heavy owner would be quadratic,
    so a payment's links are grouped by ``has_alert_type`` and the ``per`` columns, and the first link
    represents each group. A left join may also return an unmatched row for a linked payment.
    """
    regular_links = link_cases_excluding_heavy_owners(
        labelled, cases, hot_owners, how
    ).withColumn("link_count", lit(1))
    if hot_owners.with_many_cases is None:
        return regular_links
    keyed_cases = cases.withColumnRenamed("profile_id", OWNER_COLUMN).withColumn(
        "_kind", struct(has_alert_type(), *per)
    )
    heavy_cases = stage(hot_owners.crowded(keyed_cases))
    keyed_payments = lookup(
        labelled, heavy_cases.select(OWNER_COLUMN, "_kind").distinct(), [OWNER_COLUMN]
    )
    heavy_links = count_points(
        keyed_payments,
        heavy_cases,
        [OWNER_COLUMN, "_kind"],
        ACTIVE_PERIOD_COLUMNS,
        "case_link_timestamp",
    )
    return union_by_name(
        regular_links,
        heavy_links.drop("_kind").withColumnRenamed("point_count", "link_count"),
    )


def rank_case_links(links: DataFrame) -> DataFrame:
    """Deduplicate links, rank each interval's cases in link order and flag the first.

    Payments with the same interval and case have the same rank. Intervals with a null ``label_uid`` are
    ranked as one group, which is a hot key on a large log. Large ``links`` are read more than once,
    so stage them first if they are expensive to compute.
    """
    rank_col, is_first_col = RANK_COLUMNS

    def rank_and_deduplicate(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.dense_rank(df, rank_col).select(*links.columns, rank_col).distinct()

    return by_group(links, ["label_uid"], RANK_ORDER, rank_and_deduplicate).withColumn(
        is_first_col, col(rank_col) == 1
    )


def filter_externally_reported(links: DataFrame) -> DataFrame:
    """Return the links whose case was reported to the authorities."""
    return links.filter(col("is_externally_reported"))
