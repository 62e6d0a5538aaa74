"""Aggregate over payment-case links without materialising the much larger full set of links.

Links are materialised only for owners with a bounded number of cases. For heavy owners, each payment
keeps the periods in which it was labelled, and the cases in them are counted along the owner's timeline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from labeltrail.functions.rows import first_per_key, alias_columns, union_by_name
from labeltrail.operators.joins import lookup
from labeltrail.operators.linking import (
    ACTIVE_PERIOD_COLUMNS,
    OWNER_COLUMN,
    HotOwners,
    has_alert_type,
    link_cases_excluding_heavy_owners,
)
from labeltrail.operators.ranges import (
    aggregate_at_points,
    find_top_point_per_interval,
    count_points,
    join_points,
    merge_periods,
)
from labeltrail.sources.scratch import stage

PAYMENT = "money_movement_id"
CASE = "case_id_inv"
LINK_TIME = "case_link_timestamp"


@dataclass(frozen=True)
class Coverage:
    """A compact representation of which ``cases`` support which payments.

    ``links`` holds supporting link rows, including each payment's first link and one for each of its
    versions. ``pairs`` holds distinct payment-case pairs for a subset of each payment's cases. Its
    remaining cases are those of a single owner that fall within its non-overlapping ``periods``.
    """

    cases: DataFrame
    links: DataFrame
    pairs: DataFrame
    periods: DataFrame | None = None

    def case_counts(self) -> DataFrame:
        """Return the ``case_count`` of each supported payment."""
        counts = self.pairs.select(PAYMENT, lit(1).alias("point_count"))
        if self.periods is not None:
            counts = union_by_name(counts, self.periods.select(*counts.columns))
        return counts.groupBy(PAYMENT).agg(F.sum("point_count").alias("case_count"))

    def contenders(self, order: Sequence[Column | str]) -> DataFrame:
        """Return candidate links that include each payment's top-ranked link for any ``order`` of the case columns."""
        if self.periods is None:
            return self.links
        intervals = self.links.filter(col("point_count") > 1).select(
            PAYMENT, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS
        )
        return union_by_name(
            self.links,
            find_top_point_per_interval(
                intervals,
                self.cases,
                [OWNER_COLUMN],
                ACTIVE_PERIOD_COLUMNS,
                LINK_TIME,
                order,
            ),
        )

    def sums_by_case(self, payments: DataFrame) -> DataFrame:
        """Sum the non-key columns of ``payments`` by case. ``payments`` must have one row per payment."""
        aggregations = {name: F.sum for name in payments.columns if name != PAYMENT}
        contributions = lookup(self.pairs, payments, [PAYMENT]).select(
            CASE, *aggregations
        )
        if self.periods is not None:
            weighted_periods = lookup(self.periods, payments, [PAYMENT])
            period_sums = aggregate_at_points(
                weighted_periods,
                self.cases,
                [OWNER_COLUMN],
                ACTIVE_PERIOD_COLUMNS,
                LINK_TIME,
                **aggregations
            )
            contributions = union_by_name(
                contributions, period_sums.select(*contributions.columns)
            )
        return contributions.groupBy(CASE).agg(
            *[F.sum(name).alias(name) for name in aggregations]
        )


def compute_coverage(
    labelled: DataFrame, cases: DataFrame, hot: HotOwners = HotOwners()
) -> Coverage:
    """Compute which cases with an alert type support the payments that were labelled in time."""
    eligible = labelled.filter("included_in_90d_sar_value").select(
        PAYMENT, OWNER_COLUMN, "entity_id", "action_amount_gbp", *ACTIVE_PERIOD_COLUMNS
    )
    cases = cases.filter(has_alert_type()).withColumnRenamed("profile_id", OWNER_COLUMN)
    if hot.with_many_cases is None:
        links = stage(
            link_cases_excluding_heavy_owners(eligible, cases, hot).drop(
                "entity_id", *ACTIVE_PERIOD_COLUMNS
            )
        )
        return Coverage(cases, links, links.select(PAYMENT, CASE).distinct())
    eligible, cases = stage(eligible), stage(cases)
    heavy_cases = stage(hot.crowded(cases))

    def count_heavy_cases(intervals: DataFrame) -> DataFrame:
        return stage(
            count_points(
                intervals, heavy_cases, [OWNER_COLUMN], ACTIVE_PERIOD_COLUMNS, LINK_TIME
            )
        )

    regular_links = stage(link_cases_excluding_heavy_owners(eligible, cases, hot))
    first_heavy_links = count_heavy_cases(hot.crowded(eligible))
    merged = merge_periods(
        first_heavy_links.select(PAYMENT, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS),
        [PAYMENT, OWNER_COLUMN],
        ACTIVE_PERIOD_COLUMNS,
    )
    periods = count_heavy_cases(
        stage(merged.toDF(PAYMENT, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS))
    ).select(PAYMENT, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS, "point_count")
    # A restated payment may have several owners that share cases. To avoid double counting, count only one owner's by period.
    owner_case_counts = periods.groupBy(PAYMENT, OWNER_COLUMN).agg(
        F.sum("point_count").alias("size")
    )
    primary_owners = stage(
        first_per_key(owner_case_counts, [PAYMENT], [desc("size"), OWNER_COLUMN]).drop(
            "size"
        )
    )
    primary_periods = stage(
        lookup(periods, primary_owners, [PAYMENT, OWNER_COLUMN], "left_semi")
    )
    secondary_periods = lookup(
        periods, primary_owners, [PAYMENT, OWNER_COLUMN], "left_anti"
    )
    secondary_links = join_points(
        secondary_periods, heavy_cases, [OWNER_COLUMN], ACTIVE_PERIOD_COLUMNS, LINK_TIME
    )
    pairs = stage(
        union_by_name(regular_links, secondary_links).select(PAYMENT, CASE).distinct()
    )
    shared_cases = lookup(
        lookup(pairs, primary_owners, [PAYMENT]),
        heavy_cases.select(OWNER_COLUMN, CASE, LINK_TIME),
        [OWNER_COLUMN, CASE],
    )
    counted_pairs = join_points(
        primary_periods,
        shared_cases,
        [PAYMENT, OWNER_COLUMN],
        ACTIVE_PERIOD_COLUMNS,
        LINK_TIME,
    ).select(PAYMENT, CASE)
    uncounted_pairs = stage(lookup(pairs, counted_pairs, [PAYMENT, CASE], "left_anti"))
    return Coverage(
        heavy_cases,
        union_by_name(regular_links, first_heavy_links),
        uncounted_pairs,
        primary_periods,
    )


def get_earliest_times_by_case(
    labelled: DataFrame, cases: DataFrame, hot: HotOwners, *time_columns: str
) -> DataFrame:
    """Return one row per linked case and subject, with the minimum of each of ``time_columns`` over its links."""
    cases = cases.withColumnRenamed("profile_id", OWNER_COLUMN)
    min_times = alias_columns(**{name: F.min(name) for name in time_columns})
    if hot.with_many_cases is None:
        return (
            link_cases_excluding_heavy_owners(labelled, cases, hot)
            .groupBy(*cases.columns)
            .agg(*min_times)
        )
    labelled = stage(
        labelled.select(
            OWNER_COLUMN, "entity_id", *ACTIVE_PERIOD_COLUMNS, *time_columns
        )
    )
    cases = stage(cases)
    heavy_inputs = (hot.crowded(labelled), hot.crowded(cases))
    heavy_min_times = aggregate_at_points(
        *heavy_inputs,
        [OWNER_COLUMN],
        ACTIVE_PERIOD_COLUMNS,
        LINK_TIME,
        **dict.fromkeys(time_columns, F.min)
    )
    return union_by_name(
        link_cases_excluding_heavy_owners(labelled, cases, hot)
        .groupBy(*cases.columns)
        .agg(*min_times),
        heavy_min_times,
    )
