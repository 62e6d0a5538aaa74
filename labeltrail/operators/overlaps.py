"""Find overlapping label intervals per customer, per transaction and across teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    when,
)

from labeltrail.functions.predicates import has_duration, is_open
from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.functions.times import format_timestamp
from labeltrail.operators import scans
from labeltrail.operators.linking import ACTIVE_PERIOD_COLUMNS
from labeltrail.operators.ranges import SECONDS_TO_MONTHS, join_points, merge_periods
from labeltrail.operators.scans import Scan, by_group
from labeltrail.operators.skew import find_heavy_keys
from labeltrail.sources.scratch import stage, stage_if_large
from labeltrail.vocabulary import PARALLEL_NO_UPDATE, TEAM, TRANSACTION_COLUMNS

# Above this many periods per key, the overlap join is worth distributing across tasks.
HEAVY_KEY_PERIOD_THRESHOLD = 2_000


def merge_owner_periods(intervals: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent intervals into continuous periods, regardless of label."""
    ranges = stage_if_large(
        intervals.filter(has_duration()).select(
            *TRANSACTION_COLUMNS, *ACTIVE_PERIOD_COLUMNS
        )
    )
    periods = merge_periods(
        ranges,
        ["owner_entity_id"],
        ACTIVE_PERIOD_COLUMNS,
        interval_count=count("*"),
        transaction_count=count_distinct("entity_type", "entity_id"),
    )
    return periods.withColumn("period_to", format_timestamp(col("period_to")))


def _find_overlapping_labels(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct pairs of overlapping labels for each key.

    When two periods overlap, one starts inside the other. After merging each label's intervals, a start
    time falls inside at most one period per label, regardless of how many intervals the key has.
    """
    periods = stage(merge_periods(ranges, [*keys, "label"], ACTIVE_PERIOD_COLUMNS))
    starts = periods.select(
        *keys, *alias_columns(other_label=col("label"), other_start=col("period_from"))
    )
    bounds = ("period_from", "period_to")
    heavy_keys = find_heavy_keys(periods, keys, more_than=HEAVY_KEY_PERIOD_THRESHOLD)
    overlaps = join_points(
        periods,
        starts,
        keys,
        bounds,
        "other_start",
        cell_bits=SECONDS_TO_MONTHS,
        crowded=heavy_keys,
    ).filter(col("label") != col("other_label"))
    label_pair = alias_columns(
        label_a=least("label", "other_label"), label_b=greatest("label", "other_label")
    )
    return overlaps.select(*keys, *label_pair).distinct()


def count_concurrent_labels(intervals: DataFrame) -> DataFrame:
    """Count, for each pair of labels, the customers and transactions on which both were active at the same time."""
    ranges = stage(
        intervals.filter(has_duration() & col("label").isNotNull()).select(
            *TRANSACTION_COLUMNS,
            "label",
            *ACTIVE_PERIOD_COLUMNS,
            "reconstruction_status",
        )
    )
    # Within one transaction, intervals can overlap only if its history is parallel.
    transaction_overlaps = _find_overlapping_labels(
        ranges.filter(col("reconstruction_status") == PARALLEL_NO_UPDATE),
        TRANSACTION_COLUMNS,
    )
    return (
        union_by_name(
            _find_overlapping_labels(ranges, ["owner_entity_id"]), transaction_overlaps
        )
        .groupBy("label_a", "label_b")
        .agg(
            *alias_columns(
                owner_count=count_if(isnull("entity_id")),
                scope_count=count("entity_id"),
            )
        )
    )


def find_cross_team_overlaps(intervals: DataFrame, team: str = TEAM) -> DataFrame:
    """Find transactions with concurrent labels from ``team`` and another team, and when they first overlapped.

    Another team's interval first overlaps at its own start if an earlier interval of ``team`` is still
    active. Otherwise it does so at the next start for ``team``, if that precedes its end. A forward and
    a backward scan per transaction cover both cases without a self-join.
    """
    (start, end), is_own_team = map(col, ACTIVE_PERIOD_COLUMNS), col("team") == team
    entity_keys = ["entity_type", "entity_id"]

    def add_own_team_bounds(df: DataFrame, scan: Scan) -> DataFrame:
        with_previous_end = scan.running(
            df, earlier_reach=scans.running_max(when(is_own_team, end))
        )
        with_next_start = scan.running(
            with_previous_end,
            backward=True,
            next_start=scans.running_min(when(is_own_team, start)),
        )
        return scan.totals(
            with_next_start, ours_is_open=bool_or(is_own_team & is_open())
        ).filter(~is_own_team)

    ranges = intervals.filter(has_duration() & col("entity_id").isNotNull()).select(
        *entity_keys, "team", *ACTIVE_PERIOD_COLUMNS
    )
    overlap_at = when(col("earlier_reach") > start, start).when(
        col("next_start") < end, col("next_start")
    )
    both_open = is_open() & col("ours_is_open")
    return (
        by_group(
            stage_if_large(ranges),
            entity_keys,
            ["label_value_active_from", "team"],
            add_own_team_bounds,
        )
        .filter(overlap_at.isNotNull())
        .groupBy(*entity_keys, col("team").alias("other_team"))
        .agg(
            *alias_columns(
                first_overlap_at=F.min(overlap_at), still_overlapping=bool_or(both_open)
            )
        )
    )
