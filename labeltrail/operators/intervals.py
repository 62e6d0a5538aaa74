"""Reconstruct the intervals in which each label value was active.

The log does not record which label an event belongs to, so starts have to be matched with ends. Both
reconstructions use FIFO matching: within a scope and pairing key (``lane``), the n-th end closes the
n-th start. They differ in which events they accept and in how they define the pairing key.

* Lenient reconstruction is best effort and accepts any history. It pairs by label value.
* Strict reconstruction classifies the history first and builds no intervals if it is unresolved. It pairs
  across the whole scope if only one label is ever active, and by value if labels coexist and never change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, explode, first, lead, lit, when

from labeltrail.functions.keys import scope_key
from labeltrail.functions.predicates import has_complete_scope, is_event, is_unresolved
from labeltrail.functions.text import typology, typology_group
from labeltrail.functions.times import format_timestamp, open_end_timestamp
from labeltrail.operators import scans
from labeltrail.operators.history import (
    attach_scope_status,
    is_label_change,
    apply_per_scope,
)
from labeltrail.operators.scans import Scan
from labeltrail.vocabulary import (
    DELETE,
    INSERT,
    LEFT_CENSORED,
    PARALLEL_NO_UPDATE,
    SCOPE_COLUMNS,
    UPDATE,
)

STRICT_COLUMNS = (
    "label_lifecycle_key",
    "label_value_interval_key",
    *SCOPE_COLUMNS,
    "lifecycle_number",
    "label",
    "interval_started_by",
    "interval_start_actor_type",
    "interval_start_event_type",
    "interval_start_event_id",
    "label_value_active_from",
    "label_value_active_to",
    "reconstruction_status",
)

# Transaction and scope key columns as named in the lenient table.
LENIENT_TRANSACTION_COLUMNS = ("label_owner_profile_id", "entity_id", "entity_type")
LENIENT_SCOPE_COLUMNS = (*LENIENT_TRANSACTION_COLUMNS, "team")

# Replaces the lifecycle number in the key of a history that could not be reconstructed.
UNRESOLVED_KEY_SUFFIX = "UNRESOLVED"


@dataclass(frozen=True)
class IntervalBoundary:
    """The ``condition`` for events that start (or end) an interval, and their pairing key (``lane``) within a scope."""

    condition: Column
    lane: Column


def pair_starts_with_ends(
    sequenced: DataFrame, scan: Scan, start: IntervalBoundary, end: IntervalBoundary
) -> DataFrame:
    """Return one row per start event, with its matching end event in ``end_*`` columns (null if unmatched).

    An event can be both an end and a start. Starts and ends are numbered separately per pairing key
    (in ``turn``) and matched in a window of at most two rows, which avoids a self-join.
    """
    start_flags = (
        when(start.condition & end.condition, lit([True, False]))
        .when(start.condition, lit([True]))
        .when(end.condition, lit([False]))
    )
    boundaries = sequenced.withColumn("_starts", explode(start_flags)).withColumn(
        "_lane", when(col("_starts"), start.lane).otherwise(end.lane)
    )
    numbered = scan.running(boundaries, within=["_lane", "_starts"], turn=scans.count())
    pair_window = Window.partitionBy(*scan.keys, "_lane", "turn").orderBy(
        desc("_starts")
    )
    end_columns = ("id", "event_position", "event_type", "label", "actor", "created_at")
    return numbered.withColumns(
        {f"end_{name}": lead(name).over(pair_window) for name in end_columns}
    ).where("_starts")


def _active_period_columns() -> dict[str, Column]:
    return {
        "label_value_active_from": col("created_at"),
        "label_value_active_to": coalesce("end_created_at", open_end_timestamp()),
    }


def pair_leniently(sequenced: DataFrame, scan: Scan) -> DataFrame:
    """Pair start and end events under the lenient rules, and add each pair's active period.

    A DELETE ends its own value and an UPDATE ends the previous event's value, which is a heuristic
    when labels coexist. An interval with a null value or a null scope column is never closed.
    """
    ended_value = when(is_event(DELETE), col("label")).when(
        is_label_change(), col("previous_label")
    )
    start = IntervalBoundary(is_event(INSERT) | is_label_change(), col("label"))
    end = IntervalBoundary(ended_value.isNotNull() & has_complete_scope(), ended_value)
    return pair_starts_with_ends(sequenced, scan, start, end).withColumns(
        _active_period_columns()
    )


def pair_strictly(classified: DataFrame, scan: Scan) -> DataFrame:
    """Pair start and end events under the strict rules, keeping only the first event of each unresolved scope."""
    status = col("reconstruction_status")
    is_first = col("event_position") == 1
    # A left-censored history has no INSERT, so its negated active count is the running count of DELETEs.
    prior_delete_count = -col("active_label_count") - is_event(DELETE).cast("int")
    is_pairable = ~is_unresolved() & (
        (status != LEFT_CENSORED) | (prior_delete_count == 0)
    )
    is_implicit_start = is_first & (is_unresolved() | (status == LEFT_CENSORED))
    pairing_key = when(status == PARALLEL_NO_UPDATE, col("label")).otherwise("")
    start = IntervalBoundary(
        is_implicit_start | (is_pairable & (is_event(INSERT) | is_label_change())),
        pairing_key,
    )
    end = IntervalBoundary(
        is_pairable
        & ~is_first
        & (is_event(DELETE) | is_label_change())
        & pairing_key.isNotNull(),
        pairing_key,
    )
    return pair_starts_with_ends(classified, scan, start, end).withColumns(
        _active_period_columns()
    )


def lenient_intervals(events: DataFrame) -> DataFrame:
    """Build one interval per INSERT or value-changing UPDATE, even for inconsistent histories.

    Events are paired by sequence number rather than time, so an orphaned DELETE can produce an interval
    that ends before it starts. Such intervals contain no timestamp and link to nothing.
    """
    return apply_per_scope(events, pair_leniently).select(
        scope_key("label", "id").alias("label_uid"),
        col("owner_entity_id").alias("label_owner_profile_id"),
        "entity_id",
        "entity_type",
        "team",
        "label",
        typology_group().alias("typology_group_raw"),
        typology().alias("typology"),
        col("actor").alias("label_value_started_by"),
        col("end_actor").alias("label_value_ended_by"),
        "label_created_at",
        "label_value_active_from",
        "label_value_active_to",
        col("event_type").alias("label_start_event_type"),
        col("end_event_type").alias("label_end_event_type"),
        col("id").alias("label_start_event_id"),
        col("end_id").alias("label_end_event_id"),
    )


def distinct_intervals(intervals: DataFrame) -> DataFrame:
    """Remove the exact duplicates that replayed events cause in lenient intervals.

    The start and end event ids determine every other column, so unused columns can still be pruned. Grouping
    also by transaction reuses the existing partitioning, and by typology group allows predicate pushdown on it.
    """
    keys = [
        "label_start_event_id",
        "label_end_event_id",
        *LENIENT_TRANSACTION_COLUMNS,
        "typology_group_raw",
    ]
    first_values = [
        first(name).alias(name) for name in intervals.columns if name not in keys
    ]
    return intervals.groupBy(*keys).agg(*first_values).select(*intervals.columns)


def _pair_strict_events(events: DataFrame, status_filter: Column) -> DataFrame:
    """Apply ``pair_strictly`` to the complete scopes matching ``status_filter`` and select the output columns."""
    paired = apply_per_scope(
        events.where(has_complete_scope()),
        lambda sequenced, scan: pair_strictly(
            attach_scope_status(sequenced, scan).where(status_filter), scan
        ),
    )
    lifecycle_number = col("lifecycle_number")
    is_relabelled = col("end_event_type").eqNullSafe(UPDATE)
    key_suffix = when(is_unresolved(), UNRESOLVED_KEY_SUFFIX).otherwise(
        lifecycle_number.cast("string")
    )
    return paired.select(
        scope_key(key_suffix).alias("label_lifecycle_key"),
        scope_key("id").alias("label_value_interval_key"),
        *SCOPE_COLUMNS,
        lifecycle_number,
        "label",
        col("actor").alias("interval_started_by"),
        col("actor_type").alias("interval_start_actor_type"),
        col("event_type").alias("interval_start_event_type"),
        col("id").alias("interval_start_event_id"),
        "label_value_active_from",
        "label_value_active_to",
        "reconstruction_status",
        col("label_created_at").alias("lifecycle_created_at"),
        when(lifecycle_number > 0, INSERT).otherwise(UPDATE).alias("origin_event_type"),
        is_relabelled.alias("is_relabelled"),
        when(is_relabelled, col("end_label")).alias("next_label"),
    )


def strict_intervals(events: DataFrame) -> DataFrame:
    """Build the intervals of single-label, parallel and left-censored histories.

    Scopes with a null column are excluded. Besides ``STRICT_COLUMNS``, each interval records how its
    lifecycle began (``lifecycle_created_at``, ``origin_event_type``) and, if an UPDATE ended it,
    the new label (``is_relabelled``, ``next_label``).
    """
    return _pair_strict_events(events, ~is_unresolved())


def strict_histories(events: DataFrame) -> DataFrame:
    """Build the strict intervals, plus one placeholder row for each unresolved history."""
    paired = _pair_strict_events(events, lit(True))
    placeholder_columns = (
        "label_lifecycle_key",
        *SCOPE_COLUMNS,
        "reconstruction_status",
    )
    is_resolved = ~is_unresolved()
    return paired.withColumns(
        {
            name: when(is_resolved, col(name))
            for name in paired.columns
            if name not in placeholder_columns
        }
    )


def filter_resolved_intervals(histories: DataFrame) -> DataFrame:
    """Drop the placeholder rows from the output of ``strict_histories``."""
    return histories.where(~is_unresolved())


def cast_interval_ends_to_string(intervals: DataFrame) -> DataFrame:
    """Format interval ends as strings, since pandas and many clients cannot represent the year 9999."""
    return intervals.withColumn(
        "label_value_active_to", format_timestamp(col("label_value_active_to"))
    )
