"""Putting each scope's label events in order and deciding whether they tell a complete story."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from labeltrail.functions.predicates import has_complete_scope, is_event
from labeltrail.operators import scans
from labeltrail.operators.joins import semi_join
from labeltrail.operators.scans import Scan, by_group
from labeltrail.vocabulary import (
    AMBIGUOUS_PARALLEL_UPDATE,
    DELETE,
    INCOMPLETE_HISTORY,
    INSERT,
    LEFT_CENSORED,
    OWNER_TYPE,
    PARALLEL_NO_UPDATE,
    SCOPE_COLUMNS,
    SINGLE_ACTIVE_LABEL,
    TEAM,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
    UPDATE,
)

EVENT_ORDER = ("created_at", "id")
SEQUENCE_COLUMNS = (
    "id",
    *SCOPE_COLUMNS,
    "label",
    "event_type",
    "actor",
    "actor_type",
    "created_at",
    "event_position",
    "previous_label",
    "lifecycle_number",
    "active_label_count",
    "label_created_at",
)
DIAGNOSIS_COLUMNS = (
    *SCOPE_COLUMNS,
    "insert_count",
    "update_count",
    "delete_count",
    "undated_count",
    "invalid_update_count",
    "min_count_before",
    "max_count_after",
    "active_count_range",
    "first_event_type",
    "reconstruction_status",
)


def transaction_events(
    log: DataFrame,
    team: str | None = TEAM,
    owner_type: str = OWNER_TYPE,
    entity_types: Sequence[str] = TRANSACTION_TYPES,
) -> DataFrame:
    """The rows about one team's labels on customer transactions; ``None`` means every named team."""
    required = {"owner_entity_type": owner_type} | (
        {} if team is None else {"team": team}
    )
    selected = col("team").isNotNull() & col("entity_type").isin(*entity_types)
    for name, value in required.items():
        selected &= col(name) == value
    # As literals, these columns drop out of later sorts and shuffles.
    return log.filter(selected).withColumns(
        {name: lit(value) for name, value in required.items()}
    )


def get_distinct_scopes(rows: DataFrame) -> DataFrame:
    """The distinct scopes that occur in ``rows``."""
    return rows.select(*SCOPE_COLUMNS).distinct()


def get_full_history(log: DataFrame, scopes: DataFrame) -> DataFrame:
    """Every row of the scopes that occur in ``scopes``, whenever it happened."""
    return semi_join(log, scopes, SCOPE_COLUMNS)


def apply_per_scope(
    events: DataFrame, work: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    """Apply ``work`` to the events of every scope, after adding the columns of ``event_sequence``."""

    def in_sequence(rows: DataFrame, scan: Scan) -> DataFrame:
        return work(
            _add_sequence_columns(rows, scan), scan.ordered_by("event_position")
        )

    return by_group(
        events, SCOPE_COLUMNS, EVENT_ORDER, in_sequence, shuffle_on=TRANSACTION_COLUMNS
    )


def sequence_events(events: DataFrame) -> DataFrame:
    """Each event with its place in its scope's history. Repeated rows count as separate events.

    ``lifecycle_number`` counts the INSERTs so far, so 0 means that the creation was not observed.
    ``active_label_count`` is INSERTs minus DELETEs and goes negative on broken histories.
    ``label_created_at`` is when the lifecycle was first seen; an UPDATE never resets it.
    """
    return apply_per_scope(
        events, lambda sequenced, _scan: sequenced.select(*SEQUENCE_COLUMNS)
    )


def _label_count_delta() -> Column:
    return when(is_event(INSERT), 1).when(is_event(DELETE), -1).otherwise(0)


def _add_sequence_columns(events: DataFrame, scan: Scan) -> DataFrame:
    time = col("created_at")
    inserts = is_event(INSERT)
    scanned = scan.running(
        events,
        event_position=scans.count(),
        lifecycle_number=scans.count(inserts),
        active_label_count=scans.total(_label_count_delta()),
        previous_label=scans.Lag(col("label")),
        _first_seen_at=scans.running_min(time),
        _last_inserted_at=scans.running_max(when(inserts, time)),
        _undated_inserts=scans.count(inserts & time.isNull()),
    )
    # Undated events sort last, so a lifecycle that starts undated has no dated event at all.
    created_at = when(col("lifecycle_number") == 0, col("_first_seen_at")).when(
        col("_undated_inserts") == 0, col("_last_inserted_at")
    )
    return scanned.withColumn("label_created_at", created_at)


def is_label_change() -> Column:
    """Whether a sequenced event is an UPDATE to a label other than the preceding event's."""
    return is_event(UPDATE) & ~col("label").eqNullSafe(col("previous_label"))


def _first_event_type() -> Column:
    return when(col("event_position") == 1, col("event_type"))


def _diagnostic_aggregates() -> dict[str, Column]:
    """The aggregates over a sequenced history on which its status rests."""
    active = col("active_label_count")
    return {
        "insert_count": count_if(is_event(INSERT)),
        "update_count": count_if(is_event(UPDATE)),
        "undated_count": count_if(col("created_at").isNull()),
        "invalid_update_count": count_if(is_event(UPDATE) & (active != 1)),
        "min_count_before": F.min(active - _label_count_delta()),
        "max_count_after": F.max(active),
        "opens_with_update": bool_or(_first_event_type() == UPDATE),
        "opens_without_insert": bool_or(_first_event_type() != INSERT),
    }


def _reconstruction_status() -> Column:
    all_dated = col("undated_count") == 0
    overlapping = col("max_count_after") > 1
    return (
        when(
            col("opens_with_update") & (col("insert_count") == 0) & all_dated,
            LEFT_CENSORED,
        )
        .when(
            ~all_dated | col("opens_without_insert") | (col("min_count_before") < 0),
            INCOMPLETE_HISTORY,
        )
        .when(
            overlapping,
            when(col("update_count") > 0, AMBIGUOUS_PARALLEL_UPDATE).otherwise(
                PARALLEL_NO_UPDATE
            ),
        )
        .when(col("invalid_update_count") > 0, INCOMPLETE_HISTORY)
        .otherwise(SINGLE_ACTIVE_LABEL)
    )


def attach_scope_status(sequenced: DataFrame, scan: Scan) -> DataFrame:
    """Give every sequenced event its scope's ``reconstruction_status``; null if the scope has a null."""
    symptoms = _diagnostic_aggregates()
    status = when(has_complete_scope(), _reconstruction_status())
    return (
        scan.totals(sequenced, **symptoms)
        .withColumn("reconstruction_status", status)
        .drop(*symptoms)
    )


def classify_histories(events: DataFrame, **measures: Column) -> DataFrame:
    """One row per whole scope: its status, the symptoms behind it and any further ``measures``.

    ``measures`` are aggregates over the columns of ``event_sequence``.
    """
    aggregates = [
        column.alias(name)
        for name, column in (_diagnostic_aggregates() | measures).items()
    ]
    summary = apply_per_scope(
        events.filter(has_complete_scope()),
        lambda sequenced, scan: sequenced.groupBy(*scan.keys).agg(*aggregates),
    )
    return summary.withColumn("reconstruction_status", _reconstruction_status())


def build_scope_diagnostics(events: DataFrame) -> DataFrame:
    """Say for each scope whether its history is exact, left-censored, ambiguous or incomplete, and why."""
    return classify_histories(
        events,
        delete_count=count_if(is_event(DELETE)),
        active_count_range=F.max("active_label_count") - F.min("active_label_count"),
        first_event_type=F.max(_first_event_type()),
    ).select(*DIAGNOSIS_COLUMNS)
