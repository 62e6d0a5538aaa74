"""Backfill the change log from the snapshot for labels that predate their logged history or have none."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    when,
)

from labeltrail.functions.predicates import has_complete_scope
from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.operators.history import classify_histories, get_full_history
from labeltrail.operators.joins import lookup
from labeltrail.sources.loads import DELETED_AT_COLUMN
from labeltrail.sources.scratch import stage_if_large
from labeltrail.vocabulary import DELETE, EVENT_TYPES, INSERT, SCOPE_COLUMNS, UPDATE

# A backfilled event id stores the label id in this many low bits and the event type rank in the high bits.
_LABEL_ID_BITS = 60


def infer_missing_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Infer events missing from the log using the snapshot's ``labels``, each with its scope's ``status_before``.

    A label created before all of its scope's events gets an INSERT. If the scope has no events, it also
    gets its last UPDATE and its DELETE, each timestamped no earlier than the preceding event. The snapshot
    holds only the latest value, so an INSERT has a null label if an UPDATE may have changed it. Scopes
    with an undated event are skipped because the event order is unknown.
    """
    histories = classify_histories(events, first_logged_at=F.min("created_at"))
    logged_scopes = histories.withColumnRenamed(
        "reconstruction_status", "status_before"
    )
    is_unlogged = isnull("status_before")
    was_updated = isnotnull("updated_at")
    label = col("label")
    predates_log = (col("undated_count") == 0) & (
        col("created_at") < col("first_logged_at")
    )
    initial_label = when(
        ~(was_updated & (is_unlogged | (col("update_count") > 0))), label
    )
    updated_at = when(is_unlogged & was_updated, greatest("created_at", "updated_at"))
    deleted_at = when(
        is_unlogged & isnotnull(DELETED_AT_COLUMN),
        greatest("created_at", "updated_at", DELETED_AT_COLUMN),
    )
    event_specs = (
        (INSERT, col("created_at"), initial_label),
        (UPDATE, updated_at, label),
        (DELETE, deleted_at, label),
    )
    inferred_events = explode_rows(
        {"event_type": event_type, "event_at": event_at, "label": value}
        for event_type, event_at, value in event_specs
    )
    return (
        lookup(
            labels.filter(has_complete_scope() & isnotnull("created_at")),
            logged_scopes,
            SCOPE_COLUMNS,
            "left",
        )
        .filter(is_unlogged | predates_log)
        .select(
            col("id").alias("label_id"),
            *SCOPE_COLUMNS,
            "status_before",
            inferred_events
        )
        .filter(isnotnull("event_at"))
        .select(
            "label_id",
            "event_type",
            "event_at",
            *SCOPE_COLUMNS,
            "label",
            "status_before"
        )
    )


def to_change_log_rows(inferred_events: DataFrame) -> DataFrame:
    """Map inferred events to the change log schema, with negative ids that break timestamp ties by event type."""
    type_rank = (
        array_position(lit(list(EVENT_TYPES)), col("event_type")) - len(EVENT_TYPES) - 2
    )
    event_id = shiftleft(type_rank, _LABEL_ID_BITS) + pmod(
        "label_id", lit(2**_LABEL_ID_BITS)
    )
    return inferred_events.select(
        *alias_columns(id=event_id, created_at=col("event_at")),
        *SCOPE_COLUMNS,
        "label",
        "event_type"
    )


def with_status_after(inferred_events: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``status_after``, the scope's status once all inferred events are combined with its logged ``events``."""
    backfilled_log = union_by_name(
        stage_if_large(get_full_history(events, inferred_events)),
        to_change_log_rows(inferred_events),
    )
    statuses = classify_histories(backfilled_log).select(
        *SCOPE_COLUMNS, col("reconstruction_status").alias("status_after")
    )
    return lookup(inferred_events, statuses, SCOPE_COLUMNS)
