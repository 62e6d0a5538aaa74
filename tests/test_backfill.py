"""Tests for backfilling the change log from the snapshot, including idempotency."""

from labeltrail.functions.rows import union_by_name
from labeltrail.operators.backfill import to_change_log_rows, infer_missing_events
from labeltrail.plans.histories import backfill_change_log
from labeltrail.plans.lineage import Lineage
from labeltrail.storage.warehouse import Warehouse
from labeltrail.vocabulary import (
    AMBIGUOUS_PARALLEL_UPDATE,
    INCOMPLETE_HISTORY,
    LEFT_CENSORED,
    SINGLE_ACTIVE_LABEL,
)
from tests.builders import day, make_history, make_scope, write_sources
from tests.compare import assert_same_rows


def label(label_id, transaction_id, created_day, updated_day=None, deleted_day=None):
    days_by_column = {
        "created_at": created_day,
        "updated_at": updated_day,
        "_sdc_deleted_at": deleted_day,
    }
    return (
        make_scope(transaction_id)
        | {"id": label_id, "label": "B"}
        | {
            name: day_number and day(day_number)
            for name, day_number in days_by_column.items()
        }
    )


def test_backfills_only_recoverable_gaps(spark, tmp_path):
    events = (
        make_history(1, "U B@5")
        + make_history(2, "D B@5")
        + make_history(3, "I B@5")
        + make_history(4, "U B@5, D B@?")
    )
    labels = [
        label(10, 1, 1, 5),
        label(20, 2, 1, 3, 5),
        label(30, 3, 5),
        label(40, 4, 1),
        label(50, 5, None),
    ]
    labels += [label(60, 6, 4, 2, 3), label(70, 7, 1, 1), label(71, 7, 1)]
    actual = backfill_change_log(
        spark, write_sources(tmp_path, change_log=events, current_labels=labels)
    )
    expected = [
        (10, "INSERT", day(1), None, LEFT_CENSORED, SINGLE_ACTIVE_LABEL),
        (20, "INSERT", day(1), "B", INCOMPLETE_HISTORY, SINGLE_ACTIVE_LABEL),
        (60, "INSERT", day(4), None, None, SINGLE_ACTIVE_LABEL),
        (60, "UPDATE", day(4), "B", None, SINGLE_ACTIVE_LABEL),
        (60, "DELETE", day(4), "B", None, SINGLE_ACTIVE_LABEL),
        (70, "INSERT", day(1), None, None, AMBIGUOUS_PARALLEL_UPDATE),
        (70, "UPDATE", day(1), "B", None, AMBIGUOUS_PARALLEL_UPDATE),
        (71, "INSERT", day(1), "B", None, AMBIGUOUS_PARALLEL_UPDATE),
    ]
    columns = (
        "label_id",
        "event_type",
        "event_at",
        "label",
        "status_before",
        "status_after",
    )
    assert_same_rows(actual.select(*columns).collect(), expected)


def test_backfill_is_idempotent_and_leaves_no_missing_events(spark, messy, tmp_path):
    first_run, second_run = (
        backfill_change_log(spark, messy, tmp_path).collect() for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    lineage = Lineage(spark, messy)
    backfilled = to_change_log_rows(
        Warehouse(spark, tmp_path).table("backfilled_events").read()
    )
    assert backfilled.select("id").distinct().count() == len(first_run) > 0
    assert infer_missing_events(
        union_by_name(lineage.events, backfilled), lineage.current_labels
    ).isEmpty()
