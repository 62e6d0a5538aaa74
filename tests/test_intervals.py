"""Tests for lenient and strict interval reconstruction on hand-written and generated histories."""

from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labeltrail.operators.history import (
    sequence_events,
    build_scope_diagnostics,
    transaction_events,
)
from labeltrail.operators.intervals import (
    distinct_intervals,
    lenient_intervals,
    strict_histories,
    strict_intervals,
)
from labeltrail.operators.sampling import sample_scopes, get_sampled_histories
from labeltrail.parameters import Sample
from labeltrail.plans.lineage import Lineage
from labeltrail.vocabulary import SCOPE_COLUMNS, UNRESOLVED_STATUSES
from tests.builders import OPEN_END_TIME, make_source_df, make_history
from tests.compare import assert_same_rows
from tests.stories import SCENARIOS, make_scenario_events


@pytest.fixture(scope="module")
def events(either_spark):
    return transaction_events(
        make_source_df(either_spark, "change_log", reversed(make_scenario_events()))
    )


def tell(intervals_df, start_id_column, get_suffix):
    """Format each transaction's intervals in the notation used by SCENARIOS."""
    formatted = {name: [] for name in SCENARIOS}
    for row in sorted(intervals_df.collect(), key=lambda row: row[start_id_column]):
        start = row.label_value_active_from.day if row.label_value_active_from else "?"
        end = (
            ""
            if row.label_value_active_to == OPEN_END_TIME
            else row.label_value_active_to.day
        )
        formatted[row.entity_id].append(
            f"{row.label or '?'} {start}-{end} {get_suffix(row)}"
        )
    return {name: ", ".join(parts) for name, parts in formatted.items()}


def test_lenient_intervals(events):
    actual = tell(
        lenient_intervals(events),
        "label_start_event_id",
        lambda row: row.label_created_at.day,
    )
    assert actual == {name: lenient for name, (_, lenient, _, _) in SCENARIOS.items()}


def test_strict_intervals(events):
    actual = tell(
        strict_intervals(events),
        "interval_start_event_id",
        lambda row: row.lifecycle_number,
    )
    assert actual == {name: strict for name, (*_, strict) in SCENARIOS.items()}


def test_reconstruction_statuses(events):
    actual = {
        row.entity_id: row.reconstruction_status
        for row in build_scope_diagnostics(events).collect()
    }
    assert actual == {
        name: status for name, (_, _, status, _) in SCENARIOS.items() if status
    }


def test_unresolved_history_yields_single_placeholder_row(events):
    rows = [
        row
        for row in strict_histories(events).collect()
        if row.reconstruction_status in UNRESOLVED_STATUSES
    ]
    assert sorted(row.entity_id for row in rows) == sorted(
        name for name in SCENARIOS if SCENARIOS[name][2] in UNRESOLVED_STATUSES
    )
    non_null_columns = {
        name
        for row in rows
        for name, value in row.asDict().items()
        if value is not None
    }
    assert non_null_columns == {
        "label_lifecycle_key",
        *SCOPE_COLUMNS,
        "reconstruction_status",
    }


def test_duplicate_rows_count_as_separate_events(either_spark):
    insert, delete = make_history(1, "I A@1, D A@2")
    events = make_source_df(
        either_spark, "change_log", [insert] * 200 + [delete] * 3
    ).repartition(7)
    sequence = (
        sequence_events(events).select("event_position", "lifecycle_number").collect()
    )
    assert sorted(sequence) == [
        (position, min(position, 200)) for position in range(1, 204)
    ]
    closed_df = strict_intervals(events).filter("label_value_active_to < '9999-01-01'")
    assert sorted(row.lifecycle_number for row in closed_df.collect()) == [1, 2, 3]
    assert distinct_intervals(lenient_intervals(events)).count() == 2


def test_filter_keeps_only_transaction_labels_for_team(spark):
    variants = [
        {"team": "aml"},
        {"team": None},
        {"owner_entity_type": "BUSINESS"},
        {"entity_type": "TRANSFER "},
    ]
    log_df = make_source_df(
        spark,
        "change_log",
        [
            event
            for overrides in [{}, *variants]
            for event in make_history(1, "I A@1", **overrides)
        ],
    )
    assert transaction_events(log_df).count() == 1
    assert sorted(
        row.team for row in transaction_events(log_df, team=None).collect()
    ) == ["AML", "aml"]


lifecycles = st.lists(st.text("ABC", min_size=1, max_size=4), min_size=1, max_size=3)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(lifecycles, min_size=25, max_size=40))
def test_valid_histories_yield_same_contiguous_intervals_in_strict_and_lenient_modes(
    spark, scopes
):
    log_rows = []
    for entity_id, values_per_lifecycle in enumerate(scopes):
        operations = []
        for values in values_per_lifecycle:
            operations += [
                f"I {values[0]}",
                *[f"U {value}" for value in values[1:]],
                f"D {values[-1]}",
            ]
        operations = operations[:-1] if entity_id % 2 else operations
        log_rows += make_history(
            entity_id,
            ", ".join(
                f"{operation}@{day_number}"
                for day_number, operation in enumerate(operations)
            ),
        )
    events = make_source_df(spark, "change_log", log_rows)
    columns = ["entity_id", "label_value_active_from", "label_value_active_to", "label"]
    strict_rows = sorted(
        strict_intervals(events).select(*columns, "label_lifecycle_key").collect()
    )
    assert_same_rows(
        lenient_intervals(events).select(*columns).collect(),
        [row[:-1] for row in strict_rows],
    )
    for _, lifecycle in groupby(strict_rows, lambda row: row.label_lifecycle_key):
        assert all(
            previous.label_value_active_to == current.label_value_active_from
            for previous, current in pairwise(lifecycle)
        )


def test_sample_contains_complete_histories(spark, messy):
    events = Lineage(spark, messy).events
    sample = Sample(buckets=3)
    expected_df = strict_histories(events).join(
        sample_scopes(events, sample), list(SCOPE_COLUMNS), "left_semi"
    )
    actual = (
        strict_histories(get_sampled_histories(events.repartition(5), sample))
        .select(*expected_df.columns)
        .collect()
    )
    assert actual
    assert_same_rows(actual, expected_df.collect())
