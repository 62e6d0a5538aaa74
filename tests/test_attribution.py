"""Tests for label id recovery, origin case attribution and evidence audits, using manually verified cases."""

from decimal import Decimal

import pytest

from labeltrail import vocabulary as v
from labeltrail.operators.attribution import label_evidence, recover_label_ids
from labeltrail.operators.audit import find_evidence_violations, validation_report
from labeltrail.operators.intervals import strict_histories, strict_intervals
from labeltrail.sources.scratch import stage
from tests.builders import (
    OPEN_END_TIME,
    make_association,
    day,
    make_source_df,
    make_history,
    make_scope,
)
from tests.stories import make_scenario_events

SOFT_DELETED = {"_sdc_deleted_at": day(9)}

# Per transaction: its events, its snapshot rows, and the (case, day) associations of the first snapshot row.
CASES = {
    "soft-deleted": ("I A@1", [{"label": "A"} | SOFT_DELETED], []),
    "ended": ("I A@1, U B@2, D B@3", [{"label": "B"}], [(10, 1)]),
    "association withdrawn": ("I A@1", [{"label": "A"}], [(10, 1, SOFT_DELETED)]),
    "one origin": ("I A@1, U B@2", [{"label": "B"}], [(10, 1), (10, 1), (11, 5)]),
    "two origins": ("I A@1", [{"label": "A"}], [(10, 1), (11, 1)]),
    "earlier case": ("I A@3", [{"label": "A"}], [(10, 1)]),
    "caseless association": ("I A@1", [{"label": "A"}], [(None, 1)]),
    "creation unseen": ("U A@1", [{"label": "A"}], [(10, 1)]),
    "changed at once": ("I A@1, U B@1", [{"label": "B"}], [(10, 1)]),
    "null value": ("I ?@1", [{"label": None}], [(10, 1)]),
    "two ids": ("I A@1", [{"label": "A"}, {"label": "A"}], []),
}


def build_evidence(spark, events, labels=(), bridge=()):
    histories = stage(strict_histories(make_source_df(spark, "change_log", events)))
    return stage(
        label_evidence(
            histories,
            make_source_df(spark, "current_labels", labels),
            make_source_df(spark, "case_bridge", bridge),
        )
    )


@pytest.fixture(scope="module")
def evidence(spark):
    events, labels, bridge = [], [], []
    for name, (history_spec, snapshot, associations) in CASES.items():
        events += make_history(name, history_spec)
        bridge += [
            make_association(len(labels), case_id, day(day_number), **dict(*overrides))
            for case_id, day_number, *overrides in associations
        ]
        labels += [
            make_scope(name) | row | {"id": len(labels) + offset}
            for offset, row in enumerate(snapshot)
        ]
    return build_evidence(spark, events, labels, bridge)


@pytest.mark.parametrize(
    ("name", "status", "active", "cases", "same_day", "origin"),
    [
        ("soft-deleted", v.NO_LABEL_ID, [False], None, None, None),
        ("ended", v.NO_LABEL_ID, [False, False], None, None, None),
        ("association withdrawn", v.NO_ASSOCIATION, [True], None, None, None),
        ("one origin", v.UNIQUE_ORIGIN, [False, True], [10, 11], 1, 10),
        ("two origins", v.MULTIPLE_SAME_DAY_CASES, [True], [10, 11], 2, None),
        ("earlier case", v.OTHER_DAYS_ONLY, [True], [10], 0, None),
        ("caseless association", v.OTHER_DAYS_ONLY, [True], [], 0, None),
        ("creation unseen", v.ORIGIN_NOT_OBSERVED, [True], [10], 0, None),
        ("changed at once", v.UNIQUE_ORIGIN, [False, True], [10], 1, 10),
        ("null value", v.NO_LABEL_ID, [False], None, None, None),
        ("two ids", v.NO_ASSOCIATION, [True] * 4, None, None, None),
    ],
)
def test_attribution(evidence, name, status, active, cases, same_day, origin):
    rows = sorted(
        evidence.filter(evidence.entity_id == name).collect(),
        key=lambda row: row.interval_start_event_id,
    )
    assert [row.is_currently_active for row in rows] == active
    for row in rows:
        assert (row.case_attribution_status, row.retained_case_ids) == (status, cases)
        assert (row.same_day_case_count, row.candidate_origin_case_id) == (
            same_day,
            origin,
        )


def test_update_at_open_end_timestamp_does_not_drop_or_duplicate_label_ids(spark):
    insert, *updates = make_history(1, "I A@1, U B@2, U A@3, U C@4")
    intervals = strict_intervals(
        make_source_df(
            spark,
            "change_log",
            [insert, *[row | {"created_at": OPEN_END_TIME} for row in updates]],
        )
    )
    labels = make_source_df(
        spark,
        "current_labels",
        [
            make_scope(1) | {"id": 7, "label": "A"},
            make_scope(1) | {"id": 8, "label": "B"},
        ],
    )
    assert sorted(
        row.label_id for row in recover_label_ids(intervals, labels).collect()
    ) == [7, 8]


def test_audits_detect_lifecycle_with_two_label_ids(evidence):
    counts = {
        row.status: (row.row_count, row.lifecycle_count)
        for row in validation_report(evidence).collect()
    }
    assert (
        counts["DUPLICATE_NON_NULL_INTERVAL_KEYS"]
        == counts["LIFECYCLES_WITH_MULTIPLE_ACTIVE_INTERVALS"]
        == (4, 1)
    )
    violations = find_evidence_violations(evidence).select(
        "violation", "entity_id", "row_count", "label_id_count"
    )
    assert sorted(violations.collect()) == [
        ("DUPLICATE_INTERVAL_KEY", "two ids", 4, 2),
        ("MULTIPLE_ACTIVE_INTERVALS", "two ids", 4, 2),
    ]


def test_validation_report_returns_expected_rows_in_order(spark):
    assert validation_report(
        build_evidence(spark, make_scenario_events())
    ).collect() == [
        ("CASE_ATTRIBUTION_STATUS", v.NO_LABEL_ID, 22, 18, Decimal("69.23")),
        ("CASE_ATTRIBUTION_STATUS", v.HISTORY_UNRESOLVED, 8, 8, Decimal("30.77")),
        ("QUALITY_CHECK", "TOTAL", 30, 26, 100),
        ("QUALITY_CHECK", "DUPLICATE_NON_NULL_INTERVAL_KEYS", 0, 0, 0),
        ("QUALITY_CHECK", "LIFECYCLES_WITH_MULTIPLE_ACTIVE_INTERVALS", 0, 0, 0),
        ("QUALITY_CHECK", "ROWS_WITH_CANDIDATE_ORIGIN_CASE", 0, 0, 0),
        ("QUALITY_CHECK", "ROWS_WITH_LABEL_ID", 0, 0, 0),
        ("RECONSTRUCTION_STATUS", v.SINGLE_ACTIVE_LABEL, 12, 9, Decimal("34.62")),
        ("RECONSTRUCTION_STATUS", v.PARALLEL_NO_UPDATE, 7, 7, Decimal("26.92")),
        ("RECONSTRUCTION_STATUS", v.INCOMPLETE_HISTORY, 6, 6, Decimal("23.08")),
        ("RECONSTRUCTION_STATUS", v.AMBIGUOUS_PARALLEL_UPDATE, 2, 2, Decimal("7.69")),
        ("RECONSTRUCTION_STATUS", v.LEFT_CENSORED, 3, 2, Decimal("7.69")),
    ]
