"""Tests for each rule that links a label to the fact table.

The baseline is a transfer labelled from day 10 to day 20, with one payment of 100 pounds on day 1
and one case for the payment's owner, resolved on day 15. Each test case varies one aspect of it.
"""

from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc

from labeltrail.plans import links, models
from labeltrail.vocabulary import CARD, DIRECT_DEBIT, TRANSFER
from tests.builders import day, make_history, movement, write_sources


@dataclass
class LinkingTestCase:
    """Baseline overrides, with the expected link ranks and supporting row count for each payment in the fact table."""

    ranks: list[int]
    support: list[int]
    story: str = "I TAX.X@10, D TAX.X@20"
    kind: str = TRANSFER
    spelling: str = "{}"
    step: dict = field(default_factory=dict)
    payment_count: int = 1
    versions: tuple[dict, ...] = ({},)
    subjects: tuple[dict, ...] = ({},)
    resolutions: tuple[tuple[float | None, ...], ...] = ((15,),)


def versions_completed_at(timestamp):
    return ({"action_completed_at_timestamp": timestamp},)


CASES = {
    "plain": LinkingTestCase([1], [1]),
    "labelled on day 90": LinkingTestCase(
        [1], [1], versions=versions_completed_at(datetime(2026, 6, 12, 0, 1))
    ),
    "labelled on day 91": LinkingTestCase(
        [1], [], versions=versions_completed_at(datetime(2026, 6, 11, 23, 59))
    ),
    "labelled before completion": LinkingTestCase(
        [1], [1], versions=versions_completed_at(day(12))
    ),
    "undated payment": LinkingTestCase([1], [], versions=versions_completed_at(None)),
    "an update keeps the creation day": LinkingTestCase(
        [1], [1], story="I A@81, U B@101", resolutions=((111,),)
    ),
    "case at the start": LinkingTestCase([1], [1], resolutions=((10,),)),
    "case at the end": LinkingTestCase([], [], resolutions=((20,),)),
    "open case": LinkingTestCase([], [], resolutions=((None,),)),
    "date on the first day": LinkingTestCase(
        [],
        [],
        resolutions=((),),
        subjects=({"reporting_case_resolution_date": day(10)},),
    ),
    "date on a later day": LinkingTestCase(
        [1],
        [1],
        resolutions=((),),
        subjects=({"reporting_case_resolution_date": day(11)},),
    ),
    "reopened case links early": LinkingTestCase([], [], resolutions=((5, 15),)),
    "padded transfer id": LinkingTestCase([1], [1], spelling="00{}"),
    "padded card id": LinkingTestCase([1], [1], kind=CARD, spelling="00{}"),
    "padded debit id": LinkingTestCase([], [], kind=DIRECT_DEBIT, spelling="00{}"),
    "plain debit id": LinkingTestCase([1], [1], kind=DIRECT_DEBIT),
    "unreadable id": LinkingTestCase([], [], spelling="x{}"),
    "card deposit": LinkingTestCase(
        [1], [1], kind=CARD, step={"balance_step_type": "DEPOSIT"}
    ),
    "debit deposit": LinkingTestCase(
        [], [], kind=DIRECT_DEBIT, step={"balance_step_type": "DEPOSIT"}
    ),
    "copied transfer step": LinkingTestCase([1], [1], step={"not_duplicate": 0}),
    "copied card step": LinkingTestCase([], [], kind=CARD, step={"not_duplicate": 0}),
    "primary subject without alert": LinkingTestCase(
        [1],
        [],
        subjects=(
            {},
            {"is_primary_alerted_profile": True, "subject_alert_type_enhanced": None},
        ),
    ),
    "two payments, two cases": LinkingTestCase(
        [1, 1, 2, 2], [2, 2], payment_count=2, resolutions=((15,), (16,))
    ),
    "a case per interval": LinkingTestCase(
        [1, 1], [2], story="I A@10, U B@16", resolutions=((15,), (17,))
    ),
    "fraud": LinkingTestCase([], [], story="I FRAUD.X@10"),
    "lower-case fraud": LinkingTestCase([1], [1], story="I fraud.x@10"),
    "restated payment": LinkingTestCase(
        [1, 1],
        [2],
        versions=(
            {},
            {"action_amount_gbp": Decimal(90), "action_completed_at_timestamp": day(2)},
        ),
    ),
    "repeated payment": LinkingTestCase([1], [1], versions=({}, {})),
    "someone else's payment": LinkingTestCase([], [], versions=({"profile_id": -1},)),
}
CASE_BASE_IDS = {name: 10 * index for index, name in enumerate(CASES, start=1)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    change_log = []
    steps = []
    debits = []
    movements = []
    subjects = []
    case_base = []
    for name, test_case in CASES.items():
        base_id = CASE_BASE_IDS[name]
        change_log += make_history(
            test_case.spelling.format(base_id),
            test_case.story,
            owner_entity_id=str(base_id),
            entity_type=test_case.kind,
        )
        debits.append({"id": base_id, "balance_transaction_id": -base_id})
        for payment_id in range(base_id, base_id + test_case.payment_count):
            ids = {
                "action_id": payment_id,
                "request_id": base_id,
                "plastic_transaction_id": base_id,
                "balance_transaction_id": -base_id,
            }
            steps.append(
                ids
                | {"balance_step_type": "WITHDRAWAL", "not_duplicate": 1}
                | test_case.step
            )
            movements += [
                movement(payment_id, profile_id=base_id) | version
                for version in test_case.versions
            ]
        for case_id, resolution_days in enumerate(test_case.resolutions, start=base_id):
            subject = {
                "profile_id": base_id,
                "case_id_inv": case_id,
                "subject_alert_type_enhanced": "SPIKE",
            }
            subjects += [subject | overrides for overrides in test_case.subjects]
            case_base += [
                {
                    "case_id_inv": case_id,
                    "case_resolution_timestamp": day_number and day(day_number),
                }
                for day_number in resolution_days
            ]
    return write_sources(
        tmp_path_factory.mktemp("linking"),
        change_log=change_log,
        action_steps=steps,
        direct_debits=debits,
        movements=movements,
        case_subjects=subjects,
        case_base=case_base,
    )


@pytest.fixture(scope="module")
def results(spark, source, tmp_path_factory):
    target = tmp_path_factory.mktemp("models")
    return [
        job(spark, source, target).collect()
        for job in (models.investigation_base, models.action_fact)
    ]


def filter_by_test_case(rows, name):
    return [
        row
        for row in rows
        if int(row.money_movement_id) // 10 == CASE_BASE_IDS[name] // 10
    ]


@pytest.mark.parametrize("name", CASES)
def test_link_ranks_and_supporting_row_counts(results, name):
    base_rows, fact_rows = (filter_by_test_case(rows, name) for rows in results)
    assert (
        sorted(row.investigation_case_link_rank for row in base_rows)
        == CASES[name].ranks
    )
    assert [row.supporting_label_case_row_count for row in fact_rows] == CASES[
        name
    ].support


def test_restated_payment_takes_max_of_each_column_independently(results):
    [row] = filter_by_test_case(results[1], "restated payment")
    assert (row.action_amount_gbp, row.action_completed_at_timestamp) == (100, day(2))


def test_canonical_case_uses_custom_ordering(spark, source):
    name = "two payments, two cases"
    latest_rows = filter_by_test_case(
        links.canonical_case(
            spark, source, order=[desc("case_link_timestamp")]
        ).collect(),
        name,
    )
    assert [(row.case_id_inv, row.candidate_case_count) for row in latest_rows] == [
        (CASE_BASE_IDS[name] + 1, 2)
    ] * 2
