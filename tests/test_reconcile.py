"""Tests for reconciling two SAR-value metrics, checked against hand-calculated totals."""

from datetime import date, datetime
from decimal import Decimal

from labeltrail.operators.reconcile import compare_values, reconcile
from labeltrail.parameters import MaturePeriod
from tests.builders import make_source_df


def side(spark, *payments):
    rows = [
        {
            "money_movement_id": movement_id,
            "action_amount_gbp": Decimal(amount),
            "action_completed_at_timestamp": completed_at,
        }
        for movement_id, amount, completed_at in [
            (*payment, datetime(2025, 6, 1))[:3] for payment in payments
        ]
    ]
    return make_source_df(spark, "incumbent_metric", rows)


def test_buckets_sum_to_total(spark):
    reconciled_df = reconcile(
        side(spark, (1, 100), (1, 90), (2, 50)),
        side(spark, (1, 110), (3, 25)),
        MaturePeriod(),
    )
    assert compare_values(reconciled_df).collect() == [
        ("BOTH", 1, 100, 110, 10, 10),
        ("CURRENT_ONLY", 1, 50, 0, -50, -100),
        ("PROPOSED_ONLY", 1, 0, 25, 25, 0),
        ("TOTAL", 3, 150, 135, -15, -10),
    ]


def test_current_rows_with_null_id_are_grouped_together(spark):
    reconciled_df = reconcile(
        side(spark, (None, 5), (None, 7)), side(spark), MaturePeriod()
    )
    assert reconciled_df.collect() == [(None, 7, None, "PROPOSED_ONLY")]


def test_period_includes_start_and_excludes_cutoff(spark):
    period = MaturePeriod(date(2024, 1, 1), as_of=date(2024, 3, 11), maturity_days=10)
    current_df = side(
        spark, (1, 1, datetime(2024, 1, 1)), (2, 1, datetime(2024, 3, 1)), (3, 1, None)
    )
    assert [
        row.money_movement_id
        for row in reconcile(current_df, side(spark), period).collect()
    ] == ["1"]


def test_empty_inputs_still_produce_total_row(spark):
    reconciled_df = reconcile(side(spark), side(spark), MaturePeriod())
    assert compare_values(reconciled_df).collect() == [
        ("TOTAL", 0, None, None, None, None)
    ]
