"""Tests for boundary conditions in the reports."""

from datetime import date, timedelta
from decimal import Decimal

from labeltrail.operators import label_reports, overlaps, value_reports
from labeltrail.operators.history_checks import find_label_spelling_variants
from labeltrail.operators.intervals import lenient_intervals, strict_intervals
from tests.builders import day, make_source_df, make_history, movement


def test_cross_team_overlap_includes_same_start_and_excludes_adjacent_intervals(
    either_spark,
):
    scenarios = {
        "ours logged first": [("AML", "I A@1, D A@3"), ("OPS", "I B@1, D B@2")],
        "theirs logged first": [("OPS", "I B@1"), ("AML", "I A@1")],
        "ours starts inside": [("OPS", "I B@1, D B@5"), ("AML", "I A@4")],
        "touching": [("OPS", "I B@2, D B@3"), ("AML", "I A@1, D A@2, I A@3")],
    }
    log_rows = [
        event
        for name in scenarios
        for team, history_spec in scenarios[name]
        for event in make_history(name, history_spec, team=team)
    ]
    overlaps_df = overlaps.find_cross_team_overlaps(
        lenient_intervals(make_source_df(either_spark, "change_log", log_rows))
    )
    assert {
        row.entity_id: (row.first_overlap_at, row.still_overlapping)
        for row in overlaps_df.collect()
    } == {
        "ours logged first": (day(1), False),
        "theirs logged first": (day(1), True),
        "ours starts inside": (day(4), False),
    }


def test_trailing_window_includes_both_bounds_at_microsecond_precision(either_spark):
    timestamps = [day(1), day(1), day(91), day(91) + timedelta(microseconds=1)]
    payments = [
        movement(
            i,
            profile_id=1,
            action_completed_at_timestamp=timestamp,
            action_amount_gbp=Decimal(10**i),
        )
        for i, timestamp in enumerate(timestamps)
    ]
    fact_df = make_source_df(either_spark, "movements", payments).withColumnRenamed(
        "profile_id", "transaction_profile_id"
    )
    actual = (
        value_reports.compute_trailing_value(fact_df)
        .orderBy("money_movement_id")
        .collect()
    )
    assert [row[-2:] for row in actual] == [(2, 11), (2, 11), (3, 111), (2, 1100)]


def test_daily_counts_include_labels_active_at_start_of_day(spark):
    midnight_offset = 14 / 24
    log_df = make_source_df(
        spark,
        "change_log",
        make_history(1, f"I A.X@{1 + midnight_offset}, D A.X@{3 + midnight_offset}")
        + make_history(2, "I A.Y@2"),
    )
    daily_counts_df = label_reports.count_daily_active_labels(
        strict_intervals(log_df), log_df
    )
    assert sorted(daily_counts_df.collect()) == [
        (date(2026, 9, day_number), "A", count, 1)
        for day_number, count in [(2, 1), (3, 2), (4, 1)]
    ]


def test_misspelt_fraud_label_is_flagged(spark):
    # Synthetic labels with deliberately corrupted spellings.
    labels = [
        "FRAUD.X",
        "FRAUD.X",
        " fraud.x",
        "TAX.É",
        "TAX.É",
        "TAX.É",
        "TAX.E",
        None,
    ]
    variants_df = find_label_spelling_variants(
        make_source_df(spark, "change_log", [{"label": label} for label in labels])
    )
    assert sorted(variants_df.collect()) == [
        (" fraud.x", 1, "FRAUD.X", 2, True),
        ("TAX.É", 1, "TAX.É", 2, False),
    ]


def test_all_misspelt_fraud_labels_are_flagged(spark):
    # Synthetic labels with deliberately corrupted spellings; the most frequent spelling is itself corrupted.
    misspelt_labels = [
        "\tFRAUD.X",
        "\u00a0FRAUD.X",
        "\u200bFRAUD.X",
        "FRAUD .X",
        "fraud.x",
        "Fraud.alone",
        "\uff26RAUD.X",
    ]
    labels = [
        *misspelt_labels,
        "fraud.x",
        "fraud.x",
        "FRAUD.X",
        "FRAUD.X ",
        "FRAUDULENT.X",
    ]
    variants_df = find_label_spelling_variants(
        make_source_df(spark, "change_log", [{"label": label} for label in labels])
    )
    assert {
        row.label for row in variants_df.filter("escapes_fraud_rule").collect()
    } == set(misspelt_labels)
