"""Tests for column expressions, checked against exact arithmetic in Python."""

import hashlib
import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from labeltrail.functions import keys, money, text, times
from tests.builders import make_source_df, make_scope

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, arrow_type=pa.string()):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(expression).collect()]


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)


def test_parse_rounded_long_accepts_only_numeric_strings(spark):
    expected = {
        "7": 7,
        "007": 7,
        " \t+7\n": 7,
        "\v7\f": 7,
        "7.": 7,
        "6.5": 7,
        "-6.5": -7,
        ".5": 1,
        "0.49999999999999999999999999999999999999999": 0,
        "70e-1": 7,
        "0" * 60 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1e-999999999": 0,
        "0e99999999999": 0,
    }
    out_of_range = ["9223372036854775807.5", "1e999999999"]
    expected |= dict.fromkeys(
        [
            *out_of_range,
            "",
            " ",
            ".",
            "x7",
            "7d",
            "1,000",
            "0x7",
            "NaN",
            "٧",
            "\x017",
            None,
        ]
    )
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, text.parse_rounded_long(col("x")), list(expected)),
            )
        )
        == expected
    )


@fast_settings
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,22}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_parse_rounded_long_matches_exact_rounding(spark, numeric_strings):
    rounded = [
        round_half_away_from_zero(Fraction(Decimal(value))) for value in numeric_strings
    ]
    expected = [number if -(2**63) <= number < 2**63 else None for number in rounded]
    assert (
        evaluate(spark, text.parse_rounded_long(col("x")), numeric_strings) == expected
    )


def test_parse_canonical_long_rejects_non_canonical_strings(spark):
    inputs = ["7", "-7", "007", " 7", "+7", "7.0", "", None]
    assert evaluate(spark, text.parse_canonical_long(col("x")), inputs) == [
        7,
        -7,
        *[None] * 6,
    ]


def test_label_splits_into_group_and_typology(spark):
    parts = evaluate(
        spark,
        array(text.typology_group("x"), text.typology("x")),
        ["A.B.C", "A", ".B", "", None],
    )
    assert parts == [["A", "B"], ["A", ""], ["", "B"], ["", ""], [None, None]]


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.integers(-(10**18), 10**18)),
        min_size=20,
    )
)
@example(
    [(4_999_999_999, 10**16), (5, 10**7), (-5, 10**7), (1, 0), (1, 3), (10**20, 1)]
)
def test_percent_avoids_double_rounding(spark, pence_pairs):
    pound_pairs = [
        [Decimal(part) / 100, Decimal(total) / 100] for part, total in pence_pairs
    ]
    actual = evaluate(
        spark,
        money.percent(col("x")[0], col("x")[1], 4),
        pound_pairs,
        pa.list_(pa.decimal128(28, 2)),
    )
    for (part, total), percentage in zip(pence_pairs, actual, strict=True):
        assert percentage == (
            Decimal(round_half_away_from_zero(Fraction(part * 10**6, total))) / 10**4
            if total
            else None
        )


def test_timestamp_functions_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    dst_gap_timestamp = "2026-03-29 01:30:00.000000"
    inputs = [
        dst_gap_timestamp,
        "2026-09-01 23:59:59.120000",
        "1969-12-31 00:00:00.000001",
        None,
    ]
    timestamp_col = col("x").cast("timestamp_ntz")
    assert evaluate(session, times.format_timestamp(timestamp_col), inputs) == inputs
    assert evaluate(
        session, times.format_timestamp(times.open_end_timestamp()), ["x"]
    ) == ["9999-01-01 00:00:00.000000"]
    expected_seconds = (
        datetime.fromisoformat(dst_gap_timestamp) - datetime(1970, 1, 1)
    ).total_seconds()
    assert evaluate(session, times.epoch_seconds(timestamp_col), inputs[:1]) == [
        expected_seconds
    ]


def test_calendar_days_between_ignores_time_of_day(spark):
    days = times.calendar_days_between(
        col("x").cast("timestamp_ntz"), times.timestamp_literal("2026-09-02 00:01")
    )
    assert evaluate(spark, days, ["2026-09-01 23:59", "2026-09-02 23:59", None]) == [
        1,
        0,
        None,
    ]


def test_keys_are_reproducible_outside_spark_and_propagate_nulls(spark):
    df = make_source_df(
        spark, "change_log", [make_scope("é") | {"id": 5}, make_scope(None) | {"id": 5}]
    )
    complete_row, null_row = df.select(
        keys.scope_key("id"), keys.scope_bucket(64)
    ).collect()
    scope_text = "1|PROFILE|é|TRANSFER|AML"
    bucket = int(hashlib.md5(scope_text.encode()).hexdigest()[:8], 16) % 64
    assert tuple(complete_row) == (
        hashlib.md5(f"{scope_text}|5".encode()).hexdigest(),
        bucket,
    )
    assert tuple(null_row) == (None, None)
