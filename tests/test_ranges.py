"""Tests for range operations, checked against brute-force reference results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from labeltrail.operators.ranges import (
    DAYS_TO_MONTHS,
    SECONDS_TO_MONTHS,
    aggregate_at_points,
    count_points,
    join_points,
    merge_periods,
    sum_overlapping_date_spans,
)
from labeltrail.operators.skew import find_heavy_keys
from tests.builders import OPEN_END_TIME
from tests.compare import assert_same_rows

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize(
    ("how", "cell_bits"), [("inner", SECONDS_TO_MONTHS), ("left", DAYS_TO_MONTHS)]
)
def test_join_points_matches_points_around_cell_boundaries(spark, how, cell_bits):
    rng = random.Random(5)
    boundaries = [
        EPOCH + timedelta(seconds=multiplier * 2**bits)
        for bits in cell_bits
        for multiplier in (-1, 0, 1, 200)
    ]
    times = [
        boundary + timedelta(seconds=offset)
        for boundary in boundaries
        for offset in (-1, -1e-6, 0, 1e-6, 1)
    ] + [OPEN_END_TIME, None]
    intervals = [
        (interval_id, rng.randrange(2), rng.choice(times), rng.choice(times))
        for interval_id in range(300)
    ]
    intervals += [
        (-i, 0, *bounds) for i, bounds in enumerate(zip(times, times[2:]), start=1)
    ]
    points = [
        (point_id, point_id % 2, time)
        for point_id, time in enumerate(times + times[1:])
    ]
    expected = []
    for interval_id, key, start, end in intervals:
        candidates = [
            (point_id, time)
            for point_id, point_key, time in points
            if point_key == key and start and end and time
        ]
        matches = [point_id for point_id, time in candidates if start <= time < end]
        expected += [
            (interval_id, point_id)
            for point_id in matches or ([None] if how == "left" else [])
        ]
    actual_df = join_points(
        spark.createDataFrame(
            intervals, "interval int, key int, since timestamp_ntz, until timestamp_ntz"
        ),
        spark.createDataFrame(points, "point int, key int, time timestamp_ntz"),
        ["key"],
        ("since", "until"),
        "time",
        how,
        cell_bits,
    )
    assert_same_rows(actual_df.select("interval", "point").collect(), expected)


def test_count_points_matches_brute_force(either_spark):
    rng = random.Random(9)
    times = [
        *[EPOCH + timedelta(days=offset) for offset in range(12)],
        OPEN_END_TIME,
        None,
    ]
    intervals = [
        (interval_id, rng.randrange(3), rng.choice(times), rng.choice(times))
        for interval_id in range(150)
    ]
    points = [(point_id, rng.randrange(2), rng.choice(times)) for point_id in range(30)]
    expected = []
    for interval_id, key, start, end in intervals:
        candidates = [
            (time, point_id)
            for point_id, point_key, time in points
            if point_key == key and start and end and time
        ]
        if matches := [
            (time, point_id) for time, point_id in candidates if start <= time < end
        ]:
            expected.append((interval_id, *min(matches), len(matches)))
    actual_df = count_points(
        either_spark.createDataFrame(
            intervals, "interval int, key int, since timestamp_ntz, until timestamp_ntz"
        ),
        either_spark.createDataFrame(points, "point int, key int, time timestamp_ntz"),
        ["key"],
        ("since", "until"),
        "time",
    )
    assert_same_rows(
        actual_df.select("interval", "time", "point", "point_count").collect(), expected
    )


def test_ranges_merge_when_gap_equals_max_gap(either_spark):
    minutes = [
        (0, 100),
        (0, 1),
        (10, 20),
        (130, 130),
        (161, 170),
        (161, 161),
        (165, 166),
        (200, 201),
    ]
    ranges = [
        ("key", EPOCH + timedelta(minutes=start), EPOCH + timedelta(minutes=end))
        for start, end in minutes
    ]
    ranges_df = either_spark.createDataFrame(
        ranges, "key string, since timestamp_ntz, until timestamp_ntz"
    )
    periods_df = merge_periods(
        ranges_df, ["key"], ("since", "until"), timedelta(minutes=30), size=count("*")
    )
    assert sorted(periods_df.collect()) == [
        ("key", ranges[0][1], ranges[3][2], 4),
        ("key", ranges[4][1], ranges[7][2], 4),
    ]


def test_overlapping_date_span_sums_match_daily_totals(spark):
    rng = random.Random(7)
    base_date = date(2026, 1, 1)
    spans = [
        (
            rng.choice(["a", None]),
            *sorted(rng.sample(range(60), 2)),
            rng.randrange(1, 9),
        )
        for _ in range(25)
    ]
    date_spans = [
        (key, base_date + timedelta(start), base_date + timedelta(stop), weight)
        for key, start, stop, weight in spans
    ]
    spans_df = spark.createDataFrame(
        date_spans, "key string, first_day date, stop_day date, weight int"
    )
    totals_df = sum_overlapping_date_spans(spans_df, ["key"], total=col("weight"))
    actual = [
        (row.key, offset, row.total)
        for row in totals_df.filter("total > 0").collect()
        for offset in range(
            (row.first_day - base_date).days, (row.stop_day - base_date).days
        )
    ]
    expected = Counter(
        (key, day)
        for key, start, stop, weight in spans
        for day in [*range(start, stop)] * weight
    )
    assert_same_rows(
        actual, [(*key_and_day, total) for key_and_day, total in expected.items()]
    )


def test_join_points_spreads_skewed_key_with_long_intervals_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    time_expr = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 MINUTE"
    points_df = session.range(4_000).selectExpr("1L AS key", f"{time_expr} AS at")
    end_expr = "explode(array(TIMESTAMP_NTZ '9999-01-01', since + INTERVAL 90 SECONDS)) AS until"
    intervals_df = (
        session.range(10)
        .selectExpr("1L AS key", f"{time_expr} AS since")
        .selectExpr("*", end_expr)
    )
    skewed_keys = find_heavy_keys(points_df, ["key"], more_than=1_000)
    joined_df = join_points(
        intervals_df, points_df, ["key"], ("since", "until"), "at", crowded=skewed_keys
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sum(4_000 - start + 2 for start in range(10))
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aggregate_at_points_matches_brute_force(either_spark):
    rng = random.Random(9)
    times = [EPOCH + timedelta(days=offset) for offset in range(70)] + [None]
    intervals = [
        (rng.randrange(2), rng.choice(times), rng.choice(times), value, value)
        for value in range(200)
    ]
    points = [
        (rng.randrange(3), rng.choice(times), point_id) for point_id in range(150)
    ]
    actual_df = aggregate_at_points(
        either_spark.createDataFrame(
            intervals,
            "key int, since timestamp_ntz, until timestamp_ntz, a long, b long",
        ),
        either_spark.createDataFrame(points, "key int, at timestamp_ntz, point int"),
        ["key"],
        ("since", "until"),
        "at",
        a=F.sum,
        b=F.min,
    )
    expected = []
    for key, time, point_id in points:
        values = [
            row[3]
            for row in intervals
            if row[0] == key and time and None not in row and row[1] <= time < row[2]
        ]
        expected += [(key, time, point_id, sum(values), min(values))] if values else []
    assert_same_rows(actual_df.collect(), expected)
