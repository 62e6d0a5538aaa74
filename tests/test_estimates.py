"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from labeltrail.definitions import definition
from labeltrail.operators.sketches import (
    DELAY_QUANTILES,
    LOG_KEY_COLUMNS,
    find_frequent_values,
)
from labeltrail.plans import estimates
from tests.compare import open_duckdb


@pytest.fixture(params=["supplied", "messy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def query_duckdb(source, query):
    with open_duckdb(source) as connection:
        return connection.sql(query).fetchall()


def test_distinct_counts(spark, source):
    exact_counts = query_duckdb(
        source,
        f"""SELECT period, count(DISTINCT owner_entity_id), count(DISTINCT entity_type || '/' || entity_id)
            FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'ALL']) AS period
                  FROM ({definition("transaction_events")}) WHERE created_at IS NOT NULL)
            GROUP BY period""",
    )
    actual = {
        period: counts
        for period, *counts in estimates.approx_labelled_counts(spark, source).collect()
    }
    assert actual == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, *counts in exact_counts
    }


def test_delay_quantiles(spark, source):
    groups = query_duckdb(
        source,
        f"""SELECT entity_type, month, list(days ORDER BY days)
            FROM (SELECT entity_type, date_trunc('month', action_completed_at_timestamp)::DATE AS month,
                         money_movement_id, min(action_to_label_days) AS days
                  FROM ({definition("labelled_movements")}) WHERE action_to_label_days IS NOT NULL GROUP BY ALL)
            GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_label_delay_quantiles(spark, source).collect()
    }
    assert len(actual) == len(groups)
    for entity_type, month, delays in groups:
        row, size = actual[entity_type, month], len(delays)
        assert row.movement_count == size
        for name, quantile in DELAY_QUANTILES.items():
            within_tolerance = [
                days
                for rank, days in enumerate(delays, start=1)
                if abs(rank - quantile * size) <= size / 200 + 1
            ]
            assert row[name] in within_tolerance


def assert_frequent_items(actual, exact_counts, total_rows):
    estimated_counts = {
        (row.column_name, row.key_value): row.row_estimate for row in actual.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= total_rows * 0.005
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= total_rows * 0.004
        assert abs(estimate - exact_counts[key]) <= total_rows * 0.001


def test_heavy_keys(spark, source):
    exact_counts = {
        (name, value): count
        for name in LOG_KEY_COLUMNS
        for value, count in query_duckdb(
            source,
            f"SELECT {name}, count(*) FROM change_log WHERE {name} NOTNULL GROUP BY ALL",
        )
    }
    [(total_rows,)] = query_duckdb(source, "SELECT count(*) FROM change_log")
    assert_frequent_items(
        estimates.heavy_log_keys(spark, source), exact_counts, total_rows
    )


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value_sql = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' ELSE string(id) END AS value"
    df = spark.range(520_000, numPartitions=9).selectExpr(value_sql)
    exact_counts = {("value", "just in"): 2_600, ("value", "just out"): 2_000}
    assert_frequent_items(find_frequent_values(df, ["value"]), exact_counts, 520_000)
