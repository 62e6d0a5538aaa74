"""Tests that tables with high row counts are not broadcast through the driver, even when their files are small."""

from labeltrail.operators.linking import case_link_times
from labeltrail.operators.ranges import join_points
from labeltrail.operators.routes import build_movement_routes, join_routes_to_payments
from labeltrail.sources.scratch import stage
from labeltrail.sources.sizes import DEFAULT_SMALL_TABLE_ROWS
from tests.builders import make_source_df, movement


def test_many_points_in_small_files_are_not_broadcast(spark, capsys):
    def timestamp_sql(day):
        return f"make_timestamp_ntz(2026, 9, int({day}), 0, 0, 0)"

    row_count = DEFAULT_SMALL_TABLE_ROWS
    points = stage(
        spark.range(row_count).selectExpr(
            "id", f"{timestamp_sql('2 + id % 2 * 10')} AS at"
        )
    )
    intervals = stage(
        spark.range(2 * row_count).selectExpr(
            "id", f"{timestamp_sql(1)} AS since", f"{timestamp_sql(5)} AS until"
        )
    )
    joined = (
        join_points(intervals, points, ["id"], ("since", "until"), "at")
        .groupBy()
        .count()
    )
    assert joined.collect() == [(row_count // 2,)]
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_many_debits_and_resolutions_in_small_files_are_not_broadcast(spark, capsys):
    ids = stage(spark.range(DEFAULT_SMALL_TABLE_ROWS))
    step = {
        "action_id": 5,
        "balance_transaction_id": 7,
        "balance_step_type": "WITHDRAWAL",
        "not_duplicate": 1,
    }
    debits = ids.selectExpr("id", "id AS balance_transaction_id")
    routes = build_movement_routes(
        make_source_df(spark, "action_steps", [step]), debits
    )
    resolutions = ids.selectExpr(
        "id AS case_id_inv", "TIMESTAMP_NTZ '2026-09-03' AS case_resolution_timestamp"
    )
    cases = case_link_times(
        make_source_df(spark, "case_subjects", [{"profile_id": 1, "case_id_inv": 7}]),
        resolutions,
    )
    assert [(row.entity_number, row.money_movement_id) for row in routes.collect()] == [
        (7, 5)
    ]
    assert [row.case_link_timestamp.day for row in cases.collect()] == [3]
    routes.explain()
    cases.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_many_payments_in_small_files_are_not_broadcast(spark, capsys):
    movement_ids = stage(
        spark.range(DEFAULT_SMALL_TABLE_ROWS).toDF("money_movement_id")
    )
    movements = stage(
        movement_ids.crossJoin(
            make_source_df(spark, "movements", [movement(1)]).drop("money_movement_id")
        )
    )
    eligibility_counts = (
        join_routes_to_payments(movement_ids, movements, "left")
        .groupBy("is_eligible")
        .count()
    )
    assert eligibility_counts.collect() == [(True, DEFAULT_SMALL_TABLE_ROWS)]
    eligibility_counts.explain()
    assert "Broadcast" not in capsys.readouterr().out
