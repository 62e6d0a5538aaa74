"""Tests for reading source tables and staging intermediate results in scratch storage."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labeltrail.functions.rows import union_by_name
from labeltrail.plans import links, models
from labeltrail.sources.loads import LOAD_TIME_COLUMN, Load, plan_next_loads
from labeltrail.sources.reader import SOURCE_VERSION_SETTING, Sources
from labeltrail.sources.schemas import SchemaError
from labeltrail.sources.scratch import (
    IterationState,
    discarding_scratch,
    new_scratch_path,
    stage,
)
from labeltrail.sources.sizes import SMALL_INPUT_SETTING, is_small
from labeltrail.storage.warehouse import Warehouse
from tests.builders import day, make_history, write_sources
from tests.compare import assert_matches_definition


def test_schema_error_reports_table_and_invalid_columns(spark, tmp_path):
    pq.write_table(pa.table({"id": ["7"]}), tmp_path / "direct_debits.parquet")
    with pytest.raises(SchemaError) as exc_info:
        Sources(spark, tmp_path)["direct_debits"]
    assert str(exc_info.value) == (
        "direct_debits.id is string, expected bigint; direct_debits.balance_transaction_id is missing"
    )


def test_reader_ignores_extra_columns_and_column_order_and_case(spark, tmp_path):
    debits = pa.table({"note": ["x"], "BALANCE_TRANSACTION_ID": [2], "ID": [1]})
    pq.write_table(debits, tmp_path / "direct_debits.parquet")
    assert Sources(spark, tmp_path)["direct_debits"].first().asDict() == {
        "id": 1,
        "balance_transaction_id": 2,
    }


def test_rebuild_validates_all_source_schemas_before_writing(spark, tmp_path):
    source = write_sources(tmp_path / "source")
    pq.write_table(
        pa.table({"money_movement_id": [1]}), f"{source}/incumbent_metric.parquet"
    )
    with pytest.raises(SchemaError, match="incumbent_metric.action_amount_gbp"):
        models.rebuild_all_models(spark, source, tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_reads_sources_from_catalog(spark, messy):
    spark.sql("CREATE DATABASE raw")
    Sources(spark, messy)["movements"].write.format("orc").saveAsTable("raw.movements")
    assert_matches_definition(
        links.eligible_movements(spark, "catalog:raw"), "eligible_movements", messy
    )


def make_mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    first = new_scratch_path(session)
    second = new_scratch_path(session)
    assert first != second
    assert first.startswith("hdfs://cluster/shared/labeltrail/app/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_cluster_session({}))


def test_local_mode_sets_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    paths = [
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
        for _ in range(2)
    ]
    assert len(checkpoint_dirs) == 2 and all(
        path.startswith(checkpoint_dirs[-1]) for path in paths
    )


def test_load_windows_cover_all_rows_without_overlap(spark, tmp_path):
    first = datetime(2026, 1, 1)
    second = datetime(2026, 2, 1)
    load_time_columns = {"change_log": LOAD_TIME_COLUMN}
    sources = Sources(
        spark,
        write_sources(
            tmp_path / "odd [name]", change_log=make_history(1, "I A@1")
        ).replace("[", "\\["),
    )
    loads = plan_next_loads(sources, load_time_columns, None, [first, second])
    final_end = day(1) + timedelta(microseconds=1)
    bounds = [(load.number, load.start, load.end) for load in loads]
    assert bounds == [(1, None, first), (2, first, second), (3, second, final_end)]
    assert [Load.from_stamp(load.stamp) for load in loads] == loads
    assert (
        plan_next_loads(sources, load_time_columns, loads[0], [first, second])
        == loads[1:]
    )
    assert (
        plan_next_loads(
            sources, load_time_columns, None, [first, second], include_rest=False
        )
        == loads[:2]
    )
    with pytest.raises(ValueError, match="ascending"):
        plan_next_loads(sources, load_time_columns, None, [second, first])


def test_catalog_view_is_treated_as_changed_unless_source_version_is_set(spark):
    session = spark.newSession()
    session.sql(
        "CREATE OR REPLACE GLOBAL TEMP VIEW direct_debits AS SELECT 1L AS id, 2L AS balance_transaction_id"
    )
    sources = Sources(session, "catalog:global_temp")
    assert sources.describe("direct_debits") != sources.describe("direct_debits")
    session.conf.set(SOURCE_VERSION_SETTING, "2026-10-01")
    assert sources.describe("direct_debits") == sources.describe("direct_debits")


def test_is_small_checks_row_count_of_each_input_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "5")
    rows = {
        "direct_debits": [{"id": 1}] * 4,
        "case_base": [{"case_id_inv": 1}] * 4,
        "case_bridge": [{"id": 1}] * 5,
    }
    sources = Sources(session, write_sources(tmp_path / "odd name", **rows))
    small_dfs = [
        stage(session.range(4)),
        stage(session.range(0)),
        sources["direct_debits"],
        sources["case_base"],
    ]
    stored_df = (
        Warehouse(session, tmp_path / "odd name")
        .table("numbers")
        .replace(session.range(5))
    )
    large_dfs = [stage(session.range(5)), stored_df, sources["case_bridge"]]
    assert is_small(union_by_name(*small_dfs))
    assert not any(is_small(union_by_name(*small_dfs, df.limit(1))) for df in large_dfs)
    assert not is_small(session.range(1))


def test_is_small_triggers_no_spark_job_for_staged_table(spark):
    staged_df = stage(spark.range(4))
    context = spark.sparkContext
    context.setJobGroup("sizing", "")
    assert is_small(staged_df.filter("id > 1"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert context.statusTracker().getJobIdsForGroup("sizing") == []


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState()
    first_df = state.stage(spark.range(3))
    assert state.stage(first_df.filter("id > 0")).count() == 2
    assert not any(Path(urlparse(uri).path).exists() for uri in first_df.inputFiles())


def test_discarding_scratch_deletes_only_tables_staged_in_context(spark, tmp_path):
    retained_df = stage(spark.range(3))
    with discarding_scratch():
        temp_df = stage(retained_df.filter("id > 0"))
        temp_files = temp_df.inputFiles()
        stored_df = Warehouse(spark, tmp_path).table("numbers").replace(temp_df)
    assert temp_files and not any(
        Path(urlparse(uri).path).exists() for uri in temp_files
    )
    assert (retained_df.count(), stored_df.count()) == (3, 2)
