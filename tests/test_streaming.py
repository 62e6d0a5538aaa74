"""Tests for streaming jobs with out-of-order events, duplicates, late-arriving files and crash recovery."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from labeltrail.cli import JOBS
from labeltrail.sources.reader import Sources
from labeltrail.sources.schemas import SCHEMAS
from labeltrail.storage.warehouse import Warehouse
from labeltrail.streaming import jobs, writers
from labeltrail.streaming.feeds import read_stream
from tests.builders import OPEN_END_TIME, day, append_source_file, make_history
from tests.compare import assert_matches_definition
from tests.faults import stopped_at
from tests.messy import generate_messy_tables

STREAMED_TABLES = ("change_log", "current_labels", "case_bridge")
STREAM_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]


@pytest.fixture(scope="module")
def caught_up_twice(spark, tmp_path_factory):
    """Run every streaming job on half of the streamed rows, then again after appending the rest plus duplicates."""
    source = tmp_path_factory.mktemp("source")
    target = tmp_path_factory.mktemp("target")
    tables = generate_messy_tables(seed=2)
    rng = random.Random(8)

    def run_all_jobs():
        with ThreadPoolExecutor(4) as pool:
            return dict(
                zip(
                    STREAM_JOBS,
                    pool.map(
                        lambda name: JOBS[name](spark, source, target), STREAM_JOBS
                    ),
                )
            )

    for table in SCHEMAS:
        rng.shuffle(tables[table])
        append_source_file(
            source,
            table,
            tables[table][::2] if table in STREAMED_TABLES else tables[table],
        )
    run_all_jobs()
    for table in STREAMED_TABLES:
        append_source_file(source, table, tables[table][1::4])
        append_source_file(
            source,
            table,
            tables[table][3::4] + (tables[table][::5] if table == "change_log" else []),
        )
    return str(source), run_all_jobs()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_label_activity, "live_label_activity"),
        (jobs.stream_label_activity, "live_label_activity_journal"),
        (jobs.stream_same_day_cases, "live_same_day_cases"),
    ],
)
def test_crash_recovery_has_no_data_loss_or_duplicates(
    spark, messy, tmp_path, job, table
):
    with stopped_at(table, 1):
        job(spark, messy, tmp_path)
    assert_matches_definition(job(spark, messy, tmp_path), job.__name__, messy)


def test_late_insert_completes_history_and_replay_is_idempotent(spark, tmp_path):
    insert, delete = make_history(1, "I A@1, D A@2")
    results = []
    for event in (delete, insert, insert):
        append_source_file(tmp_path / "source", "change_log", [event])
        status_df = jobs.stream_history_status(
            spark, tmp_path / "source", tmp_path / "target"
        )
        results += status_df.select("event_count", "reconstruction_status").collect()
    assert results == [
        (1, "INCOMPLETE_HISTORY"),
        (2, "EXACT_SINGLE_ACTIVE_LABEL"),
        (2, "EXACT_SINGLE_ACTIVE_LABEL"),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    first, middle, last = make_history(
        1,
        f"I A@1, U B@{1 + 1 / 48}, D B@{1 + 2 / 48}",
        actor="ana",
        actor_type="EMPLOYEE",
    )
    append_source_file(tmp_path / "source", "change_log", [first, last])
    assert (
        jobs.stream_actor_sessions(
            spark, tmp_path / "source", tmp_path / "target"
        ).count()
        == 2
    )
    append_source_file(tmp_path / "source", "change_log", [middle])
    sessions_df = jobs.stream_actor_sessions(
        spark, tmp_path / "source", tmp_path / "target"
    )
    assert sessions_df.collect() == [("ana", day(1), last["created_at"], 3, 1)]


def test_restart_with_different_checkpoint_raises(spark, tmp_path):
    append_source_file(tmp_path / "source", "change_log", make_history(1, "I A@1"))
    warehouse = Warehouse(spark, tmp_path / "target")
    sink = writers.label_activity(
        read_stream(Sources(spark, tmp_path / "source"), "change_log", warehouse),
        warehouse,
    )
    sink.catch_up()
    new_writer = (
        sink.writer()
        .option("checkpointLocation", str(tmp_path / "elsewhere"))
        .trigger(availableNow=True)
    )
    with pytest.raises(Exception, match="holds batch 0"):
        new_writer.start().awaitTermination()


def test_running_query_updates_table_as_files_arrive(spark, tmp_path):
    insert, update = make_history(1, "I A@1, U B@2")
    append_source_file(tmp_path / "source", "change_log", [insert])
    warehouse = Warehouse(spark, tmp_path / "target")
    sink = writers.label_intervals(
        read_stream(Sources(spark, tmp_path / "source"), "change_log", warehouse),
        warehouse,
    )
    query = sink.writer().trigger(processingTime="1 second").start()
    try:
        query.processAllAvailable()
        assert sink.table.read().select("label", "label_value_active_to").collect() == [
            ("A", OPEN_END_TIME)
        ]
        append_source_file(tmp_path / "source", "change_log", [update])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        sink.table.read().select("label", "label_value_active_to").collect()
    ) == [("A", day(2)), ("B", OPEN_END_TIME)]
