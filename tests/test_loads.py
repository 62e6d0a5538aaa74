"""Tests for which files an incremental load reads and which rows it ingests."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from labeltrail.sources.loads import LOAD_TIME_COLUMN, Load, plan_next_loads
from labeltrail.sources.reader import Sources
from tests.builders import make_arrow_table, append_source_file, make_history

LOG_TABLE = "change_log"


def events(*months):
    """Return one event for each given month of 2026, using the month number as its id."""
    [event] = make_history(1, "I TAX.X@1")
    return [
        event | {"id": month, LOAD_TIME_COLUMN: datetime(2026, month, 1)}
        for month in months
    ]


def rewrite_first_file(folder, *months):
    pq.write_table(
        make_arrow_table(LOG_TABLE, events(*months)), min(folder.glob("*/*"))
    )


def get_next_loads(spark, folder, last_load=None, cutoffs=()):
    restored_load = last_load and Load.from_stamp(last_load.stamp)
    return plan_next_loads(
        Sources(spark, folder),
        {LOG_TABLE: LOAD_TIME_COLUMN},
        restored_load,
        cutoffs,
        include_rest=not cutoffs,
    )


def get_read_and_loaded_ids(spark, folder, load):
    read_ids = set()

    def record_read_ids(df):
        read_ids.update(row.id for row in df.collect())
        return df

    loaded_rows = load.new_rows(
        Sources(spark, folder), LOG_TABLE, view=record_read_ids
    ).collect()
    return [sorted(read_ids), sorted(row.id for row in loaded_rows)]


@pytest.fixture
def source(tmp_path):
    append_source_file(tmp_path, LOG_TABLE, events(1, 3))
    return tmp_path


def test_fully_loaded_files_are_skipped_and_resumed_load_defers_newer_files(
    spark, source
):
    [first_load] = get_next_loads(spark, source)
    append_source_file(source, LOG_TABLE, events(4))
    [second_load] = get_next_loads(spark, source, first_load)
    assert get_read_and_loaded_ids(spark, source, second_load) == [[4], [4]]
    append_source_file(source, LOG_TABLE, events(4, 5))
    resumed_load = Load.from_stamp(second_load.stamp).resumed(Sources(spark, source))
    assert resumed_load == second_load
    assert get_read_and_loaded_ids(spark, source, resumed_load) == [[4], [4]]
    assert get_read_and_loaded_ids(
        spark, source, *get_next_loads(spark, source, second_load)
    ) == [[4, 5], [4, 5]]


def test_file_with_row_exactly_at_cutoff_is_reread(spark, source):
    [first_load] = get_next_loads(spark, source, cutoffs=[date(2026, 3, 1)])
    append_source_file(source, LOG_TABLE, events(2, 4))
    assert get_read_and_loaded_ids(
        spark, source, *get_next_loads(spark, source, first_load)
    ) == [[1, 2, 3, 4], [2, 3, 4]]


def test_new_file_with_old_modification_time_is_loaded(spark, source):
    [first_load], existing_files = get_next_loads(spark, source), set(
        source.glob("*/*")
    )
    append_source_file(source, LOG_TABLE, events(4))
    [new_file] = set(source.glob("*/*")) - existing_files
    os.utime(new_file, (1, 1))
    assert get_read_and_loaded_ids(
        spark, source, *get_next_loads(spark, source, first_load)
    ) == [[1, 3, 4], [4]]


def test_late_arriving_row_triggers_load_of_only_its_file(spark, source):
    [first_load] = get_next_loads(spark, source)
    append_source_file(source, LOG_TABLE, events(2))
    [second_load] = get_next_loads(spark, source, first_load)
    assert (
        second_load.start,
        second_load.end,
        second_load.amends(LOG_TABLE),
        second_load.revises(LOG_TABLE),
    ) == (first_load.end, first_load.end, True, False)
    assert get_read_and_loaded_ids(spark, source, second_load) == [[2], [2]]
    assert get_next_loads(spark, source, second_load) == []


def test_rewritten_file_marks_table_revised_only_if_loaded_rows_changed(spark, source):
    [first_load] = get_next_loads(spark, source)
    rewrite_first_file(source, 3, 1)
    assert get_next_loads(spark, source, first_load) == []
    rewrite_first_file(source, 1, 3, 4)
    [append_only_load] = get_next_loads(spark, source, first_load)
    assert not append_only_load.revises(LOG_TABLE)
    rewrite_first_file(source, 1, 2, 4)
    assert get_next_loads(spark, source, first_load)[0].revises(LOG_TABLE)
    resumed_load = append_only_load.resumed(Sources(spark, source))
    assert (
        resumed_load.revises(LOG_TABLE) and resumed_load.stamp == append_only_load.stamp
    )
