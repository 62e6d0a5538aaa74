"""Tests that journal lookups return all matching earlier rows and prune irrelevant partitions."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import input_file_name

from labeltrail.sources.loads import LOAD_TIME_COLUMN
from labeltrail.storage.journal import Journal
from labeltrail.storage.warehouse import Warehouse
from labeltrail.streaming.live import LOAD_DAY_COLUMN, deduplicate_against_journal
from tests.compare import assert_same_rows


def make_journal(spark, folder, *index_columns):
    return Journal(Warehouse(spark, folder).table("fed"), index_columns)


def get_partitions_read(df):
    files = df.select(input_file_name()).collect()
    return {
        tuple(map(int, re.search(r"/batch=(\d+)/bucket=(\d+)/", file).groups()))
        for (file,) in files
    }


def test_lookup_reads_only_batches_and_buckets_containing_its_keys(
    splitting_spark, tmp_path
):
    journal = make_journal(splitting_spark, tmp_path, "id")
    for batch_id, id_range in enumerate([(0, 20), (20, 40), (10, 30), (100, 101)]):
        batch = journal.add(batch_id, splitting_spark.range(*id_range))
    keys_df = splitting_spark.createDataFrame([(3,), (21,), (100,), (-7,)], "id long")
    assert sorted(batch.earlier(keys_df, ["id"]).collect()) == [(3,), (21,), (21,)]
    assert sorted(batch.so_far(keys_df, ["id"]).collect()) == [
        (3,),
        (21,),
        (21,),
        (100,),
    ]
    assert get_partitions_read(batch.earlier_near(keys_df)) == {(0, 3), (1, 1), (2, 1)}
    assert get_partitions_read(batch.earlier_near(batch.new)) == set()
    assert splitting_spark.read.parquet(journal.location).columns == [
        "id",
        "batch",
        "bucket",
    ]


@pytest.mark.parametrize(
    "numbers", [[], [None], [None, -(2**63), 2**63 - 1, *range(0, 3000, 3)]]
)
def test_lookup_handles_empty_null_and_extreme_keys(splitting_spark, tmp_path, numbers):
    stored_keys = [None, -(2**63), 2**63 - 1, *range(3000)]
    stored_df, keys_df = (
        splitting_spark.createDataFrame(list(zip(values)), "number long")
        for values in (stored_keys, numbers)
    )
    journal = make_journal(splitting_spark, tmp_path, "number")
    journal.add(1, stored_df)
    assert_same_rows(
        journal.add(2, stored_df.limit(0)).earlier(keys_df, ["number"]).collect(),
        zip(numbers),
    )


def test_earlier_batches_are_visible_until_full_refresh(either_spark, tmp_path):
    journal = make_journal(either_spark, tmp_path, "id")
    keys_df = either_spark.range(6)
    for batch_id in range(6):
        batch = journal.add(
            batch_id, either_spark.range(batch_id, batch_id + 1), afresh=batch_id == 3
        )
        assert batch.is_whole == (batch_id in (0, 3))
        assert sorted(batch.earlier_near(keys_df).collect()) == list(
            zip(range(3 * (batch_id >= 3), batch_id))
        )


def test_deduplication_scans_only_partitions_for_matching_load_days(
    splitting_spark, tmp_path, capsys
):
    def make_events_df(*ids):
        rows = [
            (event_id, datetime(2026, 9, 1) + timedelta(days=event_id // 10))
            for event_id in ids
        ]
        return splitting_spark.createDataFrame(
            rows, f"id long, {LOAD_TIME_COLUMN} timestamp_ntz"
        )

    journal = make_journal(splitting_spark, tmp_path, LOAD_DAY_COLUMN)
    for batch_id in range(3):
        journal.add(
            batch_id,
            deduplicate_against_journal(
                make_events_df(10 * batch_id, 10 * batch_id, 10 * batch_id + 1), journal
            ),
        )
    deduplicated_df = deduplicate_against_journal(
        make_events_df(11, 12, 12, 40), journal
    )
    assert sorted(row.id for row in deduplicated_df.collect()) == [12, 40]
    deduplicated_df.explain("formatted")
    [scan] = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if "PartitionFilters" in section
    ]
    assert (
        re.search(r"PartitionFilters: \[.*batch#.*bucket#", scan)
        and "fed_journal/batch=1]" in scan
    )
    assert re.search(rf"PushedFilters: \[.*In\({LOAD_DAY_COLUMN}, \[\d+,\d+\]", scan)
