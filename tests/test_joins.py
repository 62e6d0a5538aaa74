"""Tests that Bloom filters are sized by key count and produce no false negatives."""

import pytest

from labeltrail.operators import joins
from labeltrail.operators.joins import (
    anti_join,
    estimate_false_positive_rate,
    split_by_bloom_filter,
)


@pytest.mark.parametrize("key_count", [10_000, 3_000_000])
def test_false_positive_rate_stays_low_across_key_counts(spark, key_count):
    non_matching_count = 500_000
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(-non_matching_count, key_count), spark.range(key_count), ["id"]
    )
    candidate_counts = dict(
        candidates_df.groupBy(candidates_df.id >= 0).count().collect()
    )
    assert (
        candidate_counts[True] == key_count
        and candidate_counts[False] < 0.003 * non_matching_count
    )
    assert rejected_df.count() == non_matching_count - candidate_counts[False]


def test_false_positive_rate_matches_estimate_at_max_filter_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 100)
    candidates_df, _ = split_by_bloom_filter(
        spark.range(-100_000, 0), spark.range(10_000), ["id"]
    )
    assert candidates_df.count() / 100_000 == pytest.approx(
        estimate_false_positive_rate(10_000, 100), rel=0.15
    )


def test_bloom_filter_is_skipped_when_false_positive_rate_is_too_high(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 10)
    df = spark.range(-1_000, 1_000)
    candidates_df, rejected_df = split_by_bloom_filter(df, spark.range(10_000), ["id"])
    assert candidates_df is df and rejected_df.isEmpty()


@pytest.mark.parametrize("blocks", [1, 4, 2**20])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    splitting_spark, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", blocks)
    df = splitting_spark.range(1_000).selectExpr("nullif(id, 7) AS key")
    unmatched_df = anti_join(df, df.filter("key % 2 = 0 OR key IS NULL"), ["key"])
    assert sorted(key for (key,) in unmatched_df.collect()) == [
        key for key in range(1, 1_000, 2) if key != 7
    ]


def test_bloom_filter_evaluates_and_hashes_each_key_once(spark, capsys):
    df = spark.range(100).selectExpr("hex(id) AS key")
    candidates_df, rejected_df = split_by_bloom_filter(
        df, spark.createDataFrame([("1F",)], "key string"), ["key"]
    )
    for split_df in (candidates_df, rejected_df):
        split_df.explain()
        plan = capsys.readouterr().out
        assert (split_df.columns, plan.count("hex("), plan.count("xxhash64(")) == (
            ["key"],
            1,
            2,
        )
    assert (candidates_df.collect(), rejected_df.count()) == ([("1F",)], 99)
