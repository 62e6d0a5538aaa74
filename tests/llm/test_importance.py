"""Tests for importance resampling and radix ranking against pure Python reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import bitwise_not, col, lit

from labeltrail.llm import jobs
from labeltrail.llm.importance import ResamplingConfig, rank_by_importance, resample
from labeltrail.llm.radix_sort import radix_rank
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def reference_sample(rows, target_texts, config):
    def tokenise(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text):
        words = tokenise(text)
        ngram_sizes = range(1, config.max_words + 1)
        ngrams = [
            " ".join(words[i : i + n])
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(ngram.encode()) % config.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([r[1] for r in rows], target_texts)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    scored_rows = []
    for doc_id, text, *_ in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored_rows.append(
            [
                doc_id,
                len(ratios),
                weight,
                weight + gumbel_noise,
                None,
                len(tokenise(text)),
            ]
        )
    eligible_rows = [row for row in scored_rows if row[5] >= config.min_words]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible_rows[: config.percent * len(eligible_rows) // 100], 1
    ):
        row[4] = rank
    return scored_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    fragments = [
        "Ab",
        "ab ",
        "É",
        "é ",
        "7",
        "_",
        " ",
        "\n",
        "\xa0",
        "😀 ",
        "-x-",
        "\x7f",
    ]
    return [
        (n - 700, "".join(rng.choices(fragments, k=rng.randrange(90))), "site")
        for n in range(1_500)
    ] + EDGE_CASE_ROWS


def test_job_matches_reference_sample(spark, rows, tmp_path):
    target_texts = ["ab é 7 ab", None, "", prose(905), prose(905)]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(list(zip(target_texts)), "text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = reference_sample(rows, target_texts, ResamplingConfig())
    assert max(Counter(row[3] for row in expected if row[4]).values()) > 1
    assert_same_rows(jobs.importance_ranks(spark, tmp_path).collect(), expected)


def test_job_matches_reference_sample_on_supplied_data(spark, supplied):
    rows = (
        jobs.read_table(spark, supplied, "documents").select("doc_id", "text").collect()
    )
    target_texts = [
        row.text for row in jobs.read_table(spark, supplied, "benchmark").collect()
    ]
    assert_same_rows(
        jobs.importance_ranks(spark, supplied).collect(),
        reference_sample(rows, target_texts, ResamplingConfig()),
    )


def test_matches_reference_with_trigrams_empty_target_and_full_sample(spark, rows):
    config = ResamplingConfig(max_words=3, buckets=97, min_words=0, percent=100, seed=1)
    ranked_df = rank_by_importance(
        make_documents_df(spark, rows[-200:]), make_documents_df(spark, []), config
    )
    columns = ("doc_id", "n_features", "weight", "score", "rank", "n_words")
    assert_same_rows(
        ranked_df.select(*columns).collect(), reference_sample(rows[-200:], [], config)
    )


def test_resampling_shifts_corpus_towards_target_distribution(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, {doc_id: prose(doc_id % 10) for doc_id in range(400)})
    )
    sampled_df = resample(
        docs_df,
        make_documents_df(spark, dict.fromkeys(range(300), prose(3))),
        ResamplingConfig(percent=10),
    )
    topic_counts = Counter(row.doc_id % 10 for row in sampled_df.collect())
    assert (sampled_df.dtypes, topic_counts.total()) == (
        docs_df.dtypes,
        40,
    ) and topic_counts[3] >= 32


def test_radix_rank_matches_stable_sort_for_extreme_null_and_tied_keys(spark):
    rng = random.Random(2)
    int64_keys = [
        None,
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(rng.getrandbits(64) - 2**63 for _ in range(30)),
    ]
    values = [
        (rng.choice([None, -3, 0, 0, 0, 90]), rng.choice(int64_keys), i, "old")
        for i in range(700)
    ]
    input_df = spark.createDataFrame(
        values, "key0 int, position long, row long, rank string"
    )
    ranked_df = radix_rank(
        input_df, [bitwise_not("key0"), col("position")], digit_bits=13, block_bits=5
    )
    values.sort(
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is None, row[1] or 0)
    )
    assert_same_rows(
        ranked_df.collect(), [(*row[:3], rank) for rank, row in enumerate(values, 1)]
    )


def test_radix_rank_preserves_input_order_for_constant_key(spark):
    ranked_df = radix_rank(spark.range(200_000, numPartitions=2), [lit(7)])
    assert ranked_df.filter("rank = id + 1").count() == 200_000
