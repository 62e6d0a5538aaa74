"""Tests for the maximum entropy language model: exact unigram counts, normalisation and held-out likelihood."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from labeltrail.llm import jobs, maxent
from labeltrail.llm.class_softmax import BLOCK_SIZE, EARLIER, LAST
from labeltrail.llm.maxent import (
    TrainingConfig,
    score_texts,
    train_and_score,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_words,
    prose,
    with_conflicting_columns,
)


def make_skip_gram_text(seed):
    """Generate synthetic trigrams in which the first word determines the third and the second is noise."""
    rng = random.Random(seed)
    return " ".join(
        f"open{(pair_id := rng.randrange(8))} noise{rng.randrange(200)} close{pair_id}"
        for _ in range(40)
    )


def flatten_weights(model):
    """Collect the model's weight blocks into a single dense array."""
    weights = np.zeros(model.softmax.size, np.float32)
    for block_id, block_bytes in model.weights.collect():
        weights.reshape(-1, BLOCK_SIZE)[block_id] = np.frombuffer(
            block_bytes, np.float32
        )
    return weights


def sum_next_token_probabilities(model):
    """Sum the probabilities of all tokens, including the out-of-vocabulary token, for a fixed two-word context."""
    ngrams = np.array(
        [(rank, 40, 3, 1) for rank in range(model.vocabulary.distinct_tokens + 1)]
    )
    return np.exp(-model.softmax.losses(ngrams, flatten_weights(model))).sum()


def hash_numbers(*numbers):
    value = 1
    for number in numbers:
        value = (value + number) * 0x9E3779B97F4A7C15 % 2**64
        value = (value ^ value >> 32) * 0x9E3779B97F4A7C15 % 2**64
    return value >> 32


def reference_scores(batches, texts, grid_size, shard_sizes):
    """Train on ``batches`` and score ``texts`` with an unvectorised hierarchical softmax and dict-backed weights."""
    counts = Counter(
        word for batch in batches for text in batch for word in lowercase_words(text)
    )
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word.encode()))
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary, 1)}
    weights = Counter()
    cumulative_mass = np.cumsum(
        [
            0,
            sum(map(len, batches)) + 0.5,
            *(counts[word] + 0.5 for word in vocabulary),
            0.5,
        ]
    )

    def iter_decisions(text):
        ranks = [
            0,
            0,
            *(
                rank_by_word.get(word, len(vocabulary) + 1)
                for word in lowercase_words(text)
            ),
            0,
        ]
        for prev2, prev1, rank in zip(ranks, ranks[1:], ranks[2:]):
            row = hash_numbers(prev1) * grid_size >> 32
            column = hash_numbers(prev2) * grid_size >> 32
            low = 0
            high = len(vocabulary) + 2
            features = [
                (row, hash_numbers(0, prev1)),
                (column, hash_numbers(1, prev2)),
                ((row, column), hash_numbers(2, prev1, prev2)),
            ]
            window, path, subtree_hash = shard_sizes[0], 1, hash_numbers(low, high)
            while high - low > 1:
                if path >= 16:
                    window, path, subtree_hash = (
                        max(window // 16, 2048),
                        1,
                        hash_numbers(low, high),
                    )
                median_rank = round(
                    np.interp(
                        (cumulative_mass[low] + cumulative_mass[high]) / 2,
                        cumulative_mass,
                        range(len(cumulative_mass)),
                    )
                )
                split = min(max(median_rank, low + 1), high - 1)
                weight_keys = [
                    (
                        n,
                        shard,
                        (16 * feature_hash % window ^ 16 * subtree_hash)
                        % shard_sizes[n]
                        + (path ^ subtree_hash >> 28),
                    )
                    for n, (shard, feature_hash) in enumerate(features)
                ]
                path = 2 * path + (rank >= split)
                prior = math.log(
                    (cumulative_mass[high] - cumulative_mass[split])
                    / (cumulative_mass[split] - cumulative_mass[low])
                )
                sign, low, high = (
                    (1, split, high) if rank >= split else (-1, low, split)
                )
                yield weight_keys, sign, sign * (
                    prior + sum(weights[key] for key in weight_keys)
                )

    for batch in batches:
        gradient, curvature = Counter(), Counter()
        for weight_keys, sign, log_odds in (
            decision for text in batch for decision in iter_decisions(text)
        ):
            for key in weight_keys:
                gradient[key] += sign / (1 + math.exp(log_odds))
                curvature[key] += 0.5 / (1 + math.exp(log_odds))
        for key in {*gradient, *weights}:
            weights[key] += (
                0.4
                * (gradient[key] - weights[key] / len(batches))
                / (curvature[key] + 1)
            )
    return [
        -sum(
            math.log10(1 + math.exp(-log_odds)) for *_, log_odds in iter_decisions(text)
        )
        for text in texts
    ]


def test_scores_match_reference_with_broadcast_or_joined_weights(spark):
    texts = [
        f"{make_skip_gram_text(i)} {'of the ' * 40} {prose(i % 5, 9)}"
        for i in range(24)
    ] + [None, "é"]
    docs_df = make_documents_df(spark, enumerate(texts))
    config = TrainingConfig(2, tokens_per_cell=500, shard_weights=2**13)
    model, broadcast_scores_df = train_and_score(docs_df, col("doc_id") % 4 > 0, config)
    batch_assignments = (
        docs_df.where("doc_id % 4 > 0")
        .selectExpr("text", "pmod(xxhash64(doc_id, nvl(text, '')), 2)")
        .collect()
    )
    batches = [
        [text for text, batch_id in batch_assignments if batch_id == i]
        for i in range(2)
    ]
    actual = sorted(broadcast_scores_df.collect())
    assert model.softmax.side == 3
    assert [row.score for row in actual] == pytest.approx(
        reference_scores(batches, texts, 3, [8192, 8192, 4096]), rel=2e-4
    )
    joined_scores_df = score_texts(
        docs_df,
        model._replace(training=replace(config, broadcast_weights=0, common_words=20)),
    )
    assert_same_rows(joined_scores_df.collect(), actual)


def test_skewed_bigram_is_aggregated_before_shuffle_and_split_across_partitions(spark):
    skewed_text = " ".join(f"of the w{i}" for i in range(300))
    docs_df = make_documents_df(
        spark, {doc_id: f"{skewed_text} {skewed_text}" for doc_id in range(16)}
    ).repartition(8)
    model, texts_df = maxent._train(
        docs_df,
        lit(True),
        TrainingConfig(1, tokens_per_cell=1_200, shard_weights=2**11),
    )
    partitioned_df = maxent._partition_by_cell(
        texts_df, maxent._find_skewed_cells(texts_df, model), model, by_slice=True
    )
    partition_rows = (
        partitioned_df.where("slice IS NOT NULL")
        .select(spark_partition_id(), "values")
        .collect()
    )
    skewed_ngram_counts = Counter()
    for partition_id, ngram_bytes in partition_rows:
        ngrams = np.frombuffer(ngram_bytes, np.int32).reshape(-1, 4)
        skewed_ngram_counts[partition_id] += np.sum(
            (ngrams[:, LAST] == 2) & (ngrams[:, EARLIER] == 1)
        )
    assert (
        skewed_ngram_counts.total() == 8 * 300
        and max(skewed_ngram_counts.values()) <= 4 * 300
    )


@pytest.mark.parametrize("common_words", [50, 2**20])
def test_base_scores_match_smoothed_unigram_counts(spark, common_words):
    train_rows = [
        (doc_id, f"{make_skip_gram_text(doc_id)} {prose(doc_id % 7)}", "site")
        for doc_id in range(30)
    ] + EDGE_CASE_ROWS
    rows = [*train_rows, (50, f"OPEN1 unseen {prose(3)}", "site")]
    counts = Counter(
        token for _, text, _ in train_rows for token in [*lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in rows:
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((c + 0.5) / total) for c in token_counts),
            )
        )
    config = TrainingConfig(rounds=1, common_words=common_words)
    model = train_language_model(
        with_conflicting_columns(make_documents_df(spark, train_rows)), config
    )
    actual = score_texts(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert model.vocabulary.tokens == counts.total()
    assert np.diff(model.softmax.bounds) @ (
        model.softmax.frequencies + 0.5
    ) == pytest.approx(total)
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_learns_skip_gram_features_and_probabilities_sum_to_one(spark):
    docs_df = make_documents_df(
        spark, {doc_id: make_skip_gram_text(doc_id) for doc_id in range(300)}
    )
    model = train_language_model(docs_df)
    eval_df = make_documents_df(
        spark,
        {
            1: make_skip_gram_text(1000),
            2: make_skip_gram_text(1000).replace("close1", "close2"),
        },
    )
    original, corrupted = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert (
        original.score > corrupted.score + 3
        and original.score > original.base_score + 50
    )
    assert sum_next_token_probabilities(model) == pytest.approx(1, abs=1e-5)
    assert np.allclose(
        flatten_weights(train_language_model(docs_df.repartition(3))),
        flatten_weights(model),
        atol=1e-4,
    )


@pytest.mark.parametrize(
    "settings",
    [TrainingConfig(), TrainingConfig(tokens_per_cell=10_000, common_words=50)],
)
def test_learns_phrases_of_rare_words_with_shared_suffix(spark, settings):
    # Synthetic words with a shared suffix. The evaluated words are outside the 1,000 most frequent.
    texts = [
        " ".join(f"a{n}ing b{n}ing gap{doc_id} c{n}ing" for n in range(1000, 2100))
        for doc_id in range(16)
    ]
    model = train_language_model(make_documents_df(spark, enumerate(texts)), settings)
    phrases = ["a2050ing b2050ing", "b2050ing unseen c2050ing"]
    corrupted_phrases = [
        "a2050ing b2070ing",
        "b2050ing unseen c2070ing",
        "a2070ing b2050ing",
        "b2070ing unseen c2050ing",
    ]
    scored_rows = (
        score_texts(
            make_documents_df(spark, enumerate(phrases + corrupted_phrases)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    for original, corrupted in zip(scored_rows[:2] * 2, scored_rows[2:], strict=True):
        assert (
            original.base_score == pytest.approx(corrupted.base_score)
            and original.score > corrupted.score + 0.5
        )


def test_weight_count_scales_with_corpus_size(spark):
    config = TrainingConfig(rounds=1, tokens_per_cell=2_000)
    corpora = (
        make_documents_df(spark, {n: prose(n) for n in range(size)})
        for size in (0, 20, 400)
    )
    empty_model, small_model, large_model = (
        train_language_model(docs_df, config) for docs_df in corpora
    )
    assert large_model.weights.count() >= 4 * small_model.weights.count() > 0
    assert math.isfinite(
        score_texts(make_documents_df(spark, {1: prose(1)}), empty_model).first().score
    )


def test_score_is_independent_of_adjacent_rows(spark):
    model = train_language_model(
        make_documents_df(spark, {n: make_skip_gram_text(n) for n in range(20)}),
        TrainingConfig(rounds=1),
    )
    texts = [
        make_skip_gram_text(1),
        "",
        make_skip_gram_text(1),
        "open3",
        make_skip_gram_text(1),
    ]
    scored_df = score_texts(
        make_documents_df(spark, enumerate(texts)).coalesce(1), model
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores[::2] == pytest.approx([scores[0]] * 3)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, supplied):
    held_out = jobs.language_model_scores(spark, supplied).where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
