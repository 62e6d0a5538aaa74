"""Select documents that resemble a target corpus by importance resampling (following Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets, and each bucket gets the log ratio of its relative
frequency in the target to that in the corpus. A document's weight is the mean log ratio of its n-grams.
Gumbel top-k sampling then selects documents without replacement according to those weights.
Only bucket counts and one narrow row per document are ever shuffled.
"""

import math
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    conv,
    floor,
    isnotnull,
    left,
    lit,
    log,
    sha2,
    when,
)

from labeltrail.functions.rows import union_by_name
from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    wrap_documents,
    identity_columns,
    text_or_empty,
)
from labeltrail.llm.radix_sort import radix_rank
from labeltrail.llm.words import (
    map_texts,
    limit_batch_size,
    to_python_strings,
    to_struct_array,
)
from labeltrail.operators.joins import semi_join
from labeltrail.sources.scratch import stage

# Log ratios, weights and noise are fixed-point integers (thousandths of a nat), so sums are order-independent.
SCALE = 1000

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are unchanged.
_NORMALISATION_TABLE = bytes(
    (
        ord(" ")
        if byte < 128 and chr(byte) not in string.ascii_letters + string.digits
        else byte
    )
    for byte in range(256)
).lower()

# Lookup table for appending a space to a running CRC-32, indexed by the checksum's low byte.
_CRC_AFTER_SPACE = np.array(
    [zlib.crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling. Features are n-grams of up to ``max_words`` words, hashed into ``buckets``.

    ``percent`` of the documents with at least ``min_words`` words are sampled. The noise is determined by
    ``seed`` and the document id.
    """

    max_words: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if not (
            self.max_words >= 1
            and 1 <= self.buckets <= 2**22
            and 0 <= self.percent <= 100
        ):
            raise ValueError(
                "need max_words >= 1, 1 to 2^22 buckets and a percentage from 0 to 100"
            )


def _hash_ngram_features(
    texts: pa.Array, config: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and bucket of every n-gram, for each n. Each CRC-32 extends that of the n-gram's prefix."""
    words, word_counts = [], []
    for text in to_python_strings(texts.cast(pa.large_binary())):
        words += (text_words := text.translate(_NORMALISATION_TABLE).split())
        word_counts.append(len(text_words))
    text_index = np.repeat(np.arange(len(word_counts)), word_counts)
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    yield text_index, checksums % config.buckets
    for offset in range(1, config.max_words):
        prefix_checksums = checksums >> 8 ^ _CRC_AFTER_SPACE[checksums & 255]
        checksums = np.fromiter(
            map(zlib.crc32, words[offset:], prefix_checksums.tolist()), np.uint32
        )
        in_same_text = text_index[offset:] == text_index[:-offset]
        yield text_index[offset:][in_same_text], checksums[
            in_same_text
        ] % config.buckets


def count_bucket_features(
    docs: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts, including repeated occurrences."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(config.buckets, np.int64)
        for batch in limit_batch_size(batches):
            for _, buckets in _hash_ngram_features(batch["text"], config):
                totals += np.bincount(buckets, minlength=config.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus relative frequency, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's identity keys, ``n_words``, ``n_features`` and ``weight``.

    The weight is the mean log ratio of the row's features, rounded down, or zero if it has no features.
    """
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        counts, sums = [], np.zeros(len(texts), np.int64)
        for text_index, buckets in _hash_ngram_features(texts, config):
            counts.append(np.bincount(text_index, minlength=len(texts)))
            np.add.at(sums, text_index, broadcast_log_ratios.value[buckets])
        return to_struct_array(
            n_words=counts[0],
            n_features=sum(counts),
            weight=sums // np.maximum(sum(counts), 1),
        )

    metrics = map_texts(
        compute_batch_weights, "n_words bigint, n_features bigint, weight bigint"
    )
    return docs.select(*identity_columns(), metrics.alias("figures")).select(
        *IDENTITY_KEYS, "figures.*"
    )


def gumbel_noise(seed: int) -> Column:
    """Return fixed-point standard Gumbel noise derived only from the seed and ``doc_id``, so retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))


def _sample_top_k(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    log_ratios = compute_log_ratios(
        count_bucket_features(docs, config), count_bucket_features(target, config)
    )
    score = col("weight") + gumbel_noise(config.seed)
    scored = stage(
        compute_importance_weights(docs, log_ratios, config).withColumn("score", score)
    )
    is_eligible = col("n_words") >= config.min_words
    sample_size = config.percent * scored.filter(is_eligible).count() // 100
    ranked = radix_rank(
        scored.filter(is_eligible), [bitwise_not("score"), col("doc_id")]
    )
    return union_by_name(
        ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank"))),
        scored.filter(~is_eligible),
    )


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's ``n_words``, ``n_features``, ``weight`` and ``score``, and its 1-based ``rank`` if sampled.

    ``target`` only needs a ``text`` column; if it has no words, its bucket distribution is uniform. Null and
    empty texts have zero weight. Ties are broken by ascending id, nulls last. Duplicate rows are counted and
    ranked individually, and rows with the same id and score get consecutive ranks. A null id gets the same
    noise as an empty one.
    """
    return _sample_top_k(docs, target, config).drop("text_hash")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents sampled by ``rank_by_importance``. If one copy of a duplicate row is sampled, all are kept."""
    sampled = _sample_top_k(docs, target, config).filter(isnotnull("rank"))
    return semi_join(wrap_documents(docs), sampled, IDENTITY_KEYS).select("document.*")
