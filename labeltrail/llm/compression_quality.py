"""A text quality classifier based on two Zstandard dictionaries.

Text compresses better with a dictionary trained on similar text. The per-byte difference between its
compressed sizes with the bad and good dictionaries is converted to a probability by Platt scaling.
Highly repetitive text compresses well with either dictionary, so the calibration also uses the overall
compression ratio.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    substring,
    tanh,
    transform,
    xxhash64,
)

from labeltrail.functions.rows import union_by_name
from labeltrail.llm.documents import text_or_empty
from labeltrail.llm.spans import evaluate_once
from labeltrail.llm.words import map_texts, to_python_strings, to_struct_array
from labeltrail.sources.scratch import stage

BAD, GOOD = 0, 1

# Compress block by block; otherwise a long text's back-references to itself would outweigh the dictionary.
BLOCK_BYTES = 256
DICTIONARY_BYTES = 2**14
COMPRESSION_LEVEL = 3

SAMPLE_ROWS = 8_000
SAMPLE_BLOCKS = 16_000

# Calibration uses out-of-fold features: each fold is compressed with dictionaries trained on the other folds.
CALIBRATION_FOLDS = 3

_NEWTON_STEPS = 200
_SAMPLE_TASKS = 8

Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionModel:
    """The bad and good text dictionaries, and the coefficients that map compression features to log odds."""

    dictionaries: Dictionaries
    margin_weight: float
    ratio_weight: float
    intercept: float


def _compute_compression_features(
    texts: pa.Array, dictionaries: Dictionaries
) -> pa.Array:
    options = {
        "level": COMPRESSION_LEVEL,
        "write_dict_id": False,
        "write_content_size": False,
    }
    compressors = [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(data), **options
        )
        for data in dictionaries
    ]
    ratios = []
    for text in to_python_strings(texts.cast(pa.large_binary())):
        blocks = [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        ratios += [
            sum(map(len, map(compressor.compress, blocks))) / max(len(text), 1)
            for compressor in compressors
        ]
    bad_ratios, good_ratios = np.reshape(ratios, (-1, 2)).T
    return to_struct_array(
        margin=bad_ratios - good_ratios,
        ratio=np.minimum((bad_ratios + good_ratios) / 2, 1),
    )


def _extract_features(
    df: DataFrame, dictionaries: Dictionaries, key_col: str
) -> DataFrame:
    features = map_texts(
        partial(_compute_compression_features, dictionaries=dictionaries),
        "margin double, ratio double",
    )
    return df.select(key_col, features.alias("measures")).select(key_col, "measures.*")


def _sample_blocks(texts: DataFrame, limit: int) -> list[dict]:
    def split_into_blocks(data: Column) -> Column:
        starts = sequence(lit(1), length(data), lit(BLOCK_BYTES))
        return transform(starts, lambda start: substring(data, start, BLOCK_BYTES))

    blocks = texts.select(
        "fold",
        explode(evaluate_once(col("text").cast("binary"), split_into_blocks)).alias(
            "block"
        ),
    )
    return blocks.orderBy(xxhash64("block"), "fold").limit(limit).toArrow().to_pylist()


def _train_dictionary(blocks: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated blocks if they fit within the dictionary size."""
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=64, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _train_class_dictionaries(
    class_samples: list[list[dict]], without_fold: int | None = None
) -> Dictionaries:
    """Train both dictionaries on the same number of blocks, so the majority class does not get a better one."""
    bad_blocks, good_blocks = (
        [row["block"] for row in rows if row["fold"] != without_fold]
        for rows in class_samples
    )
    return _train_dictionary(bad_blocks[: len(good_blocks)]), _train_dictionary(
        good_blocks[: len(bad_blocks)]
    )


def fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return logistic regression weights and intercept. Label smoothing (Platt, 1999) keeps them finite on separable data."""
    num_good = np.sum(labels == GOOD)
    num_bad = np.sum(labels == BAD)
    targets = np.where(
        labels == GOOD, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
    )
    design_matrix = np.column_stack(
        [features * bool(num_good and num_bad), np.ones(len(labels))]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        weights += (
            np.linalg.lstsq(hessian, design_matrix.T @ (targets - probabilities))[0] / 2
        )
    return weights.tolist()


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> CompressionModel:
    """Fit the classifier on ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Training size is bounded: ``sample_rows`` labelled rows are sampled by a hash of the id, and each dictionary
    is trained on at most ``sample_blocks`` of their blocks. Null ids, other labels and empty texts are
    ignored, and duplicate texts count once. An id with both labels is an example of each class.
    With only one class the score is constant, and with no examples it is 0.5.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("label").isin(BAD, GOOD))
        .select("doc_id", "label")
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        sample_rows
    )
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .filter("text <> ''")
        .join(broadcast(sampled_labels), "doc_id")
    )
    fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)).alias("fold")
    sample_df = stage(
        texts.select("text", "label", fold).distinct().coalesce(_SAMPLE_TASKS)
    )
    class_samples = [
        _sample_blocks(sample_df.filter(col("label") == label), sample_blocks)
        for label in (BAD, GOOD)
    ]
    out_of_fold_df = union_by_name(
        *[
            _extract_features(
                sample_df.filter(col("fold") == fold_id),
                _train_class_dictionaries(class_samples, without_fold=fold_id),
                "label",
            )
            for fold_id in range(CALIBRATION_FOLDS)
        ]
    )
    # Limit again, since duplicate ids can make the sample larger than the set of sampled labels.
    calibration_data = np.column_stack(
        out_of_fold_df.orderBy(xxhash64(*out_of_fold_df.columns))
        .limit(sample_rows)
        .toArrow()
        .columns
    )
    return CompressionModel(
        _train_class_dictionaries(class_samples),
        *fit_platt_scaling(calibration_data[:, 1:], calibration_data[:, 0]),
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return each row's ``score``, the probability that its text is good, and the two underlying features.

    ``margin`` is the bytes saved per input byte by the good dictionary over the bad one, and ``ratio`` is the
    mean compression ratio. Identical texts get the same score. Both features are zero for null and empty texts.
    """
    log_odds = (
        model.margin_weight * col("margin")
        + model.ratio_weight * col("ratio")
        + model.intercept
    )
    return _extract_features(docs, model.dictionaries, "doc_id").withColumn(
        "score", (1 + tanh(log_odds / 2)) / 2
    )
