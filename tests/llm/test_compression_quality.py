"""Tests for the compression-based quality classifier, including held-out accuracy and degenerate training sets."""

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from labeltrail.llm import jobs
from labeltrail.llm.compression_quality import (
    fit_compression_model,
    fit_platt_scaling,
    score_quality,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def labelled(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def reference_score(data, model):
    def compression_ratio(dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_dict_id=False, write_content_size=False
        )
        return sum(
            len(compressor.compress(data[i : i + 256]))
            for i in range(0, len(data), 256)
        ) / max(len(data), 1)

    negative_ratio, positive_ratio = map(compression_ratio, model.dictionaries)
    margin = negative_ratio - positive_ratio
    ratio = min((negative_ratio + positive_ratio) / 2, 1.0)
    log_odds = (
        model.margin_weight * margin + model.ratio_weight * ratio + model.intercept
    )
    return margin, ratio, float(1 / (1 + np.exp(-log_odds)))


def test_predicts_held_out_labels_without_leakage(spark, supplied, tmp_path):
    labels_df = jobs.read_table(spark, supplied, "labels")
    scores_df = jobs.quality_scores(spark, supplied)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        (held_out.predicted == held_out.quality).mean()
        >= 0.93
        > held_out.quality.mean()
    )
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.06
    flipped_quality = when(
        col("doc_id").isin(held_out.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_table(spark, supplied, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        jobs.quality_scores(spark, tmp_path).collect(), scores_df.collect()
    )


def test_scores_full_text_and_handles_edge_case_rows(spark):
    def make_corrupted_text(seed):
        # Deliberately corrupted prose for the low-quality class.
        return prose(seed).upper().replace(" ", "$$$ | ")

    train_df = make_documents_df(
        spark,
        [(n, prose(n) if n % 2 else make_corrupted_text(n)) for n in range(300)]
        + EDGE_CASE_ROWS[:9],
    )
    labels_df = labelled(
        spark,
        [(n, n % 2) for n in range(300)]
        + [(1, 1), (3, 0), (None, 0), (905, None), (906, 7)],
    )
    model = fit_compression_model(
        with_conflicting_columns(train_df), labels_df, sample_rows=200
    )
    rows = [
        (1, prose(1000)),
        (2, make_corrupted_text(1001)),
        (3, prose(1000) + "".join(map(make_corrupted_text, range(2000, 2020)))),
        *EDGE_CASE_ROWS,
    ]
    actual = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    scores = {row.doc_id: row.score for row in actual}
    assert min(scores[1], scores[909]) > 0.9 and max(scores[2], scores[3]) < 0.1
    assert [row.margin for row in actual if row.doc_id in (901, 902)] == [0, 0]
    assert_same_rows(
        actual,
        [(row[0], *reference_score((row[1] or "").encode(), model)) for row in rows],
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1] * 30, 0.8, 1), ([0] * 30, 0, 0.2)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, low, high):
    docs_df = make_documents_df(spark, {doc_id: prose(doc_id) for doc_id in range(30)})
    model = fit_compression_model(docs_df, labelled(spark, enumerate(labels)))
    [score] = {row.score for row in score_quality(docs_df, model).collect()}
    assert low <= score <= high


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(30 * margins + 1)))
    assert fit_platt_scaling(margins, labels.astype(int)) == pytest.approx(
        (30, 1), rel=0.1
    )
