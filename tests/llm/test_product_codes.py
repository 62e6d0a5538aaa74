"""Tests for product quantisation against a brute-force nearest-centroid search."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from labeltrail.llm import jobs
from labeltrail.llm.product_codes import (
    Codebooks,
    QuantiserConfig,
    choose_pivots,
    compress_vectors,
    decode,
    encode_vectors,
    nearest_entries,
)
from tests.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_encode(rows, num_subspaces=16, num_centroids=64, num_iterations=2):
    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    sub_dim = len(rows[0][1]) // num_subspaces
    scaled_rows = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
    ]
    scaled_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subspaces = [
        [vector[start : start + sub_dim] for _, vector, _ in scaled_rows]
        for start in range(0, num_subspaces * sub_dim, sub_dim)
    ]
    codebooks = [subvectors[:num_centroids] for subvectors in subspaces]
    for subvectors, codebook in list(zip(subspaces, codebooks)) * num_iterations:
        assignments = [find_nearest(subvector, codebook)[1] for subvector in subvectors]
        for index in set(assignments):
            members = [
                subvector
                for subvector, assignment in zip(subvectors, assignments)
                if assignment == index
            ]
            codebook[index] = [sum(column) // len(members) for column in zip(*members)]
    matches = list(
        zip(
            *(
                [find_nearest(subvector, codebook) for subvector in subvectors]
                for subvectors, codebook in zip(subspaces, codebooks)
            )
        )
    )
    errors = [sum(error for error, _ in row) for row in matches]
    error_by_label = Counter()
    for (_, _, label), error in zip(scaled_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    codes = ["".join(f"{index:02x}" for _, index in row) for row in matches]
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(scaled_rows, codes, errors)
    ]


def make_vectors(count, values, length=32):
    rng = random.Random(count)
    return [
        (count - 2 * n, rng.choices(values, k=length), rng.choice([None, 1, 1, 2]))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [-1 / 512, 0.0, 1 / 256, 3 / 256],
        [n / 1024 for n in range(-999, 999)] + [50_000.0],
    ],
    ids=["ties", "wide"],
)
def test_job_matches_brute_force_and_drops_only_malformed_rows(spark, tmp_path, values):
    valid_rows = make_vectors(200, values)
    valid_rows += [
        valid_rows[-1],
        valid_rows[0],
        (None, valid_rows[5][1], None),
        (valid_rows[-2][0], valid_rows[7][1], 2),
    ]
    malformed_vectors = [
        None,
        [],
        [0.5] * 31,
        *(
            [invalid, *valid_rows[0][1][1:]]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = (
        valid_rows
        + [(-1_000, vector, 1) for vector in malformed_vectors]
        + [(-190, [0.5] * 48, 1)]
    )
    spark.createDataFrame(rows, SCHEMA).withColumn("error", lit("x")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        jobs.vector_codes(spark, tmp_path).collect(), reference_encode(valid_rows)
    )


def test_dimension_mismatch_drops_only_that_row_even_with_smallest_id(spark, tmp_path):
    valid_rows = make_vectors(80, [-0.5, 0.0, 0.25])
    mismatched_rows = [(-1_000, [0.5] * 16, 1), (-999, [0.5] * 48, 1)]
    spark.createDataFrame(mismatched_rows + valid_rows, SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        jobs.vector_codes(spark, tmp_path).collect(), reference_encode(valid_rows)
    )


def test_smaller_dimension_is_encoded_when_frequencies_tie(spark):
    _, encoded_df = compress_vectors(
        spark.createDataFrame([(1, [0.5] * 32, 1), (2, [0.5] * 16, 1)], SCHEMA)
    )
    assert [row.vec_id for row in encoded_df.collect()] == [2]


def test_supplied_embedding_codes_match_brute_force(spark, supplied):
    rows = (
        jobs.read_table(spark, supplied, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert_same_rows(
        jobs.vector_codes(spark, supplied).collect(), reference_encode(rows)
    )


@pytest.mark.parametrize("count", [0, 100])
def test_reloaded_codebooks_produce_same_codes(spark, tmp_path, count):
    vectors_df = spark.createDataFrame(
        make_vectors(count, [n / 64 for n in range(-9, 9)]), SCHEMA
    )
    codebooks, encoded_df = compress_vectors(vectors_df, QuantiserConfig(scale=100))
    codebooks.save(spark, tmp_path / "codebooks")
    loaded_codebooks = Codebooks.load(spark, tmp_path / "codebooks")
    assert all(map(np.array_equal, loaded_codebooks, codebooks))
    assert_same_rows(
        encode_vectors(vectors_df, loaded_codebooks).collect(), encoded_df.collect()
    )


@pytest.mark.parametrize("pivots", [1, 4, 8])
def test_pivot_pruning_reduces_distance_evaluations_without_changing_results(pivots):
    rng = np.random.default_rng(pivots)
    points, centroids = (
        np.floor(rng.normal(0, 32, (count, 4))).astype(np.int64)
        for count in (5_000, 64)
    )
    centroids[40] = centroids[3]
    pivot_points = choose_pivots(centroids, pivots)
    pivot_distances = np.linalg.norm(points[:, None] - pivot_points, axis=2).astype(
        np.float32
    )
    nearest, errors, num_evaluations = nearest_entries(
        points, pivot_distances, centroids, pivot_points
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.array_equal(nearest, squared_distances.argmin(axis=1)) and np.array_equal(
        errors, squared_distances.min(axis=1)
    )
    assert num_evaluations < squared_distances.size * (0.6 if pivots == 1 else 0.15)


def test_reconstruction_error_matches_reported_error_and_other_columns_pass_through(
    spark,
):
    rows = make_vectors(300, [n / 256 for n in range(-99, 99)], length=6)
    conflicting_columns = {
        name: lit(name) for name in ("row", "components", "to_pivots", "code", "error")
    }
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        conflicting_columns | {"copy": col("embedding")}
    )
    codebooks, encoded_df = compress_vectors(
        vectors_df, QuantiserConfig(parts=3, entries=256, rounds=1)
    )
    assert encoded_df.columns == [
        "vec_id",
        "label",
        "row",
        "components",
        "to_pivots",
        "copy",
        "code",
        "error",
    ]
    decoded_rows = encoded_df.withColumn(
        "decoded", decode(col("code"), codebooks)
    ).collect()
    assert all(
        row.error == np.square(256 * np.array(row["copy"]) - row.decoded).sum()
        for row in decoded_rows
    )
    assert len(decoded_rows) == 300 and max(max(row.code) for row in decoded_rows) > 127
    assert_same_rows(
        encode_vectors(vectors_df.repartition(3), codebooks).collect(),
        encoded_df.collect(),
    )


def test_fewer_vectors_than_centroids_encode_losslessly_and_overflow_raises(spark):
    rows = make_vectors(3, [0.25, -0.5, 0.125])
    codebooks, encoded_df = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert codebooks.entries.shape == (16, 3, 2) and [
        row.error for row in encoded_df.collect()
    ] == [0, 0, 0]
    with pytest.raises(Exception, match="overflow exact distances"):
        encode_vectors(
            spark.createDataFrame([(1, [1e9] * 32, 1)], SCHEMA), codebooks
        ).collect()
