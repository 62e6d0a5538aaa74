"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from labeltrail.llm import simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_words,
    prose,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_component_roots(fingerprints, max_distance=4):
    values = np.unique(np.array(fingerprints, np.int64))
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    roots = values
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    return dict(zip(values.tolist(), roots.tolist()))


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (doc_id, f"{prose(doc_id % 20, 600).upper()} {doc_id // 40}", "site")
        for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    roots = reference_component_roots(fingerprints)
    doc_ids_by_root = {
        root: [row[0] for row, value in zip(rows, fingerprints) if roots[value] == root]
        for root in roots.values()
    }
    min_id_by_root = {
        root: min(set(doc_ids) - {None}, default=None)
        for root, doc_ids in doc_ids_by_root.items()
    }
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (row[0], value, min_id_by_root[roots[value]])
        for row, value in zip(rows, fingerprints)
    ]
    assert_same_rows(simhash.find_near_duplicate_groups(docs_df).collect(), expected)
    assert len(min_id_by_root) < len(roots) < len(rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(doc_id,) for doc_id in min_id_by_root.values()],
    )


@pytest.mark.parametrize(
    ("segments", "block_points", "distance"),
    [(32, 512, 4), (32, 16, 4), (16, 64, 3), (8, 512, 5)],
)
def test_clustering_matches_brute_force_for_chains_and_dense_cells(
    spark, segments, block_points, distance
):
    rng, fingerprints = random.Random(segments), []
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randrange(2))
                )
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(26) for _ in range(500)]
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    actual = simhash.cluster_fingerprints(
        fingerprints_df, distance, segments, block_points
    ).collect()
    assert dict(actual) == reference_component_roots(
        [row.fingerprint for row in actual], distance
    )


@pytest.mark.parametrize("segments", [8, 16, 32])
def test_unary_embedding_hamming_distance_equals_manhattan_distance_of_bit_counts(
    spark, segments
):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 50)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    points = (
        np.array(fingerprints_df.select(simhash.unary_embedding(segments)).collect())
        .ravel()
        .view(np.uint64)
    )
    bit_counts = (
        np.unpackbits(fingerprints.view(np.uint8))
        .reshape(len(fingerprints), segments, -1)
        .sum(axis=2, dtype=int)
    )
    assert (
        np.bitwise_count(points[:, None] ^ points)
        == np.abs(bit_counts[:, None] - bit_counts).sum(axis=2)
    ).all()


def test_grid_count_increases_with_point_count():
    assert (
        len(simhash.build_grid_masks(10**5, 32, 4))
        < len(simhash.build_grid_masks(10**10, 32, 4))
        <= 330
    )
