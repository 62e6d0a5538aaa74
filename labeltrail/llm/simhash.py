"""SimHash near-duplicate detection, using the bit counts of fingerprint segments to find candidates.

Each fingerprint is embedded as a point with one axis per segment, whose coordinate is that segment's
number of set bits. Flipping a bit moves the point by one, so Manhattan distance is a lower bound on Hamming
distance. The range join buckets the points into several grids, each over a subset of the axes: points
within distance ``d`` differ on at most ``d`` axes, so they share a cell in a grid that omits those axes. A
single grid with neighbouring cells would prune little, since bit counts concentrate around their mean.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    identity_columns,
    transform_matching_documents,
)
from labeltrail.llm.words import map_texts, to_byte_buffer, split_words
from labeltrail.operators.joins import lookup
from labeltrail.operators.network import find_connected_components
from labeltrail.sources.scratch import stage

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NUM_SEGMENTS = 32

# Cells with more points than this are split into blocks, and tasks process one pair of blocks at a time.
# Block size grows with the square root of the cell size, up to a cap, to limit how often a point is replicated.
BLOCK_POINTS = 512
MAX_BLOCK_POINTS = 2**15

# Approximate cost of shuffling a point to one more grid, measured in pairwise comparisons.
COMPARISONS_PER_SHUFFLE = 100

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_buffer, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    full_starts = words.window_starts(shingle_words)
    shingle_starts = np.concatenate([full_starts, words.bounds[:-1][is_short]])
    shingle_ends = np.concatenate(
        [full_starts + shingle_words, words.bounds[1:][is_short]]
    )
    data = word_buffer.tobytes()
    byte_ranges = zip(
        offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data, strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SEED) for start, end in byte_ranges),
        "<u8",
        len(shingle_starts),
    )
    text_index = words.text_index[shingle_starts]
    bit_counts = [
        np.bincount(256 * text_index + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_index, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash: the bits set in over half of its shingles' XXH64 hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is treated as one shingle. A text with no words has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def unary_embedding(num_segments: int) -> Column:
    """Replace each segment of ``fingerprint`` with the unary encoding of its bit count.

    With this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    width = FINGERPRINT_BITS // num_segments
    bit_counts = {
        offset: f"bit_count(shiftrightunsigned(fingerprint, {offset}) & {2**width - 1})"
        for offset in range(0, FINGERPRINT_BITS, width)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {bit_count}) - 1, {offset})"
            for offset, bit_count in bit_counts.items()
        )
    )


def build_grid_masks(
    num_points: int, num_segments: int, max_distance: int
) -> list[int]:
    """Return a bitmask per grid that selects its axes from the embedding. Larger inputs get more and finer grids.

    Axes are assigned to groups round-robin, with one grid for every way to omit ``max_distance`` groups.
    """
    width = FINGERPRINT_BITS // num_segments
    collision_probability = math.comb(2 * width, width) / 4**width

    def estimate_cost(num_groups: int) -> float:
        cell_size = num_points * collision_probability ** (
            num_segments * (num_groups - max_distance) / num_groups
        )
        return math.comb(num_groups, max_distance) * (
            COMPARISONS_PER_SHUFFLE + cell_size / 2
        )

    num_groups = min(
        range(min(max_distance + 2, num_segments), num_segments + 1), key=estimate_cost
    )
    axis_masks = [
        (2**width - 1) << offset for offset in range(0, FINGERPRINT_BITS, width)
    ]
    group_masks = [sum(axis_masks[group::num_groups]) for group in range(num_groups)]
    masks = np.array(
        [
            sum(subset)
            for subset in combinations(group_masks, num_groups - max_distance)
        ],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _assign_tiles(
    points_df: DataFrame, masks: list[int], block_points: int
) -> DataFrame:
    """Assign each point to its cell in every grid. In an oversized cell, replicate it once per other block of that cell."""
    cells_df = points_df.select(
        "*", explode(lit(masks).cast("array<bigint>")).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell"),
    )
    num_blocks = ceil(
        greatest(sqrt(F.count("*") / block_points), F.count("*") / MAX_BLOCK_POINTS)
    )
    block_counts_df = cells_df.groupBy("cell").agg(num_blocks.alias("blocks"))
    oversized_df = stage(block_counts_df.filter(col("blocks") > 1))
    block_id = pmod(xxhash64("fingerprint"), col("blocks"))
    other_block_ids = array_remove(sequence(lit(0), col("blocks") - 1), block_id)
    return (
        lookup(cells_df, oversized_df, ["cell"], "left")
        .select("*", explode_outer(other_block_ids).alias("other"))
        .select(
            "fingerprint",
            xxhash64(
                "cell", least(block_id, "other"), greatest(block_id, "other")
            ).alias("tile"),
        )
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the rows into matrices without splitting any tile. The input must be sorted by its first column."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([pending, np.column_stack(batch.columns)])
        complete, pending = np.split(rows, [np.searchsorted(rows[:, 0], rows[-1, 0])])
        yield complete
    yield pending


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _emit_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per point and tile, to the smallest fingerprint in its connected component within the tile."""
    for rows in _iter_complete_tiles(batches):
        tiles, fingerprints, points = np.ascontiguousarray(rows.T).view(np.uint64)
        roots = np.arange(len(rows))
        left = np.arange(len(rows))
        for step in count(1):
            left = left[: np.searchsorted(left, len(rows) - step)]
            left = left[tiles[left] == tiles[left + step]]
            if not left.size:
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + step]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + step]
                )
                <= max_distance
            ]
            _union_components(roots, matches, matches + step)
        has_parent = roots != np.arange(len(rows))
        yield pa.record_batch(
            {"node": rows[has_parent, 1], "parent": rows[roots[has_parent], 1]}
        )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Add a ``root`` column: the smallest ``fingerprint`` reachable in steps of at most ``max_distance`` bits.

    Fingerprints are deduplicated before the search. ``num_segments`` and ``block_points`` affect only performance.
    """
    if num_segments not in (8, 16, 32) or not 0 <= max_distance < num_segments:
        raise ValueError("segments must be 8, 16 or 32, and more than max_distance")
    point = unary_embedding(num_segments).alias("point")
    points_df = stage(df.select("fingerprint").distinct().select("fingerprint", point))
    edges_df = (
        _assign_tiles(
            points_df,
            build_grid_masks(points_df.count(), num_segments, max_distance),
            block_points,
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .select("tile", "fingerprint", point)
        .mapInArrow(
            partial(_emit_tile_edges, max_distance=max_distance),
            "node bigint, parent bigint",
        )
    )
    roots_df = find_connected_components(stage(edges_df.distinct())).withColumnRenamed(
        "node", "fingerprint"
    )
    root = coalesce("parent", "fingerprint").alias("root")
    return lookup(df, roots_df, ["fingerprint"], "left").select(*df.columns, root)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = stage(
        docs.select(
            *identity_columns(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest id in its connected component of near duplicates.

    Null and empty texts both have fingerprint zero. Rows are clustered by text alone, so a row with a null id
    is treated like any other. A component whose ids are all null has a null ``component_id``.
    """
    clustered_df = _cluster_documents(docs, shingle_words, max_distance)
    groups_df = clustered_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(clustered_df, groups_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, and only one copy if it is duplicated."""
    clustered_df = stage(_cluster_documents(docs, shingle_words, max_distance))
    doc_key = concat_ws(":", *IDENTITY_KEYS).alias("name")
    canonical_key = F.min(struct(isnull("doc_id"), *IDENTITY_KEYS, doc_key))["name"]
    groups_df = clustered_df.groupBy("root").agg(
        canonical_key.alias("name"), F.count("*").alias("members")
    )
    copy_number = row_number().over(Window.partitionBy("name").orderBy("text_hash"))

    def keep_canonical_rows(df: DataFrame) -> DataFrame:
        deduplicated_df = (
            df.select("*", doc_key)
            .withColumn("copy", copy_number)
            .filter(col("copy") == 1)
        )
        return deduplicated_df.join(groups_df, "name", "left_semi").select("document.*")

    return transform_matching_documents(
        docs,
        lookup(clustered_df, groups_df.filter("members > 1"), ["root"], "left_semi"),
        keep_canonical_rows,
    )
