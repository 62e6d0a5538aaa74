"""Compress embeddings to short codes with integer product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is replaced by the nearest centroid in its subspace's
codebook. The search uses LAESA (Micó, Oncina and Vidal, 1994). The distances from every subvector to a few fixed
pivots are computed once and stored. By the triangle inequality, their differences from a centroid's pivot
distances give a lower bound on the distance to that centroid. Centroids are evaluated in order of that bound,
until it exceeds the best exact distance. All sums are integers, so results do not depend on partitioning.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    flatten,
    floor,
    forall,
    lit,
    mode,
    sequence,
    size,
    struct,
    substring,
    transform,
)

from labeltrail.llm.words import from_byte_buffer
from labeltrail.sources.scratch import stage

# Lower bounds are float32. This tolerance, relative to the pivot distances, is well above their rounding error.
_BOUND_TOLERANCE = 2.0**-20
_VECTORS_PER_BATCH = 2**12
_CODEBOOK_SCHEMA = (
    "part int, entries array<array<bigint>>, pivots array<array<bigint>>, scale bigint"
)


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation settings. Each of the ``parts`` subspaces has a codebook of up to 256 centroids (``entries``).

    Each component ``x`` is scaled to ``floor(scale * x)``, and the codebooks are refined in ``rounds``
    k-means iterations. The number of ``pivots`` affects performance only, never the result.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256
    pivots: int = 4

    def __post_init__(self) -> None:
        if min(self.parts, self.entries, self.pivots) < 1 or self.entries > 256:
            raise ValueError(
                "need at least one part and one pivot, and 1 to 256 entries"
            )


class Codebooks(NamedTuple):
    """Centroids (``entries``) and fixed ``pivots``, both shaped (subspace, index, component), and their ``scale``."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def sha256(self) -> str:
        """A checksum that identifies the codebooks, computed over all centroid components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet table, one row per subspace. Stored codes cannot be decoded without them."""
        subspaces = enumerate(
            zip(self.entries.tolist(), self.pivots.tolist(), strict=True)
        )
        rows = [
            (subspace, entries, pivots, self.scale)
            for subspace, (entries, pivots) in subspaces
        ]
        spark.createDataFrame(rows, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(
            str(path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``."""
        _, entries, pivots, scales = zip(
            *sorted(spark.read.schema(_CODEBOOK_SCHEMA).parquet(str(path)).collect())
        )
        subvector_dim = len(entries[0][0]) if entries[0] else 0
        arrays = (
            np.array(table, np.int64).reshape(len(table), len(table[0]), subvector_dim)
            for table in (entries, pivots)
        )
        return cls(*arrays, scales[0])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point to each pivot."""
    return np.sqrt(np.square(points[:, None] - pivots).sum(axis=2)).astype(np.float32)


def choose_pivots(entries: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the centroid farthest from the first one."""
    pivot_indices = []
    for _ in range(num_pivots):
        pivot_indices.append(
            _pairwise_distances(entries, entries[pivot_indices or [0]])
            .min(axis=1)
            .argmax()
        )
    return entries[pivot_indices]


def nearest_entries(
    points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each point's nearest centroid (lowest index on ties), its squared distance, and the total distance evaluations."""
    entry_to_pivots = _pairwise_distances(entries, pivots)
    pivot_bounds = (
        np.abs(point_dists[:, None] - entry_dists)
        for point_dists, entry_dists in zip(
            to_pivots.T, entry_to_pivots.T.copy(), strict=True
        )
    )
    lower_bounds = reduce(np.maximum, pivot_bounds)
    tolerance = _BOUND_TOLERANCE * (to_pivots.max(axis=1) + entry_to_pivots.max())
    nearest = np.zeros(len(points), np.int64)
    errors = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    num_evaluations = 0
    while len(active):
        candidates = lower_bounds.take(active, axis=0).argmin(axis=1)
        can_improve = (
            lower_bounds[active, candidates]
            <= np.sqrt(errors[active]) + tolerance[active]
        )
        active = active[can_improve]
        candidates = candidates[can_improve]
        candidate_errors = np.square(points[active] - entries[candidates]).sum(axis=1)
        best_errors = errors[active]
        is_better = (candidate_errors < best_errors) | (
            (candidate_errors == best_errors) & (candidates < nearest[active])
        )
        nearest[active[is_better]], errors[active[is_better]] = (
            candidates[is_better],
            candidate_errors[is_better],
        )
        lower_bounds[active, candidates] = np.inf
        num_evaluations += len(active)
    return nearest, errors, num_evaluations


def _scale_to_integers(vectors_df: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Scale finite vectors to integer ``components``, dropping other rows. Pass-through columns go in a ``row`` struct."""
    passthrough_cols = [
        vectors_df[i]
        for i, name in enumerate(vectors_df.columns)
        if name not in (vector_col, "code", "error")
    ]
    is_finite = forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf)
    components = transform(
        vector_col, lambda value: floor(scale * value.cast("double"))
    )
    return vectors_df.filter(is_finite).select(
        struct(*passthrough_cols).alias("row"), components.alias("components")
    )


def _infer_dimension(scaled_df: DataFrame, num_subspaces: int) -> int:
    """Return the most common positive vector length divisible by ``num_subspaces`` (shortest on ties), or -1 if none."""
    length = col("length")
    lengths_df = scaled_df.select(size("components").alias("length")).filter(
        (length > 0) & (length % num_subspaces == 0)
    )
    return lengths_df.agg(mode(length, deterministic=True)).first()[0] or -1


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _VECTORS_PER_BATCH)
            for start in range(0, batch.num_rows, _VECTORS_PER_BATCH)
        )


def _split_subvectors(vectors: pa.Array, num_subspaces: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), num_subspaces, -1)
        .swapaxes(0, 1)
        .copy()
    )


def _with_pivot_distances(scaled_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Keep the vectors that match the codebook dimension, and add the distances from each subvector to its pivots."""
    max_component = math.isqrt((2**63 - 1) // max(codebooks.dimensions, 1)) // 2

    def add_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            subvectors = _split_subvectors(batch["components"], len(codebooks.pivots))
            if subvectors.max() > max_component or subvectors.min() < -max_component:
                raise ValueError(
                    f"scaled components beyond {max_component} overflow exact distances; lower the scale"
                )
            distances = np.hstack(
                list(map(_pairwise_distances, subvectors, codebooks.pivots))
            )
            offsets = np.arange(
                0, distances.size + 1, distances.shape[1], dtype=np.int32
            )
            yield batch.append_column(
                "to_pivots", pa.ListArray.from_arrays(offsets, distances.ravel())
            )

    valid_df = scaled_df.filter(size("components") == (codebooks.dimensions or -1))
    return valid_df.mapInArrow(
        add_distances,
        valid_df.withColumn("to_pivots", lit(None).cast("array<float>")).schema,
    )


def _assign_to_centroids(
    batch: pa.RecordBatch, codebooks: Codebooks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subvectors, their nearest centroids and the squared distances, each indexed by subspace and then row."""
    points, to_pivots = (
        _split_subvectors(batch[name], len(codebooks.entries))
        for name in ("components", "to_pivots")
    )
    nearest, errors, _ = zip(
        *map(nearest_entries, points, to_pivots, codebooks.entries, codebooks.pivots),
        strict=True,
    )
    return points, np.array(nearest), np.array(errors)


def _update_codebooks(distances_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Move each centroid to the floored mean of its subvectors. Each task emits one partial sum per centroid component."""
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((subvector_dim + 1, num_subspaces * num_centroids), np.int64)
        for batch in _slice_batches(batches):
            points, nearest, _ = _assign_to_centroids(batch, codebooks)
            centroid_indices = (
                nearest + num_centroids * np.arange(num_subspaces)[:, None]
            ).ravel()
            for total, values in zip(
                sums, [*points.reshape(-1, subvector_dim).T, 1], strict=True
            ):
                np.add.at(total, centroid_indices, values)
        yield pa.record_batch({"slot": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums_df = distances_df.drop("row").mapInArrow(
        compute_partial_sums, "slot bigint, total bigint"
    )
    flat_indices, values = (
        partial_sums_df.groupBy("slot").sum("total").toArrow().columns
    )
    totals = np.zeros((subvector_dim + 1, num_subspaces, num_centroids), np.int64)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    sums = np.moveaxis(totals[:-1], 0, -1)
    counts = totals[-1][..., None]
    return codebooks._replace(
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    )


def _encode_rows(distances_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            _, nearest, errors = _assign_to_centroids(batch, codebooks)
            codes = from_byte_buffer(
                nearest.T.astype(np.uint8).ravel(),
                len(nearest) * np.arange(batch.num_rows + 1),
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "code": codes.cast(pa.binary()),
                    "error": errors.sum(axis=0),
                }
            )

    schema = distances_df.selectExpr(
        "row", "binary(NULL) AS code", "bigint(NULL) AS error"
    ).schema
    return distances_df.mapInArrow(encode, schema).select("row.*", "code", "error")


def compress_vectors(
    vectors_df: DataFrame,
    config: QuantiserConfig = QuantiserConfig(),
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all vectors, and replace each vector with its ``code`` (a byte per subvector) and squared ``error``.

    Centroids are seeded from the vectors with the smallest keys (nulls last, ties broken by components), so
    codebooks are smaller if there are too few vectors. A centroid with no assigned subvectors is left unchanged.
    Duplicate rows count each time and get the same code. Other columns pass through, unless their names collide
    with an output column. A row is dropped if its vector is null, has a null or non-finite component, cannot be
    split into equal non-empty subvectors, or differs from the most common valid length (shortest on ties).
    If no rows remain, the codebooks and the result are empty.
    """
    scaled_df = _scale_to_integers(vectors_df, vector_col, config.scale)
    valid_df = scaled_df.filter(
        size("components") == _infer_dimension(scaled_df, config.parts)
    )
    seed_rows = valid_df.orderBy(
        col("row")[key_col].asc_nulls_last(), "components"
    ).take(config.entries)
    seeds = [row.components for row in seed_rows]
    shape = (len(seeds), config.parts, len(seeds[0]) // config.parts if seeds else 0)
    entries = np.array(seeds, np.int64).reshape(shape).swapaxes(0, 1).copy()
    pivots = np.array(
        [
            choose_pivots(centroids, min(config.pivots, len(seeds)))
            for centroids in entries
        ]
    )
    codebooks = Codebooks(entries, pivots, config.scale)
    distances_df = stage(_with_pivot_distances(scaled_df, codebooks))
    for _ in range(config.rounds):
        codebooks = _update_codebooks(distances_df, codebooks)
    return codebooks, _encode_rows(distances_df, codebooks)


def encode_vectors(
    vectors_df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Encode new vectors with trained codebooks, following the rules of ``compress_vectors``. Requires no shuffle."""
    return _encode_rows(
        _with_pivot_distances(
            _scale_to_integers(vectors_df, vector_col, codebooks.scale), codebooks
        ),
        codebooks,
    )


def decode(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct the integer vector for a code. Divide it by the scale to approximate the original vector."""
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape
    flat_centroids = lit(codebooks.entries.ravel())

    def lookup_centroid(subspace: Column) -> Column:
        index = conv(F.hex(substring(code, subspace + 1, lit(1))), 16, 10).cast("int")
        return F.slice(
            flat_centroids,
            (subspace * num_centroids + index) * subvector_dim + 1,
            subvector_dim,
        )

    return flatten(transform(sequence(lit(0), lit(num_subspaces - 1)), lookup_centroid))
