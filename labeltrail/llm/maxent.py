"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The corpus is tokenised once and staged as arrays of token ranks. Each update aggregates one split of the
corpus into n-gram counts and partitions them over a grid keyed by the two preceding words. Each grid cell
receives only the weight shards it needs, and the per-cell gradients are summed by block. The weights are
stored in a table that grows with the corpus. Scoring produces one row per document.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from labeltrail.functions.rows import union_by_name
from labeltrail.llm.class_softmax import (
    BLOCK_SIZE,
    SMOOTHING,
    TIMES,
    HierarchicalSoftmax,
    aggregate_ngrams,
    build_ngrams,
)
from labeltrail.llm.documents import text_or_empty
from labeltrail.llm.vocabulary import (
    UNCOUNTED_SHARE,
    WIDE_ROW_WRITE_OPTIONS,
    Vocabulary,
    encode_as_ranks,
    build_vocabulary,
    tokenise,
)
from labeltrail.llm.words import from_byte_buffer, to_byte_buffer
from labeltrail.operators.joins import lookup
from labeltrail.sources.scratch import IterationState, stage

# Quantisation step: for scoring, weights are rounded to 16-bit multiples of this value.
WEIGHT_UNIT = 2.0**-12

# Approximate number of integers (token ranks or n-gram values) that a task processes per batch.
_RANKS_PER_BATCH = 2**19
_NGRAM_VALUES_PER_BATCH = 2**21

_BLOCKS_PER_BATCH = 128
_BLOCK_SCHEMA = "block bigint, values binary"
_PARTITIONED_NGRAM_SCHEMA = "cell bigint, slice bigint, values binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and partitioning settings.

    The corpus is hashed into ``rounds`` splits, with one weight update per split. The grid has one cell per
    ``tokens_per_cell`` tokens, and the shard size ``shard_weights`` must be a power of two. At most
    ``common_words`` ranks and ``broadcast_weights`` weights are broadcast; beyond that a join is used.
    """

    rounds: int = 4
    learning_rate: float = 0.4
    regularisation: float = 1.0
    tokens_per_cell: int = 2**24
    shard_weights: int = 2**21
    common_words: int = 2**20
    broadcast_weights: int = 150_000_000


class LanguageModel(NamedTuple):
    """A trained model: its vocabulary, softmax classes and weight layout, and a ``weights`` table keyed by block."""

    vocabulary: Vocabulary
    softmax: HierarchicalSoftmax
    weights: DataFrame
    training: TrainingConfig


def _bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``session``, relying on a union inheriting the session of its first input."""
    return session.createDataFrame([], df.schema).limit(0).union(df)


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a new session that deletes each query's shuffle files as soon as the query finishes."""
    session = df.sparkSession.newSession()
    defaults = session.conf.getAll
    for name, value in (
        df.sparkSession.conf.getAll | {_SHUFFLE_CLEANUP_KEY: "true"}
    ).items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return _bind_to_session(session, df)


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that hold about ``target_bytes`` bytes in the binary ``column``."""
    pending, total_bytes = [], 0
    for batch in batches:
        offsets = to_byte_buffer(batch[column])[1]
        split_points = (
            np.flatnonzero(np.diff((total_bytes + offsets) // target_bytes)) + 1
        )
        for start, stop in pairwise([0, *split_points]):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
        pending.append(batch[max(split_points, default=0) :])
        total_bytes += offsets[-1]
    if any(chunk.num_rows for chunk in pending):
        yield pa.concat_batches(pending)


def _binary_to_numpy(column: pa.Array, dtype: type) -> np.ndarray:
    return to_byte_buffer(column)[0].view(dtype)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the array rows between each pair of consecutive ``offsets`` into one binary value."""
    return from_byte_buffer(values.ravel(), offsets * values[:1].nbytes).cast(
        pa.binary()
    )


def _blocks_to_batches(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(blocks, _BLOCKS_PER_BATCH):
        packed = [values.astype(np.float32).tobytes() for _, values in chunk]
        yield pa.record_batch(
            {"block": [block for block, _ in chunk], "values": packed}
        )


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_UNIT).clip(-(2**15), 2**15 - 1).astype(np.int16)


class _ExecutorTasks(NamedTuple):
    """Executor-side operations on Arrow batches of encoded texts, partitioned n-grams and weights."""

    softmax: HierarchicalSoftmax
    rank_type: type
    training: TrainingConfig

    def texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Regroup encoded texts into batches of bounded size."""
        return _rebatch_by_bytes(
            batches, "ranks", _RANKS_PER_BATCH * self.rank_type().itemsize
        )

    def grams(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the n-gram for each token."""
        return build_ngrams(_binary_to_numpy(batch["ranks"], self.rank_type))

    def by_cell(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the aggregated n-grams sorted by cell, their cell ids, and the index of each token's n-gram."""
        ngrams, ngram_indices = aggregate_ngrams(self.grams(batch))
        cells = self.softmax.cells(ngrams)
        order = np.argsort(
            cells.astype(np.min_scalar_type(self.softmax.side**2)), kind="stable"
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            ngrams.astype(self.rank_type).take(order, axis=0),
            cells[order],
            inverse_order[ngram_indices],
        )

    def count_cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the tokens in each cell, per batch."""
        for batch in self.texts(batches):
            token_counts = np.bincount(self.softmax.cells(self.grams(batch)))
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(token_counts),
                    "tokens": token_counts[token_counts > 0],
                }
            )

    def deal(
        self, batches: Iterable[pa.RecordBatch], by_slice: bool
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row of aggregated n-grams per cell for each batch, or for each stored slice if ``by_slice``."""
        for batch in (
            _rebatch_by_bytes(batches, "ranks", 1) if by_slice else self.texts(batches)
        ):
            ngrams, cells, _ = self.by_cell(batch)
            offsets = np.append(np.flatnonzero(np.diff(cells, prepend=-1)), len(cells))
            slice_ids = pa.repeat(batch["slice"][0], len(offsets) - 1)
            yield pa.record_batch(
                {
                    "cell": cells[offsets[:-1]],
                    "slice": slice_ids,
                    "values": _pack_binary(ngrams, offsets),
                }
            )

    def cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, Iterator[pa.RecordBatch]]]:
        """Yield each cell's id, weights and n-gram batches. The weights load lazily, before the first batch is yielded."""

        def split_by_cell() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                cells = batch["cell"].to_numpy()
                offsets = [*np.flatnonzero(np.diff(cells, prepend=-1)), len(cells)]
                yield from (
                    (int(cells[start]), batch[start:stop])
                    for start, stop in pairwise(offsets)
                )

        def load_cell(
            cell_batches: Iterable[tuple[int, pa.RecordBatch]], weights: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for cell, batch in cell_batches:
                weight_rows = batch[: batch["slice"].null_count]
                block_indices = np.searchsorted(
                    self.softmax.blocks(cell), weight_rows["block"].to_numpy()
                )
                weights.reshape(-1, BLOCK_SIZE)[block_indices] = _binary_to_numpy(
                    weight_rows["values"], np.float32
                ).reshape(-1, BLOCK_SIZE)
                if weight_rows.num_rows < batch.num_rows:
                    yield batch[weight_rows.num_rows :]

        target_bytes = _NGRAM_VALUES_PER_BATCH * self.rank_type().itemsize
        for cell, cell_batches in groupby(split_by_cell(), itemgetter(0)):
            weights = np.zeros(self.softmax.shard_sizes.sum(), np.float32)
            yield cell, weights, _rebatch_by_bytes(
                load_cell(cell_batches, weights), "values", target_bytes
            )

    def gather(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate the two gradient sums of ``HierarchicalSoftmax.add_surprise`` for each weight of a cell, by block."""
        for cell, weights, ngram_batches in self.cells(batches):
            gradient_sums = np.zeros(2 * len(weights))
            for batch in ngram_batches:
                ngrams = _binary_to_numpy(batch["values"], self.rank_type).reshape(
                    -1, TIMES + 1
                )
                self.softmax.add_surprise(gradient_sums, ngrams, weights)
            blocks = zip(
                self.softmax.blocks(cell).tolist(),
                gradient_sums.reshape(-1, 2 * BLOCK_SIZE),
                strict=True,
            )
            yield from _blocks_to_batches(
                (block, values) for block, values in blocks if values.any()
            )

    def step(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each block's partial sums and apply one regularised gradient step, scaled by the curvature."""
        learning_rate = self.training.learning_rate
        l2_penalty = self.training.regularisation

        def update_block(block_rows: Iterable[tuple[int, pa.Scalar]]) -> np.ndarray:
            weights = np.zeros(BLOCK_SIZE)
            gradient_sums = np.zeros(2 * BLOCK_SIZE)
            for _, packed in block_rows:
                values = np.frombuffer(packed.as_buffer(), np.float32)
                accumulator = weights if len(values) == BLOCK_SIZE else gradient_sums
                accumulator += values
            frequent_sums = gradient_sums[::2]
            rare_sums = gradient_sums[1::2]
            gradient = (
                rare_sums - frequent_sums - l2_penalty / self.training.rounds * weights
            )
            return weights + learning_rate * gradient / (
                (rare_sums + frequent_sums) / 2 + l2_penalty
            )

        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["values"], strict=True)
        )
        return _blocks_to_batches(
            (block, update_block(block_rows))
            for block, block_rows in groupby(rows, itemgetter(0))
        )

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each n-gram in the partitioned rows with its loss."""
        for _, weights, ngram_batches in self.cells(batches):
            for batch in ngram_batches:
                data, offsets = to_byte_buffer(batch["values"])
                ngrams = data.view(self.rank_type).reshape(-1, TIMES + 1)
                losses = _pack_binary(
                    self.softmax.losses(
                        ngrams, _quantise_weights(weights), WEIGHT_UNIT
                    ),
                    offsets // ngrams[0].nbytes,
                )
                yield pa.record_batch(
                    {"cell": batch["cell"], "slice": batch["slice"], "values": losses}
                )

    def scores(
        self, batch: pa.RecordBatch, losses: np.ndarray, log_total: float
    ) -> pa.RecordBatch:
        """Aggregate per-token losses into one row of scores per document."""
        ranks = _binary_to_numpy(batch["ranks"], self.rank_type)
        rank_bounds = self.softmax.bounds
        doc_lengths = np.diff(np.flatnonzero(ranks == 0), prepend=-1)
        counts = self.softmax.frequencies[
            np.searchsorted(rank_bounds, ranks, "right") - 1
        ]
        token_metrics = {
            "n_known": np.sign(counts),
            "base_score": np.log10(counts + SMOOTHING) - log_total,
            "score": -losses / math.log(10),
        }
        doc_metrics = {
            name: np.add.reduceat(values, np.cumsum(doc_lengths) - doc_lengths)
            for name, values in token_metrics.items()
        }
        return pa.record_batch(
            {"doc_id": batch["doc_ids"].flatten(), "n_tokens": doc_lengths}
            | doc_metrics
        )


def _build_executor_tasks(model: LanguageModel) -> _ExecutorTasks:
    return _ExecutorTasks(model.softmax, model.vocabulary.rank_type, model.training)


def _find_skewed_cells(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Find cells that hot words or word pairs skew to at least twice the target size, with their salt count ``pieces``."""
    cell_counts_df = encoded_df.select("ranks").mapInArrow(
        _build_executor_tasks(model).count_cells, "cell bigint, tokens bigint"
    )
    num_salts = floor(F.sum("tokens") / model.training.tokens_per_cell).alias("pieces")
    return stage(cell_counts_df.groupBy("cell").agg(num_salts).filter("pieces > 1"))


def _partition_by_cell(
    encoded_df: DataFrame,
    crowded: DataFrame,
    model: LanguageModel,
    by_slice: bool = False,
) -> DataFrame:
    """Partition by cell, salting the skewed cells in ``crowded``. Each cell's weights are sorted before its n-grams."""
    grid_side, (shard_blocks, _, cell_shard_blocks) = (
        model.softmax.side,
        (model.softmax.shard_sizes // BLOCK_SIZE).tolist(),
    )
    shard_index = floor(col("block") / shard_blocks)
    block = col("block")
    target_cells = (
        when(
            shard_index < grid_side,
            sequence(shard_index * grid_side, shard_index * grid_side + grid_side - 1),
        )
        .when(
            shard_index < 2 * grid_side,
            sequence(shard_index - grid_side, lit(grid_side**2 - 1), lit(grid_side)),
        )
        .otherwise(
            array(floor((block - 2 * grid_side * shard_blocks) / cell_shard_blocks))
        )
    )
    ngrams_df = encoded_df.select("slice", "ranks").mapInArrow(
        partial(_build_executor_tasks(model).deal, by_slice=by_slice),
        _PARTITIONED_NGRAM_SCHEMA,
    )
    combined_df = lookup(
        union_by_name(
            ngrams_df, model.weights.withColumn("cell", explode(target_cells))
        ),
        crowded,
        ["cell"],
        "left",
    )
    num_salts = coalesce("pieces", lit(1))
    cell = col("cell")
    salts = when(isnull("slice"), sequence(lit(0), num_salts - 1)).otherwise(
        array(pmod(xxhash64("slice", cell), num_salts))
    )
    extra_partitions = crowded.agg(F.sum(col("pieces") - 1)).first()[0] or 0
    partition_id = when(col("piece") == 0, cell).otherwise(
        grid_side**2 + pmod(F.hash(cell) + col("piece"), extra_partitions or 1)
    )
    partitioned_df = combined_df.withColumn("piece", explode(salts)).repartitionById(
        grid_side**2 + extra_partitions, partition_id.cast("int")
    )
    return partitioned_df.sortWithinPartitions("cell", asc_nulls_first("slice")).drop(
        "piece"
    )


def _store_ranks(
    state: IterationState,
    slices_df: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> DataFrame:
    encoded_df = _with_shuffle_cleanup(
        encode_as_ranks(slices_df, vocabulary, config.common_words)
    )
    return state.stage(encoded_df, partition_by=("share",), **WIDE_ROW_WRITE_OPTIONS)


def _train(
    docs: DataFrame, learn_from: Column, config: TrainingConfig
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``learn_from``, and return the model and the staged token ranks of all rows."""
    split_id = when(
        learn_from, pmod(xxhash64("doc_id", text_or_empty()), config.rounds)
    ).otherwise(UNCOUNTED_SHARE)
    corpus_state = IterationState()
    weights_state = IterationState()
    slices_df = corpus_state.stage(
        _with_shuffle_cleanup(tokenise(docs, split_id)), **WIDE_ROW_WRITE_OPTIONS
    )
    vocabulary = build_vocabulary(slices_df)
    encoded_df = _store_ranks(corpus_state, slices_df, vocabulary, config)
    grid_side = max(1, math.ceil(math.sqrt(vocabulary.tokens / config.tokens_per_cell)))
    softmax = HierarchicalSoftmax(
        vocabulary.bounds, vocabulary.frequencies, grid_side, config.shard_weights
    )
    model = LanguageModel(
        vocabulary,
        softmax,
        docs.sparkSession.createDataFrame([], _BLOCK_SCHEMA).limit(0),
        config,
    )
    tasks = _build_executor_tasks(model)
    skewed_cells_df = _find_skewed_cells(
        encoded_df.filter(col("share") != UNCOUNTED_SHARE), model
    )
    for round_index in range(config.rounds):
        gradients_df = _partition_by_cell(
            encoded_df.filter(col("share") == round_index), skewed_cells_df, model
        ).mapInArrow(tasks.gather, _BLOCK_SCHEMA)
        blocks_df = (
            gradients_df.union(model.weights)
            .repartition(grid_side**2, "block")
            .sortWithinPartitions("block")
        )
        model = model._replace(
            weights=weights_state.stage(blocks_df.mapInArrow(tasks.step, _BLOCK_SCHEMA))
        )
    return model, encoded_df


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score encoded texts, broadcasting the weights if they fit and otherwise joining per-cell losses back by slice."""
    tasks = _build_executor_tasks(model)
    softmax = model.softmax
    vocabulary = model.vocabulary
    log_total = math.log10(
        vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    )

    def quantise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _quantise_weights(
                _binary_to_numpy(batch["values"], np.float32)
            ).reshape(-1, BLOCK_SIZE)
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "values": _pack_binary(values, np.arange(len(values) + 1)),
                }
            )

    def score_with_broadcast(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tasks.texts(batches):
            yield tasks.scores(
                batch,
                softmax.losses(
                    tasks.grams(batch), weights_broadcast.value, WEIGHT_UNIT
                ),
                log_total,
            )

    def score_with_joined_losses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_batch in _rebatch_by_bytes(batches, "ranks", 1):
            yield tasks.scores(
                slice_batch,
                _binary_to_numpy(slice_batch["answers"].flatten(), np.float64)[
                    tasks.by_cell(slice_batch)[2]
                ],
                log_total,
            )

    if softmax.size <= model.training.broadcast_weights:
        weights = np.zeros((softmax.size // BLOCK_SIZE, BLOCK_SIZE), np.int16)
        for batch in (
            model.weights.mapInArrow(quantise_blocks, _BLOCK_SCHEMA)
            .toArrow()
            .to_batches()
        ):
            weights[batch["block"].to_numpy()] = _binary_to_numpy(
                batch["values"], np.int16
            ).reshape(-1, BLOCK_SIZE)
        weights_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
            weights.ravel()
        )
        return encoded_df.mapInArrow(score_with_broadcast, _SCORE_SCHEMA)
    losses_df = (
        _partition_by_cell(
            encoded_df, _find_skewed_cells(encoded_df, model), model, by_slice=True
        )
        .mapInArrow(tasks.answer, _PARTITIONED_NGRAM_SCHEMA)
        .groupBy("slice")
        .agg(
            sort_array(collect_list(struct("cell", "values")))["values"].alias(
                "answers"
            )
        )
    )
    return encoded_df.join(losses_df.hint("merge"), "slice").mapInArrow(
        score_with_joined_losses, _SCORE_SCHEMA
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all rows, each tokenised into words (A-Z lower-cased) followed by an end-of-text token.

    Gradients are summed before each update, so partitioning affects the model only through
    rounding. Duplicate rows count each time, and a null or empty text is just the end-of-text token.
    """
    return _train(docs, lit(True), config)[0]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's log10 probability under the model (``score``) and under smoothed unigrams (``base_score``).

    ``n_tokens`` includes the end-of-text token, so it is 1 for a null or empty text. ``n_known`` counts the tokens
    seen in training. Identical texts get identical scores. A model trained on no data still gives finite scores.
    """
    corpus_state = IterationState()
    slices_df = corpus_state.stage(
        tokenise(docs, lit(UNCOUNTED_SHARE)), **WIDE_ROW_WRITE_OPTIONS
    )
    return _score(
        _bind_to_session(
            docs.sparkSession,
            _store_ranks(corpus_state, slices_df, model.vocabulary, model.training),
        ),
        model,
    )


def train_and_score(
    docs: DataFrame, learn_from: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``learn_from`` and score all rows as ``score_texts`` does, reading the input once."""
    model, encoded_df = _train(docs, learn_from, config)
    return model, _score(_bind_to_session(docs.sparkSession, encoded_df), model)
