"""NumPy routines for a hashed, class-factored (hierarchical) softmax, run inside a task.

The vocabulary is sorted by descending count and recursively bisected by probability mass into frequency
classes, down to single words. The left child holds the more frequent words and the right child the rarer.
Each binary decision is predicted from unigram odds plus three hashed context features: the bigram, the
skip-bigram and the trigram.

An n-gram is a row of integers: a token's rank, the ranks of the two preceding tokens, and its count.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

RANK, LAST, EARLIER, TIMES = range(4)
FEATURES = ((LAST,), (EARLIER,), (LAST, EARLIER))
SMOOTHING = 0.5

# Weights are stored and transferred in blocks of this size.
BLOCK_SIZE = 2**11

# N-grams traverse the tree in batches of this size, which keeps the working arrays in the CPU cache.
_NGRAMS_PER_STEP = 2**15

# The weights of a subtree of this depth are packed into one row, so a single memory access fetches them.
TREE_DEPTH = 4
ROW_WIDTH = 2**TREE_DEPTH

# A path is encoded as a leading 1 followed by one bit per decision. Each prefix identifies a class on the path.
_PREFIXES = (np.arange(2 * ROW_WIDTH)[:, None] >> np.arange(TREE_DEPTH)[::-1]).astype(
    np.int8
)

# A class hashes its contexts into a window of the shard that halves with its mass, down to this many weights.
# This keeps the load on the shard even and improves memory locality for small classes.
MIN_WINDOW_SIZE = 2**11
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each row of the given integer columns."""
    hashes = np.uint64(1)
    for column in columns:
        hashes = np.add(hashes, column, dtype=np.uint64, casting="unsafe")
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    hashes >>= 32
    return hashes.view(np.int64)


def build_ngrams(ranks: np.ndarray) -> np.ndarray:
    """Build one n-gram per token of complete texts. Each text is left-padded with end-of-text tokens (rank 0)."""
    prev_ranks = np.roll(ranks, 1)
    return np.column_stack(
        [
            ranks,
            prev_ranks,
            np.roll(prev_ranks, 1) * (prev_ranks != 0),
            np.ones_like(ranks),
        ]
    )


def aggregate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams sorted by rank with duplicate counts summed, and each input row's index in that result."""
    ranks = ngrams[:, RANK].astype(np.int64)
    # Packing the row index into the key's low bits and sorting is several times faster than ``argsort``.
    index_bits = len(ngrams).bit_length()
    context_bits = min(63 - index_bits - int(ranks.max(initial=0)).bit_length(), 32)
    keys = (
        ranks << context_bits
        | hash_columns(ngrams[:, LAST], ngrams[:, EARLIER]) >> 32 - context_bits
    )
    order = np.sort(keys << index_bits | np.arange(len(ngrams))) & 2**index_bits - 1
    sorted_ngrams = ngrams.take(order, axis=0)
    is_first = np.arange(len(ngrams)) == 0
    for column in (RANK, LAST, EARLIER):
        is_first[1:] |= sorted_ngrams[1:, column] != sorted_ngrams[:-1, column]
    group_starts = np.flatnonzero(is_first)
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_first) - 1
    unique_ngrams = sorted_ngrams.take(group_starts, axis=0).astype(np.int64)
    unique_ngrams[:, TIMES] = np.diff(
        np.append(0, np.cumsum(sorted_ngrams[:, TIMES]))[
            np.append(group_starts, len(ngrams))
        ]
    )
    return unique_ngrams, inverse_indices


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(left), left.dtype)
    interleaved[::2], interleaved[1::2] = left, right
    return interleaved


class _Classes(NamedTuple):
    """Rank ranges (``low``, ``high``), cumulative mass at each end (``below``, ``above``) and n-gram slices (``start``, ``stop``)."""

    low: np.ndarray
    high: np.ndarray
    below: np.ndarray
    above: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def pick(self, indices: np.ndarray) -> "_Classes":
        """Select the classes at the given indices."""
        return _Classes(*(values.take(indices) for values in self))

    def halved(
        self, ranks: np.ndarray, bounds: np.ndarray, cumulative_mass: np.ndarray
    ) -> tuple["_Classes", np.ndarray]:
        """Return the children containing any of ``ranks`` and their indices among all children. A leaf is its own right child."""
        low, high, below, above, start, stop = self
        split_rank = np.rint(
            np.interp((below + above) / 2, cumulative_mass, bounds)
        ).astype(np.int64)
        split_rank = np.minimum(np.maximum(split_rank, low + 1), high - 1)
        split_mass = np.interp(split_rank, bounds, cumulative_mass)
        split_index = np.searchsorted(ranks, split_rank)
        pairs = (
            (low, split_rank),
            (split_rank, high),
            (below, split_mass),
            (split_mass, above),
            (start, split_index),
            (split_index, stop),
        )
        children = _Classes(*(_interleave(*pair) for pair in pairs))
        non_empty_indices = np.flatnonzero(children.stop > children.start)
        return children.pick(non_empty_indices), non_empty_indices


class DecisionBatch(NamedTuple):
    """A batch of n-gram indices (``grams``), their weight ``rows`` per feature, and ``TREE_DEPTH`` consecutive decisions each.

    An outcome is twice the weight's offset in those rows, plus one if the right child was taken. ``odds_against``
    holds the odds against the observed branch, and is zero once an n-gram has reached its leaf.
    """

    grams: np.ndarray | slice
    rows: np.ndarray
    outcomes: np.ndarray
    odds_against: np.ndarray


class HierarchicalSoftmax(NamedTuple):
    """The frequency classes from a ``Vocabulary``, and the weight layout over a ``side`` by ``side`` grid of cells.

    An n-gram's last context word selects its grid row, and the word before that selects its column. Each row
    has a ``shard`` of bigram weights, each column a shard of skip-bigram weights, and each cell a smaller shard
    of trigram weights. All three tables therefore grow with ``side``, while the weights per cell stay bounded.
    """

    bounds: np.ndarray
    frequencies: np.ndarray
    side: int
    shard: int

    @property
    def shard_sizes(self) -> np.ndarray:
        """The number of weights per shard for each feature; all are powers of two."""
        return np.array(
            [
                self.shard,
                self.shard,
                max(self.shard >> self.side.bit_length() - 1, BLOCK_SIZE),
            ]
        )

    @property
    def size(self) -> int:
        """The total number of weights."""
        return int(self.shard_sizes @ [self.side, self.side, self.side**2])

    def cells(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the grid cell of each n-gram."""
        row, column = (
            hash_columns(ngrams[:, context_col]) * self.side >> 32
            for context_col in (LAST, EARLIER)
        )
        return row * self.side + column

    def shard_starts(self, cells: np.ndarray | int) -> np.ndarray:
        """Return, for each feature, the offsets of the cells' shards in the full weight vector."""
        (row, column), shard_size = divmod(cells, self.side), self.shard
        trigram_starts = 2 * self.side * shard_size + cells * self.shard_sizes[-1]
        return np.array(
            [row * shard_size, (self.side + column) * shard_size, trigram_starts]
        )

    def blocks(self, cell: int) -> np.ndarray:
        """Return the ids of the weight blocks that a cell needs, in ascending order."""
        shards = zip(self.shard_starts(cell), self.shard_sizes, strict=True)
        return np.concatenate(
            [
                np.arange(start, start + size, BLOCK_SIZE) // BLOCK_SIZE
                for start, size in shards
            ]
        )

    def choices(
        self, ngrams: np.ndarray, weights: np.ndarray, scale: float = 1.0
    ) -> Iterator[DecisionBatch]:
        """Yield the decisions on each n-gram's path from root to leaf. The n-grams must be sorted by rank.

        ``weights`` are in units of ``scale``: either the full vector, or the ``blocks`` of the n-grams' single cell.
        """
        cumulative_mass = np.append(
            0, np.cumsum(np.diff(self.bounds) * (self.frequencies + SMOOTHING))
        )
        for offset in range(0, len(ngrams), _NGRAMS_PER_STEP):
            yield from self._descend(
                ngrams[offset : offset + _NGRAMS_PER_STEP],
                offset,
                cumulative_mass,
                weights,
                np.float32(scale),
            )

    def losses(
        self, ngrams: np.ndarray, weights: np.ndarray, scale: float = 1.0
    ) -> np.ndarray:
        """Return the negative log-likelihood of each n-gram, in nats."""
        unique_ngrams, inverse_indices = aggregate_ngrams(ngrams)
        totals = np.zeros(len(unique_ngrams))
        for batch in self.choices(unique_ngrams, weights, scale):
            totals[batch.grams] += sum(
                np.log(1 + batch.odds_against).reshape(-1, TREE_DEPTH).T
            )
        return totals[inverse_indices]

    def add_surprise(
        self, residual_sums: np.ndarray, ngrams: np.ndarray, weights: np.ndarray
    ) -> None:
        """Accumulate residuals (1 - p of the observed branch) in place, with a left and a right sum per weight."""
        unique_ngrams, _ = aggregate_ngrams(ngrams)
        counts = unique_ngrams[:, TIMES].astype(np.float64)
        for batch in self.choices(unique_ngrams, weights):
            residuals = np.repeat(counts[batch.grams], TREE_DEPTH)
            residuals *= batch.odds_against / (1 + batch.odds_against)
            for feature_rows in batch.rows:
                indices = np.repeat(2 * ROW_WIDTH * feature_rows, TREE_DEPTH)
                indices += batch.outcomes
                np.add.at(residual_sums, indices, residuals)

    def _descend(
        self,
        ngrams: np.ndarray,
        offset: int,
        cumulative_mass: np.ndarray,
        weights: np.ndarray,
        scale: np.float32,
    ) -> Iterator[DecisionBatch]:
        """Traverse the tree for one batch. A class's rank-range hash selects its rows and permutes their slots so none stays unused."""
        masks = self.shard_sizes[:, None] // ROW_WIDTH - 1
        bounds = self.bounds.astype(np.float64)
        cell_local_starts = self.shard * np.arange(len(FEATURES))[:, None]
        starts = (
            self.shard_starts(self.cells(ngrams))
            if len(weights) == self.size
            else cell_local_starts
        ) // ROW_WIDTH
        hashes = [
            hash_columns(np.array([feature_id]), *ngrams.T[list(context_cols)])
            for feature_id, context_cols in enumerate(FEATURES)
        ]
        contexts = starts + (np.array(hashes) & masks)
        active = np.arange(len(ngrams))
        ranks = ngrams[:, RANK].copy()
        classes = _Classes(
            self.bounds[:1],
            self.bounds[-1:],
            cumulative_mass[:1],
            cumulative_mass[-1:],
            active[:1],
            active[-1:] + 1,
        )
        weight_table = weights.reshape(-1, ROW_WIDTH)
        row_starts = np.repeat(ROW_WIDTH * active, TREE_DEPTH)
        window_size = self.shard
        while len(active):
            class_hash = hash_columns(classes.low, classes.high)
            path = np.ones_like(classes.low)
            masses = [classes.above - classes.below]
            for _ in range(TREE_DEPTH):
                classes, child_indices = classes.halved(ranks, bounds, cumulative_mass)
                parents = child_indices >> 1
                class_hash = class_hash.take(parents)
                path = path.take(parents) << 1 | child_indices & 1
                masses = [
                    *(ancestor_mass.take(parents) for ancestor_mass in masses),
                    classes.above - classes.below,
                ]
            sizes = classes.stop - classes.start
            slot_mask = (class_hash >> 32 - TREE_DEPTH << 1).astype(np.int8)
            outcomes = np.repeat(
                _PREFIXES.take(path, axis=0) ^ slot_mask[:, None], sizes, axis=0
            ).ravel()
            rows = np.repeat(class_hash & masks, sizes, axis=1)
            rows ^= contexts
            weight_indices = row_starts[: len(outcomes)] + (outcomes >> 1)
            odds_against = np.zeros(len(outcomes), np.float32)
            for feature_rows in rows:
                odds_against += weight_table.take(feature_rows, axis=0).take(
                    weight_indices
                )
            odds_against *= scale * (1 - 2 * (outcomes & 1))
            np.exp(odds_against, out=odds_against)
            unigram_odds = np.column_stack(
                [
                    parent_mass / child_mass - 1
                    for parent_mass, child_mass in pairwise(masses)
                ]
            )
            odds_against *= np.repeat(
                unigram_odds.astype(np.float32), sizes, axis=0
            ).ravel()
            is_contiguous = active[-1] - active[0] < len(active)
            ngram_indices = (
                slice(offset + active[0], offset + active[-1] + 1)
                if is_contiguous
                else offset + active
            )
            yield DecisionBatch(ngram_indices, rows, outcomes, odds_against)
            next_window_size = max(window_size // ROW_WIDTH, MIN_WINDOW_SIZE)
            contexts &= ~((window_size - next_window_size) // ROW_WIDTH & masks)
            window_size = next_window_size
            is_internal = classes.high - classes.low > 1
            if not is_internal.all():
                remaining = np.flatnonzero(np.repeat(is_internal, sizes))
                active = active[remaining]
                contexts = contexts.take(remaining, axis=1)
                classes = classes.pick(np.flatnonzero(is_internal))
