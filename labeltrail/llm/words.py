"""Texts as flat arrays of words, for work inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from labeltrail.llm.documents import text_or_empty

# Working arrays are some tens of times the text, so this bounds a task's memory.
SLICE_BYTES = 2**21
SLICE_ROWS = 2**12


class TokenizedTexts(NamedTuple):
    """The words of several texts in a row. Those of text ``i`` lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.Array
    text_index: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which ``width`` words lie in one text."""
        return np.flatnonzero(
            np.arange(len(self.values)) + width <= self.bounds[1:][self.text_index]
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    text_index = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return TokenizedTexts(
        parts.flatten().filter(is_word),
        text_index,
        np.searchsorted(text_index, np.arange(len(texts) + 1)),
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the bounds of each among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary values that ``bounds`` cut out of an array's bytes, without copying them."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def to_python_strings(values: pa.Array) -> np.ndarray:
    """The values as Python strings; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per row from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_into_slices(texts: pa.Array) -> list[slice]:
    weights = np.maximum(pc.binary_length(texts).to_numpy(), SLICE_BYTES // SLICE_ROWS)
    cuts = np.flatnonzero(np.diff(np.cumsum(weights) // SLICE_BYTES)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is at most ``SLICE_BYTES`` plus one document."""
    return (
        batch[rows]
        for batch in batches
        if batch.num_rows
        for rows in _split_into_slices(batch["text"])
    )


def map_texts(function: Callable[[pa.Array], pa.Array], returns: str) -> Column:
    """A column that applies a vectorised ``function`` to the texts, a bounded slice at a time."""

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in _split_into_slices(texts)]
        )

    return arrow_udf(evaluate, returns)(text_or_empty())
