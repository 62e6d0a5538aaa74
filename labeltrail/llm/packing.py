"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is chunked into full context windows plus a shorter tail. The tails are bin-packed using
a histogram of their lengths, whose size depends only on the window capacity. Each tail is then
assigned a slot by its rank among tails of the same length. Only tails are shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.documents import text_or_empty
from labeltrail.llm.tokens import ID_TYPE, Encoder
from labeltrail.llm.words import from_byte_buffer, limit_batch_size
from labeltrail.operators.skew import get_salt_bucket_count
from labeltrail.sources.scratch import stage

CAPACITY = 1024
MAX_SLACK = 8

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class Slot(NamedTuple):
    """Placement of the tails of one ``length`` with ranks from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    Within the concatenated windows, groups of ``side_by_side`` adjacent tails start at ``origin`` and repeat every ``stride``.
    """

    length: int
    first_rank: int
    end_rank: int
    origin: int
    side_by_side: int
    stride: int


def find_best_fit_subset(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``capacity``, preferring longer lengths.

    Solves subset sum with a bitset where bit ``s`` marks sum ``s`` as reachable, then backtracks to recover the counts.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in range(capacity, 0, -1):
        if reachable >> capacity:
            break
        if max_count := min(available.get(length, 0), capacity // length):
            history.append((length, reachable))
            for _ in range(max_count):
                reachable |= (reachable << length) & capacity_mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[Slot], int]:
    """Return the slots for all tails and the number of windows they occupy.

    Each window starts with the longest remaining tail and is filled by ``find_best_fit_subset``. That pattern
    repeats while enough tails remain. Each pattern reduces some length to under half its count and under one
    window's worth, so the number of patterns is bounded by the capacity alone. Tails whose best window
    wastes more than ``max_slack`` tokens are concatenated at the end and split at window boundaries.
    """
    remaining, slots, num_windows, deferred = +Counter(histogram), [], 0, {}
    while remaining:
        longest = max(remaining)
        pattern = Counter({longest: 1}) + find_best_fit_subset(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        if capacity - sum(pattern.elements()) > max_slack:
            deferred[longest] = remaining.pop(longest)
            continue
        repeats = min(
            remaining[length] // per_window for length, per_window in pattern.items()
        )
        offset = num_windows * capacity
        for length, per_window in pattern.items():
            first_rank = histogram[length] - remaining[length]
            slots.append(
                Slot(
                    length,
                    first_rank,
                    first_rank + repeats * per_window,
                    offset,
                    per_window,
                    capacity,
                )
            )
            offset += per_window * length
        remaining -= {
            length: repeats * per_window for length, per_window in pattern.items()
        }
        num_windows += repeats
    offset = num_windows * capacity
    for length, count in deferred.items():
        slots.append(
            Slot(
                length, histogram[length] - count, histogram[length], offset, 1, length
            )
        )
        offset += count * length
    return slots, -(-offset // capacity)


def _tokenise_and_chunk(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in limit_batch_size(batches):
        encoder = encoder or Encoder(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices = np.repeat(
            np.arange(len(doc_lengths)), -(-doc_lengths // capacity)
        )
        starts = capacity * (
            np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
        )
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        chunks = from_byte_buffer(
            ids, ID_TYPE.itemsize * np.concatenate([[0], np.cumsum(lengths)])
        )
        columns = {
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": chunks.cast(pa.binary()),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"].take(doc_indices)} | columns)


def _rank_tails(
    tails_df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each tail a zero-based rank among the tails of the same length.

    Frequent lengths are salted into buckets, each offset by the cumulative count of the preceding ones. There are
    about as many buckets as distinct lengths plus shuffle partitions, so their counts can be broadcast.
    """
    bucket_size = max(
        sum(histogram.values()) / get_salt_bucket_count(tails_df.sparkSession), 1
    )
    bucket_counts_sql = ", ".join(
        str(math.ceil(histogram.get(length, 0) / bucket_size))
        for length in range(capacity)
    )
    salted_df = tails_df.withColumn(
        "bucket",
        pmod(xxhash64("piece_key"), expr(f"array({bucket_counts_sql})[length]")),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("piece_key"))
        - 1
    )
    return salted_df.join(broadcast(offsets_df), ["length", "bucket"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def _assign_slots(tails_df: DataFrame, slots: list[Slot], capacity: int) -> DataFrame:
    """Assign ranked tails to their slots, splitting any tail that crosses a window boundary into two chunks."""
    slots_table = pa.table(
        {
            name: pa.array([getattr(slot, name) for slot in slots], pa.int64())
            for name in Slot._fields
        }
    )
    slots_df = tails_df.sparkSession.createDataFrame(slots_table)
    length = col("length")
    position = col("position")
    rank_in_slot = col("rank") - col("first_rank")
    repeat_index = call_function("div", rank_in_slot, col("side_by_side"))

    def build_chunk(tail_offset: Column, size: Column) -> Column:
        ids = substring(
            "ids",
            (ID_TYPE.itemsize * tail_offset + 1).cast("int"),
            (ID_TYPE.itemsize * size).cast("int"),
        )
        sequence_id = call_function("div", position + tail_offset, lit(capacity))
        placement_cols = alias_columns(
            sequence_id=sequence_id, offset=(position + tail_offset) % capacity
        )
        return struct(
            *alias_columns(start=col("start") + tail_offset, length=size, ids=ids),
            *placement_cols,
        )

    split_point = least(length, capacity - position % capacity)
    return (
        tails_df.join(broadcast(slots_df), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .withColumn(
            "position",
            col("origin")
            + repeat_index * col("stride")
            + rank_in_slot % col("side_by_side") * length,
        )
        .select(
            "doc_id",
            "doc_tokens",
            inline(
                array(
                    build_chunk(lit(0), split_point),
                    build_chunk(split_point, length - split_point),
                )
            ),
        )
        .filter(length > 0)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per chunk, with its ``start`` in the document, its ``ids``, and its ``offset`` in ``sequence_id``.

    ``ids`` are little-endian unsigned 32-bit integers. ``end_id`` is appended to every document, so a
    null or empty text is one token. Every row is packed, including duplicates and rows with a null id.
    All sequences but one are within ``max_slack`` tokens of full; with ``max_slack=capacity``, tails are
    never split. Sequence ids are unique but not consecutive. Tails of equal length are interchangeable.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    tokenised_df = texts_df.mapInArrow(
        partial(
            _tokenise_and_chunk, tokenizer=tokenizer, capacity=capacity, end_id=end_id
        ),
        _PIECE_SCHEMA,
    )
    chunks_df = stage(
        tokenised_df.withColumn("piece_key", monotonically_increasing_id()),
        compression="zstd",
    )
    tails_df = chunks_df.filter(col("length") < capacity)
    histogram = dict(tails_df.groupBy("length").count().collect())
    slots, num_windows = plan_windows(histogram, capacity, max_slack)
    placement_cols = alias_columns(
        sequence_id=col("piece_key") + num_windows, offset=lit(0).cast("bigint")
    )
    full_chunks_df = (
        chunks_df.filter(col("length") == capacity)
        .select("*", *placement_cols)
        .drop("piece_key")
    )
    return full_chunks_df.unionByName(
        _assign_slots(_rank_tails(tails_df, histogram, capacity), slots, capacity)
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids``, its unpadded token count, and each chunk's document id and offset.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_bytes = ID_TYPE.itemsize * when(
        bit_count(n_tokens) == 1, n_tokens
    ).otherwise(capacity).cast("int")
    padded_ids = rpad(ids, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes()))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(*alias_columns(parts=sorted_chunks, n_tokens=F.sum("length")))
        .select(
            "sequence_id",
            n_tokens,
            *alias_columns(
                ids=padded_ids, doc_ids=col("parts.doc_id"), offsets=col("parts.offset")
            ),
        )
    )
