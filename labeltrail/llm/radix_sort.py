"""Exact global ranking using a distributed least-significant-digit (LSD) radix sort.

Rows are partitioned into blocks of consecutive positions. Each pass builds a digit histogram per block,
converts the counts to global offsets with a prefix sum over digits and then blocks, and scatters each
block's rows to those offsets in their current order, which makes the pass stable. Blocks are partitioned
by position rather than by value, so there is no task skew even if all rows share the same key.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.sources.scratch import IterationState

DIGIT_BITS = 11
BLOCK_BITS = 16


def _extract_digits(
    key_ranges: Sequence[tuple[str, int, int]], digit_bits: int
) -> list[Column]:
    """Return the composite key's digits, least significant first. Each column uses only the bits its range needs."""
    fields, total_bits = [], 0
    for name, low, high in reversed(key_ranges):
        bits = (high - low).bit_length()
        # Subtraction would overflow for a full 64-bit range; flipping the sign bit gives the same ordering.
        fields.append(
            (
                col(name) - low if bits < 64 else col(name).bitwiseXOR(-(2**63)),
                total_bits,
                total_bits + bits,
            )
        )
        total_bits += bits

    def extract_digit(low_bit: int) -> Column:
        parts = [
            (
                shiftleft(value, start - low_bit)
                if start >= low_bit
                else shiftrightunsigned(value, low_bit - start)
            )
            for value, start, end in fields
            if max(start, low_bit) < min(end, low_bit + digit_bits)
        ]
        return reduce(lambda acc, part: acc.bitwiseOR(part), parts, lit(0)).bitwiseAND(
            2**digit_bits - 1
        )

    return [
        extract_digit(low_bit).cast("int")
        for low_bit in range(0, max(total_bits, 1), digit_bits)
    ]


def _scatter(rows: pa.Table, offsets: pa.Table, block_bits: int) -> pa.Table:
    """Assign each row in a block its new position: its digit's offset plus the number of earlier rows with that digit."""
    position_order = np.empty(rows.num_rows, np.int64)
    position_order[rows["position"].to_numpy() % 2**block_bits] = np.arange(
        rows.num_rows
    )
    digits = rows["digit"].to_numpy().astype(np.uint16)[position_order]
    counts = np.bincount(digits)
    shifts = counts - np.cumsum(counts)
    shifts[offsets["digit"].to_numpy()] += offsets["offset"].to_numpy()
    # For 16-bit integers, NumPy's stable sort is a radix sort rather than a comparison sort.
    digit_order = np.argsort(digits, kind="stable")
    destinations = np.arange(rows.num_rows) + shifts[digits[digit_order]]
    sorted_rows = rows.drop_columns(["position", "digit", "block"]).take(
        position_order[digit_order]
    )
    return sorted_rows.append_column("position", pa.array(destinations))


def _counting_sort_pass(
    positioned_df: DataFrame, digit: Column, histogram: Sequence[int], block_bits: int
) -> DataFrame:
    def with_digit_and_block() -> DataFrame:
        return positioned_df.select(
            "*", *alias_columns(digit=digit, block=shiftright("position", block_bits))
        )

    digit_offset = expr(
        f"array({', '.join(f'{start}L' for start in accumulate(histogram, initial=0))})[digit]"
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("digit").orderBy("block")
    ) - col("count")
    offsets_df = (
        with_digit_and_block()
        .groupBy("block", "digit")
        .count()
        .withColumn("offset", digit_offset + block_offset)
    )
    blocks = (
        with_digit_and_block().groupBy("block").cogroup(offsets_df.groupBy("block"))
    )
    return blocks.applyInArrow(
        lambda rows, offsets: _scatter(rows, offsets, block_bits), positioned_df.schema
    )


def radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    digit_bits: int = DIGIT_BITS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a 1-based ``rank`` to a narrow DataFrame, ordered by the integer ``keys`` ascending with nulls last.

    Apply ``bitwise_not`` to a key to sort it descending. Rows that tie on all keys get consecutive ranks in input
    order. An existing ``rank`` column is replaced. Each pass is staged, so losing an executor costs only one pass.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError(f"a digit has 1 to 16 bits, not {digit_bits}")
    fields = (
        field.cast("bigint")
        for key in keys
        for field in (isnull(key), coalesce(key, lit(0)))
    )
    key_columns = {f"key{i}": field for i, field in enumerate(fields)}
    state = IterationState()
    row = struct(*(df[i] for i, name in enumerate(df.columns) if name != "rank"))
    positioned_df = state.stage(
        df.select(
            alias_columns(
                row=row, **key_columns, position=monotonically_increasing_id()
            )
        )
    )
    min_max = positioned_df.agg(
        *(zeroifnull(agg_fn(name)) for name in key_columns for agg_fn in (F.min, F.max))
    ).first()
    digits = _extract_digits(
        [
            (name, *bounds)
            for name, bounds in zip(key_columns, batched(min_max, 2), strict=True)
        ],
        digit_bits,
    )
    histograms = np.zeros((len(digits), 2**digit_bits), np.int64)
    for digit_index, value, count in (
        positioned_df.select(posexplode(array(*digits)))
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        histograms[digit_index, value] = count
    for digit, histogram in zip(digits, histograms.tolist(), strict=True):
        positioned_df = state.stage(
            _counting_sort_pass(positioned_df, digit, histogram, block_bits)
        )
    return positioned_df.select("row.*", (col("position") + 1).alias("rank"))
