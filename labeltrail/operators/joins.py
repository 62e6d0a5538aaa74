"""Skew-resistant joins, and Bloom filter pruning that reduces the shuffle when few rows match."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    expr,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from labeltrail.functions.rows import union_by_name
from labeltrail.operators.skew import (
    find_hot_keys,
    estimate_key_stats,
    get_shuffle_partitions,
    estimate_task_count,
)
from labeltrail.sources.sizes import is_small

# The Bloom filter is stored as a table of blocks. Each key sets one bit in every 64-bit word of its block.
BLOOM_WORDS_PER_BLOCK = 8
BLOOM_KEYS_PER_BLOCK = 32

# Caps the filter at 64 MB of bits so that it is safe to broadcast.
MAX_FILTER_BLOCKS = 2**20

# Skip building the filter if its estimated false positive rate exceeds this value.
MAX_FALSE_POSITIVE_RATE = 0.5


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"keys must have the same type on both sides to hash alike: {mismatched_keys}"
        )


def shuffle_if_large(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``table`` unless it is small, so that the next join does not broadcast it.

    Spark estimates size from compressed file bytes and ignores rows added by generators. Millions of
    narrow rows can be estimated at a few megabytes, yet take hundreds as a hash table on the driver.
    """
    return table if is_small(table) else table.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    scatter_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key, using null-safe equality.

    Spark splits a skewed partition only if both sides are shuffled for the join and no downstream
    operator relies on that partitioning. A plain join to a per-key aggregate fails the first condition,
    and a join followed by an aggregation fails the second. Partitioning by a hash of the keys satisfies
    both, and lets the join sort on a single number instead of long, near-identical strings.

    If the first key is never null in ``table``, rows with a null first key cannot match. Pass columns
    in ``scatter_nulls_by`` to distribute those rows across all tasks.
    """
    _check_key_types(rows, table, keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_hash = xxhash64(*keys)
    if scatter_nulls_by:
        key_hash = when(isnull(keys[0]), xxhash64(*scatter_nulls_by)).otherwise(
            key_hash
        )
    # Use ``least`` instead of AND so that the optimizer does not extract these comparisons as extra join keys.
    keys_equal = least(
        lit(True), *[equal_null(key, alias) for key, alias in key_aliases.items()]
    )
    key_match = (key_hash == xxhash64(*key_aliases.values())) & keys_equal
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        key_match if condition is None else key_match & condition,
        how,
    )
    return joined.drop(*key_aliases.values())


def repartition_for_lookup(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition wide ``rows``, which should be cheap to read, to bound the size of each ``lookup`` sort task.

    The join reuses this partitioning without another shuffle. Input with a hot key is returned
    unchanged so that Spark can split the skewed partitions.
    """
    spark = rows.sparkSession
    key_stats = estimate_key_stats(rows, keys)
    num_tasks = estimate_task_count(spark, key_stats.row_count)
    return (
        rows
        if key_stats.hot or num_tasks <= get_shuffle_partitions(spark)
        else rows.repartition(num_tasks, xxhash64(*keys))
    )


def skew_aware_left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    probe: DataFrame,
    scatter_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Run a left ``lookup`` against a table that may also have hot keys, detected from the cheaper ``probe``.

    Spark can split skewed partitions on both sides of an inner join, but only on the left side of a
    left join. If a key is hot, the result is therefore built as the union of an inner and an anti join.
    """
    join = partial(lookup, rows, keys=keys, scatter_nulls_by=scatter_nulls_by)
    if not find_hot_keys(probe, keys):
        return join(table, how="left")
    return union_by_name(
        join(table), join(table.select(*keys).distinct(), how="left_anti")
    )


def estimate_false_positive_rate(key_count: int, num_blocks: int) -> float:
    """Estimate the false positive rate of a Bloom filter with the given numbers of keys and blocks."""
    return (1 - math.exp(-key_count / num_blocks / 64)) ** BLOOM_WORDS_PER_BLOCK


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``keys_df``.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007), sized from the distinct key count
    for a false positive rate of about 0.1%. The rate rises above 30 million keys, and above about
    160 million all rows are returned as possible matches. ``keys_df`` is read twice.
    """
    _check_key_types(rows, keys_df, keys)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_count = keys_df.selectExpr(f"approx_count_distinct({hash_sql}, 0.1)").first()[0]
    num_blocks = min(
        max(1, math.ceil(key_count / BLOOM_KEYS_PER_BLOCK)), MAX_FILTER_BLOCKS
    )
    if estimate_false_positive_rate(key_count, num_blocks) > MAX_FALSE_POSITIVE_RATE:
        return rows, rows.limit(0)
    # A generator evaluates the hash once. Spark would inline a plain column, keys included, into every bit test.
    hash_col = expr(f"explode(array({hash_sql})) AS _digest")
    block_sql = f"pmod(hash(_digest), {num_blocks})"
    masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(BLOOM_WORDS_PER_BLOCK)
    }
    word_aggs = [expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
    bloom = broadcast(
        keys_df.select(hash_col)
        .groupBy(expr(block_sql).alias("_block"))
        .agg(*word_aggs)
    )
    might_contain = expr(
        " AND ".join(
            [
                f"{block_sql} = _block",
                *(f"({word} & {mask}) <> 0" for word, mask in masks.items()),
            ]
        )
    )
    candidates, non_matches = (
        rows.select("*", hash_col).join(bloom, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates.drop("_digest"), non_matches.drop("_digest")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before a join, keeping all rows whose key is in ``keys_df`` plus some false positives.

    When ``keys_df`` is too large to broadcast, the join shuffles all of ``rows`` even if few match.
    ``split_by_bloom_filter`` drops most non-matching rows at the scan. Small inputs are returned unchanged.
    """
    return rows if is_small(rows) else split_by_bloom_filter(rows, keys_df, keys)[0]


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which should be cheap to read. Matching is null-safe."""
    return lookup(
        bloom_prefilter(rows, keys_df, keys),
        keys_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, which should be cheap to read. Matching is null-safe.

    If both inputs are large, ``rows`` is scanned twice so that only likely matches are shuffled.
    """
    exclude_matches = partial(
        lookup, table=keys_df.select(*keys).distinct(), keys=keys, how="left_anti"
    )
    if is_small(keys_df) or is_small(rows):
        return exclude_matches(rows)
    candidates, non_matches = split_by_bloom_filter(rows, keys_df, keys)
    return non_matches.union(exclude_matches(candidates))
