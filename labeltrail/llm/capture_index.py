"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into a run in the shared directory. The runs are range-partitioned into
shards of bounded size, and each shard's slices are merged with a loser tree (Knuth, 5.4.1).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lag,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from labeltrail.functions.rows import alias_columns
from labeltrail.operators.skew import get_shuffle_partitions
from labeltrail.sources.scratch import stage

SHARD_ROWS = 200_000

# The position in the run makes every sort key unique, so a URL with very many captures is split across shards.
_SORT_COLUMNS = ("url_key", "timestamp", "tie_break", "run_place")
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www[0-9]*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """A key under which one site's pages sort together: ``org,example,blog)/post?a=1&b=2``.

    It ignores case, scheme, ``www``, default ports, a closing slash, the fragment, ``utm_`` arguments
    and the order of the others.
    """
    lowercase_url = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowercase_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    query_params = F.filter(
        split(query, "&"), lambda param: (param != "") & ~param.startswith("utm_")
    )
    site_key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
    )
    page_key = concat(site_key, lit(")/"), regexp_replace(path, "^/|/$", ""))
    return concat_ws(
        "?", page_key, nullif(array_join(sort_array(query_params), "&"), lit(""))
    )


def merge_sorted_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    The merge is stable: among equal items, the one from the earlier run comes first.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_head(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, run))

    heads = [next_head(run) for run in range(num_runs)]
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )
    winner = winners[1]
    while not heads[winner][0]:
        yield heads[winner][1]
        heads[winner], node = next_head(winner), num_runs + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner


def _merge_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard whose rows are grouped by run, adding shard-local row positions and per-URL capture numbers."""
    if not (batch_list := list(batches)):
        return
    shard = pa.Table.from_batches(batch_list)
    run_ids = shard["run"].to_pylist()
    keys = zip(
        *(shard[name].to_pylist() for name in _SORT_COLUMNS),
        range(len(shard)),
        strict=True,
    )
    merged_keys = list(
        merge_sorted_runs(
            [list(run) for _, run in groupby(keys, lambda key: run_ids[key[-1]])]
        )
    )
    capture_numbers = [
        number
        for _, url_captures in groupby(merged_keys, lambda key: key[0])
        for number, _ in enumerate(url_captures, 1)
    ]
    sorted_shard = shard.take([key[-1] for key in merged_keys]).append_column(
        "shard_place", [np.arange(len(shard))]
    )
    yield from sorted_shard.append_column(
        "shard_capture", [capture_numbers]
    ).to_batches()


def _compute_shard_offsets(merged_df: DataFrame) -> DataFrame:
    """Return, for each shard, the number of preceding rows and of preceding captures of its first URL key."""
    shard_stats = merged_df.groupBy("shard").agg(
        *alias_columns(
            rows=count("*"),
            first_key=F.min("url_key"),
            last_key=F.max("url_key"),
            of_last_key=max_by("shard_capture", "shard_place"),
        )
    )
    shard_window = Window.orderBy("shard")
    continues_previous_key = lag("last_key").over(shard_window) == col("first_key")
    return shard_stats.withColumn(
        "so_far", F.sum("of_last_key").over(shard_window.partitionBy("last_key"))
    ).select(
        "shard",
        "first_key",
        (F.sum("rows").over(shard_window) - col("rows")).alias("rows_before"),
        when(continues_previous_key, lag("so_far").over(shard_window))
        .otherwise(0)
        .alias("captures_before"),
    )


def build_capture_index(captures: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add ``url_key``, a global 0-based ``index_position`` and a 1-based ``capture_number`` per URL key.

    ``captures`` must have ``url``, ``captured_at`` and ``page_id``, and should be narrow. Rows are ordered by
    key, time and page id, nulls first; exact ties, such as duplicate rows, get consecutive positions. Input
    columns with the same names as the added ones are replaced. A task holds at most about ``shard_rows`` rows.
    """
    sort_keys = alias_columns(
        url_key=url_key(col("url")),
        timestamp=coalesce(
            col("captured_at").cast("timestamp_ntz").cast("string"), lit("")
        ),
        tie_break=coalesce("page_id", lit(-(2**63))),
    )
    locally_sorted_df = (
        captures.drop("url_key", "index_position", "capture_number")
        .select(struct("*").alias("capture"), *sort_keys)
        .sortWithinPartitions(*_SORT_COLUMNS[:-1])
    )
    runs = stage(
        locally_sorted_df.select(
            "*",
            *alias_columns(
                run=spark_partition_id(), run_place=monotonically_increasing_id()
            ),
        )
    )
    num_shards = max(
        math.ceil(runs.count() / shard_rows), get_shuffle_partitions(runs.sparkSession)
    )
    schema = (
        StructType(list(runs.schema))
        .add("shard_place", "long")
        .add("shard_capture", "long")
    )
    sharded_df = runs.repartitionByRange(
        num_shards, *_SORT_COLUMNS
    ).sortWithinPartitions("run_place")
    merged_df = stage(
        sharded_df.mapInArrow(_merge_shard, schema).withColumn(
            "shard", spark_partition_id()
        )
    )
    capture_offset = when(
        col("url_key") == col("first_key"), col("captures_before")
    ).otherwise(0)
    return merged_df.join(_compute_shard_offsets(merged_df), "shard").select(
        "capture.*",
        "url_key",
        (col("rows_before") + col("shard_place")).alias("index_position"),
        (capture_offset + col("shard_capture")).alias("capture_number"),
    )
