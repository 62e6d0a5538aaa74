"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in one task, which suits a typical short label history but
does not scale to a group that holds a third of the table. ``by_group`` therefore runs the same logic
in two ways. Regular groups use plain windows after a single shuffle. Hot groups are range-partitioned
into consecutive slices; each slice is windowed independently and merged with the partial aggregates
of the preceding slices. Both paths return the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    desc_nulls_first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from labeltrail.operators.joins import lookup
from labeltrail.operators.skew import (
    is_hot_key,
    get_salt_bucket_count,
    estimate_key_stats,
    repartition_by_row_count,
    estimate_task_count,
)
from labeltrail.sources.scratch import stage


@dataclass(frozen=True)
class Fold:
    """A running aggregate whose partial results can be merged across consecutive slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = True

    def before(self) -> "Fold":
        """Return the same aggregate over preceding rows only. It is null on a group's first row."""
        return replace(self, includes_row=False)

    def over(self, window: WindowSpec, carry_in: Column | None = None) -> Column:
        """Return the running aggregate over ``window``, merged with ``carry_in`` from earlier slices."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        local_result = self.aggregate(self.value).over(frame)
        return local_result if carry_in is None else self.merge(carry_in, local_result)

    def summary(self, _position: Column) -> Column:
        """Return the aggregate expression for a slice's partial result."""
        return self.aggregate(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the summaries of all preceding slices into a slice's carry-in value."""
        return replace(self, value=summary).before().over(slice_window)


@dataclass(frozen=True)
class Lag:
    """The previous row's value. Implements ``over``, ``summary`` and ``carry``, like ``Fold``."""

    value: Column

    def over(self, window: WindowSpec, carry_in: Column | None = None) -> Column:
        """Return the previous value in ``window``, defaulting to ``carry_in`` on the first row."""
        return call_function("lag", self.value, lit(1), lit(carry_in)).over(window)

    def summary(self, position: Column) -> Column:
        """Return the aggregate expression for a slice's last value."""
        return max_by(self.value, position)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the previous slice's summary."""
        return lag(summary).over(slice_window)


def total(value: Column) -> Fold:
    """Return a running sum."""
    return Fold(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def count(condition: Column | None = None) -> Fold:
    """Return a running count of rows, optionally only those matching ``condition``."""
    return total(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_min(value: Column) -> Fold:
    """Return a running minimum that ignores nulls."""
    return Fold(value, F.min, least)


def running_max(value: Column) -> Fold:
    """Return a running maximum that ignores nulls."""
    return Fold(value, F.max, greatest)


@dataclass(frozen=True)
class WindowScan:
    """Scans groups that each fit in a single task, using plain window functions."""

    keys: Sequence[str]
    order: Sequence[str]

    def ordered_by(self, *order: str) -> "WindowScan":
        """Return a copy with a refined order, whose tie-breakers an earlier pass derived from this scan's order."""
        return replace(self, order=order)

    def running(
        self,
        rows: DataFrame,
        /,
        *,
        within: Sequence[str] = (),
        backward: bool = False,
        **aggregates: Fold | Lag,
    ) -> DataFrame:
        """Add a column per running aggregate, partitioned by the group keys and ``within``."""
        direction = desc_nulls_first if backward else asc_nulls_last
        window = Window.partitionBy(*self.keys, *within).orderBy(
            *map(direction, self.order)
        )
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def totals(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Add a column per aggregate, computed over the row's entire group."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def dense_rank(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with each row's 1-based dense rank within its group."""
        window = Window.partitionBy(*self.keys).orderBy(
            *map(asc_nulls_last, self.order)
        )
        return rows.withColumn(name, F.dense_rank().over(window))


@dataclass(frozen=True)
class SlicedScan:
    """Scans hot groups, using the ``_slice`` and ``_place`` columns added by ``_split_into_slices``."""

    keys: Sequence[str]
    order: Sequence[str]

    def ordered_by(self, *_order: str) -> "SlicedScan":
        """Return this scan unchanged, since ``_place`` already breaks all ties."""
        return self

    def running(
        self,
        rows: DataFrame,
        /,
        *,
        within: Sequence[str] = (),
        backward: bool = False,
        **aggregates: Fold | Lag,
    ) -> DataFrame:
        """Add a column per running aggregate, partitioned by the group keys and ``within``."""
        direction = -1 if backward else 1
        position = col("_place") * direction
        slice_window = Window.partitionBy("_series").orderBy(col("_slice") * direction)
        row_window = Window.partitionBy("_series", "_slice").orderBy(position)
        # A single struct key is null-safe and lets the join and the window share a shuffle.
        rows = rows.withColumn("_series", struct(*self.keys, *within))
        carry_ins = (
            rows.groupBy("_series", "_slice")
            .agg(
                *[
                    aggregate.summary(position).alias(name)
                    for name, aggregate in aggregates.items()
                ]
            )
            .withColumns(
                {
                    name: aggregate.carry(col(name), slice_window)
                    for name, aggregate in aggregates.items()
                }
            )
        )
        return (
            rows.join(stage(carry_ins), ["_series", "_slice"])
            .withColumns(
                {
                    name: aggregate.over(row_window, col(name))
                    for name, aggregate in aggregates.items()
                }
            )
            .drop("_series")
        )

    def totals(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Add a column per aggregate, computed over the row's entire group."""
        group_totals = rows.groupBy(*self.keys).agg(
            *[column.alias(name) for name, column in aggregates.items()]
        )
        return lookup(rows, stage(group_totals), self.keys)

    def dense_rank(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with each row's 1-based dense rank within its group."""
        sort_key = struct(*self.order)
        with_previous = self.running(rows, _previous=Lag(sort_key))
        ranked = self.running(
            with_previous, **{name: count(~sort_key.eqNullSafe(col("_previous")))}
        )
        return ranked.withColumn(name, col(name).cast("int")).drop("_previous")


Scan = WindowScan | SlicedScan


def by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    work: Callable[[DataFrame, Scan], DataFrame],
    shuffle_on: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``work`` to all groups of ``rows``, each sorted by ``order`` ascending with nulls last.

    ``work`` receives a DataFrame and a scan over it, and must process groups independently. Ties in
    ``order`` may be ordered differently on each pass. Regular groups are shuffled once, on ``keys``
    or on the subset ``shuffle_on``, and later aggregations that group by those columns reuse the
    partitioning. All their sorts and aggregations then run in the same task, so the task count scales
    with the row count. Large input is read more than once, so stage it first if it is costly to compute.
    """
    hot_hashes, row_count, hot_row_count = estimate_key_stats(rows, keys)
    regular_rows = repartition_by_row_count(
        rows.filter(~is_hot_key(keys, hot_hashes)) if hot_hashes else rows,
        shuffle_on or keys,
        row_count - hot_row_count,
    )
    # Sort by a hash first to avoid comparing long, near-identical string keys.
    group_hash = xxhash64(*keys)
    scan_keys = ["_group", *keys]
    result = work(
        regular_rows.withColumn("_group", group_hash), WindowScan(scan_keys, order)
    ).drop("_group")
    if not hot_hashes:
        return result
    sliced_rows = _split_into_slices(
        rows.filter(is_hot_key(keys, hot_hashes)).withColumn("_group", group_hash),
        order,
        hot_row_count,
    )
    return result.unionByName(
        work(sliced_rows, SlicedScan(scan_keys, order)).select(*result.columns)
    )


def _split_into_slices(
    rows: DataFrame, order: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition rows into evenly sized slices, and stage the result so that retries see the same slices.

    The input partition ID breaks ties, so even large numbers of identical rows are spread across slices.
    """
    sort_columns = [col("_group"), *map(asc_nulls_last, order), col("_slice")]
    slice_count = max(
        get_salt_bucket_count(rows.sparkSession),
        estimate_task_count(rows.sparkSession, row_count),
    )
    partitioned = rows.withColumn("_slice", spark_partition_id()).repartitionByRange(
        slice_count, *sort_columns
    )
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return stage(
        partitioned.sortWithinPartitions(*sort_columns).withColumns(position_columns)
    )
