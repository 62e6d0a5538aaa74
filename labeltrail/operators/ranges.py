"""Time range operations that avoid a per-key cross join."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from labeltrail.functions.rows import (
    explode_rows,
    first_per_key,
    alias_columns,
    union_by_name,
)
from labeltrail.functions.times import epoch_seconds
from labeltrail.operators import scans
from labeltrail.operators.joins import lookup, shuffle_if_large
from labeltrail.operators.scans import Scan, by_group
from labeltrail.sources.scratch import stage

# Hierarchical bin sizes, finest first, as log2 of the bin width in seconds.
DAYS_TO_MONTHS = (17, 23)
SECONDS_TO_MONTHS = (3, 10, 17, 24)
_ALL_TIME = 0


def join_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
    how: str = "inner",
    cell_bits: Sequence[int] = DAYS_TO_MONTHS,
    scatter_nulls_by: Sequence[str] = (),
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Range join each interval to the points with the same keys in ``[start, end)``, using ``lookup``.

    Each interval is assigned to the smallest time bin that fully contains it, and each point to
    one bin of every size (hierarchical binning: Kent et al., Genome Research 12, 2002). The bin
    is part of the join key, so a short interval is only compared with nearby points. For the keys in
    ``crowded``, the output of ``find_heavy_keys``, points in the two widest bin sizes are salted
    and the intervals in those bins are replicated for each salt value.
    """
    if crowded is not None and how != "inner":
        raise ValueError("only an inner join can copy its intervals")
    start = col(bounds[0])
    end = col(bounds[1])
    time = col(at)

    def get_bin_ids(seconds_column: str) -> list[Column]:
        """Return one bin ID per bin size. IDs encode the size, so bins of different sizes never collide."""
        return [
            shiftright(seconds_column, bits) * 64 + (bits + 1) for bits in cell_bits
        ]

    enclosing_bins = [
        when(start_bin == end_bin, start_bin)
        for start_bin, end_bin in zip(
            get_bin_ids("_first"), get_bin_ids("_last"), strict=True
        )
    ]
    intervals = intervals.withColumns(
        {"_first": epoch_seconds(start), "_last": epoch_seconds(end)}
    ).withColumn("_cell", coalesce(*enclosing_bins, lit(_ALL_TIME)))
    points = points.withColumn("_second", epoch_seconds(time)).withColumn(
        "_cell", explode(array(*get_bin_ids("_second"), lit(_ALL_TIME)))
    )
    join_keys = [*keys, "_cell"]
    if crowded is not None:
        is_wide_bin = pmod("_cell", lit(64)).isin(_ALL_TIME, cell_bits[-1] + 1)
        salt_count = coalesce(when(is_wide_bin, col("shares")), lit(1))
        heavy_key_columns = crowded.drop("shares").columns
        all_salts = explode(sequence(lit(0), salt_count - 1))
        point_salt = pmod(F.hash(*points.columns), salt_count)
        intervals = (
            lookup(intervals, crowded, heavy_key_columns, "left")
            .withColumn("_share", all_salts)
            .drop("shares")
        )
        points = (
            lookup(points, crowded, heavy_key_columns, "left")
            .withColumn("_share", point_salt)
            .drop("shares")
        )
        join_keys.append("_share")
    points = shuffle_if_large(points)
    joined = lookup(
        intervals,
        points,
        join_keys,
        how,
        (start <= time) & (time < end),
        scatter_nulls_by,
    )
    return joined.drop("_first", "_last", "_second", "_cell", "_share")


def _build_timeline(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
) -> tuple[DataFrame, DataFrame]:
    """Return a per-key timeline of reverse cumulative point counts, and the intervals that contain points.

    ``_remaining`` is the number of points at or after a timestamp. Each interval gets the count at its
    start as ``_remaining``, the count at its end as ``_beyond``, and its first point as ``_next``.
    """
    payload_columns = [name for name in points.columns if name not in (*keys, at)]
    bounds_and_points = union_by_name(
        intervals.select(*keys, explode(array(*bounds)).alias(at)),
        points.select(*keys, at, struct(at, *payload_columns).alias("_point")),
    )
    timeline = (
        bounds_and_points.dropna(subset=at)
        .groupBy(*keys, at)
        .agg(*alias_columns(_here=count("_point"), _point=F.min("_point")))
    )

    def add_reverse_aggregates(df: DataFrame, scan: Scan) -> DataFrame:
        aggregates = {
            "_remaining": scans.total(col("_here")),
            "_next": scans.running_min(col("_point")),
        }
        return scan.running(df, backward=True, **aggregates)

    cumulative, (start, end) = (
        stage(by_group(stage(timeline), keys, [at], add_reverse_aggregates)),
        bounds,
    )
    start_counts = cumulative.select(*keys, col(at).alias(start), "_remaining", "_next")
    end_counts = cumulative.select(
        *keys, col(at).alias(end), col("_remaining").alias("_beyond")
    )
    interval_counts = lookup(
        lookup(intervals, start_counts, [*keys, start]), end_counts, [*keys, end]
    )
    return cumulative.select(*keys, at, "_remaining"), interval_counts.filter(
        col("_remaining") > col("_beyond")
    )


def count_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
) -> DataFrame:
    """Return each interval that contains points with the same key, with its first point and ``point_count``.

    Bounds and points share one timeline per key, and an interval's count is the difference between
    the running counts at its two bounds. The cost is linear regardless of the points per interval.
    """
    _, interval_counts = _build_timeline(intervals, points, keys, bounds, at)
    return interval_counts.select(
        *intervals.columns,
        "_next.*",
        (col("_remaining") - col("_beyond")).alias("point_count"),
    )


def _explode_tree_levels(width: Column) -> Column:
    return explode(sequence(lit(0), length(F.bin(width)) - 1))


def _ancestor_node(leaf: Column) -> Column:
    return call_function("shiftright", leaf, col("_level"))


def _map_to_segment_tree(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
) -> tuple[DataFrame, DataFrame]:
    """Map intervals and points to a segment tree over each key's points, with a row per ``_level`` and ``_node``.

    An interval maps to the nodes that exactly cover its points, at most two per level, and a point
    maps to its ancestor nodes. A point is therefore in an interval if and only if they share a node.
    """
    timeline, interval_counts = _build_timeline(
        intervals, points.select(*keys, at), keys, bounds, at
    )
    first_node = _ancestor_node(col("_beyond")) + 1
    stop_node = _ancestor_node(col("_remaining") + 1)
    boundary_nodes = array_compact(
        array(
            when(first_node % 2 == 1, first_node),
            when(stop_node % 2 == 1, stop_node - 1),
        )
    )
    interval_nodes = (
        interval_counts.withColumn(
            "_level", _explode_tree_levels(col("_remaining") - col("_beyond"))
        )
        .filter(first_node < stop_node)
        .select(*intervals.columns, "_level", explode(boundary_nodes).alias("_node"))
    )
    leaves = lookup(points.distinct(), timeline, [*keys, at]).withColumn(
        "_level", _explode_tree_levels(col("_remaining"))
    )
    return interval_nodes, leaves.select(
        *points.columns, "_level", _ancestor_node(col("_remaining")).alias("_node")
    )


def aggregate_at_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
    **agg_functions: Callable[[str], Column],
) -> DataFrame:
    """For each point, aggregate the named columns of the same-key intervals that contain it.

    Supports ``sum``, ``min`` and ``max``. Points outside every interval are dropped. Intervals are
    pre-aggregated per segment tree node, which avoids joining each one to all of its points.
    """
    interval_nodes, point_nodes = _map_to_segment_tree(
        intervals, points, keys, bounds, at
    )
    node_keys = [*keys, "_level", "_node"]
    aggregates = [
        agg_function(name).alias(name) for name, agg_function in agg_functions.items()
    ]
    return (
        lookup(
            point_nodes, interval_nodes.groupBy(node_keys).agg(*aggregates), node_keys
        )
        .groupBy(*points.columns)
        .agg(*aggregates)
    )


def find_top_point_per_interval(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Return each distinct interval that contains points with the same key, with its first point by ``order``.

    This is a range-minimum query under any sort order on the points' columns. Each segment tree node
    keeps its top-ranked point, so an interval only ranks one candidate per covering node.
    """
    interval_nodes, point_nodes = _map_to_segment_tree(
        intervals, points, keys, bounds, at
    )
    node_keys = [*keys, "_level", "_node"]
    candidates = lookup(
        interval_nodes, first_per_key(point_nodes, node_keys, order), node_keys
    ).drop("_level", "_node")
    return first_per_key(candidates, intervals.columns, order)


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], bounds: tuple[str, str], *weights: str
) -> DataFrame:
    """Split each key's spans into disjoint spans and sum the ``weights`` that overlap each one.

    Gaps are returned with zero weights. Unlike ``sum_overlapping_date_spans``, this scales to any
    number of distinct bounds per key.
    """
    start, end = bounds
    start_delta = {start: col(start)} | {name: col(name) for name in weights}
    end_delta = {start: col(end)} | {name: -col(name) for name in weights}
    deltas = spans.select(*keys, explode_rows([start_delta, end_delta]))
    net_deltas = stage(
        deltas.groupBy(*keys, start).agg(*[F.sum(name).alias(name) for name in weights])
    )

    def add_running_totals(df: DataFrame, scan: Scan) -> DataFrame:
        preceding_totals = {
            f"_{name}": scans.total(col(name)).before() for name in weights
        }
        return scan.running(df, _since=scans.Lag(col(start)), **preceding_totals)

    cumulative = by_group(net_deltas, keys, [start], add_running_totals).filter(
        isnotnull("_since")
    )
    totals = [col(f"_{name}").alias(name) for name in weights]
    return cumulative.select(
        *keys, col("_since").alias(start), col(start).alias(end), *totals
    )


def merge_periods(
    ranges: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    gap: timedelta = timedelta(0),
    **measures: Column,
) -> DataFrame:
    """Merge each key's ranges into continuous periods, allowing gaps of at most ``gap``.

    Returns ``keys``, ``period_from``, ``period_to`` and the aggregates in ``measures``.
    """
    start, end = map(col, bounds)

    def merge_ranges(df: DataFrame, scan: Scan) -> DataFrame:
        with_max_end = scan.running(df, _reach=scans.running_max(end).before())
        flagged = with_max_end.withColumn(
            "_continues", (start - lit(gap) <= col("_reach")).eqNullSafe(True)
        )
        period_start = scans.running_max(when(~col("_continues"), start))
        with_period = scan.ordered_by(bounds[0], "_continues").running(
            flagged, period_from=period_start
        )
        return with_period.groupBy(*scan.keys, "period_from").agg(
            *alias_columns(period_to=F.max(end), **measures)
        )

    return by_group(ranges, keys, [bounds[0]], merge_ranges)


def sum_overlapping_date_spans(
    spans: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Split each key's date spans ``[first_day, stop_day)`` into disjoint spans and sum their weights.

    Spans are reduced to a net delta per day before any shuffle, so a key's window has at most one
    row per day regardless of its number of spans. Gaps are returned with zero weights.
    """
    deltas = spans.select(
        *keys,
        explode_rows(
            [
                {"first_day": col("first_day"), **weights},
                {
                    "first_day": col("stop_day"),
                    **{name: -weight for name, weight in weights.items()},
                },
            ]
        ),
    )
    net_deltas = deltas.groupBy(*keys, "first_day").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    running_totals = {name: F.sum(name).over(window) for name in weights}
    return net_deltas.withColumns(
        running_totals | {"stop_day": lead("first_day").over(window)}
    ).filter("stop_day IS NOT NULL")
