"""Incremental loads of the source tables, split by row arrival time.

Each load records its time bounds and, per table, the file state and a checksum of all rows received
so far. The next run resumes from that state. It skips fully consumed files, picks up late-arriving
rows in new files, and detects tables that were rewritten with different contents.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, when, xxhash64

from labeltrail.functions.times import in_time_range
from labeltrail.sources.files import FileState
from labeltrail.sources.reader import Sources

LOAD_TIME_COLUMN = "_sdc_batched_at"
DELETED_AT_COLUMN = "_sdc_deleted_at"
ARRIVED_AT_COLUMN = "arrived_at"

# Maps each input table to its arrival time column, or to ``None`` if all its rows count as present from the start.
ArrivalColumns = Mapping[str, str | None]
Transform = Callable[[DataFrame], DataFrame]


class LoadExtent(NamedTuple):
    """The portion of one source table that a load covers.

    ``exhausts_files`` is true if the files contain no arrivals beyond this load. Files modified at or before
    ``files_after`` can be skipped. Files modified after ``late_after`` contain late-arriving rows, which predate
    the load but belong to it. ``is_revised`` is true if rows from earlier loads changed in any other way.
    """

    files: FileState
    checksum: int
    exhausts_files: bool
    files_after: int | None = None
    late_after: int | None = None
    is_revised: bool = False


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Load:
    """A batch of rows that arrived in ``[start, end)``. ``start`` is ``None`` for the initial load.

    ``disturbed`` names the tables whose files were rewritten after the load began. It is not persisted.
    """

    number: int
    start: datetime | None
    end: datetime
    extents: Mapping[str, LoadExtent]
    disturbed: frozenset[str] = frozenset()

    @property
    def stamp(self) -> str:
        """The load serialized as JSON, for storing in table metadata."""
        return json.dumps(
            [self.number, self.start, self.end, self.extents], default=str
        )

    @classmethod
    def from_stamp(cls, stamp: str) -> "Load":
        """Deserialize a load from the JSON stamp stored with a table."""
        number, start, end, raw_extents = json.loads(stamp)
        bounds = (start and datetime.fromisoformat(start), datetime.fromisoformat(end))
        extents = {
            table: LoadExtent(FileState(*file_state), *rest)
            for table, (file_state, *rest) in raw_extents.items()
        }
        return cls(number, *bounds, extents)

    def resumed(self, sources: Sources) -> "Load":
        """Return a copy of this load for resuming, flagging tables that may have been rewritten since it began."""
        rewritten_tables = (
            table
            for table, extent in self.extents.items()
            if not _is_append_only(sources, table, extent.files)
        )
        return replace(self, disturbed=frozenset(rewritten_tables))

    def revises(self, table: str) -> bool:
        """Return whether previously loaded rows may have changed, in which case ``new_rows`` is incomplete."""
        return self.start is not None and (
            self.extents[table].is_revised or table in self.disturbed
        )

    def amends(self, table: str) -> bool:
        """Return whether the table has late-arriving or revised rows dated before this load."""
        return self.revises(table) or self.extents[table].late_after is not None

    def new_rows(
        self,
        sources: Sources,
        table: str,
        time: str = LOAD_TIME_COLUMN,
        view: Transform = _identity,
    ) -> DataFrame:
        """Return this load's rows, including late arrivals. ``time`` names a column in the output of ``view``."""
        extent = self.extents[table]
        df = view(self._files(sources, table, extent.files_after)).filter(
            _arrived_between(time, self.start, self.end)
        )
        if extent.late_after is None:
            return df
        return df.union(
            view(self._files(sources, table, extent.late_after)).filter(
                _arrived_between(time, None, self.start)
            )
        )

    def rows_so_far(
        self,
        sources: Sources,
        table: str,
        time: str | None = LOAD_TIME_COLUMN,
        view: Transform = _identity,
    ) -> DataFrame:
        """Return the rows from this load and all earlier loads."""
        df = view(self._files(sources, table))
        return df.filter(_arrived_between(time, None, self.end)) if time else df

    def snapshot(self, sources: Sources, table: str) -> DataFrame:
        """Return a snapshot of a table with soft deletes as of the end of this load."""
        deleted_at = when(
            in_time_range(col(DELETED_AT_COLUMN), None, self.end),
            col(DELETED_AT_COLUMN),
        )
        return self.rows_so_far(sources, table, "created_at").withColumn(
            DELETED_AT_COLUMN, deleted_at
        )

    def _files(
        self, sources: Sources, table: str, after: int | None = None
    ) -> DataFrame:
        """Read a table, excluding files added after this load began, which belong to the next load."""
        if table in self.disturbed or not sources.is_files:
            return sources[table]
        return sources.modified_between(table, after, self.extents[table].files.newest)


def _arrived_between(time: str, start: date | None, end: date | None) -> Column:
    """Build a predicate for arrivals in ``[start, end)``. Null arrival times count as present from the start."""
    in_range = in_time_range(col(time), start, end)
    return in_range | isnull(time) if start is None else in_range


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns along with their null flags, because Spark's hash functions skip nulls."""
    return xxhash64(*(expr for column in columns for expr in (column, isnull(column))))


def hash_arrivals(
    rows: DataFrame, time: str | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys``, ``hash`` and ``arrived_at`` for every row, plus an extra record for each soft delete."""
    arrived_at = (col(time) if time else lit(None)).cast("timestamp_ntz")
    digest = row_hash(
        [column for column in rows.columns if column != DELETED_AT_COLUMN]
    )
    hashed_df = rows.select(
        *keys, digest.alias("hash"), arrived_at.alias(ARRIVED_AT_COLUMN)
    )
    if DELETED_AT_COLUMN not in rows.columns:
        return hashed_df
    deleted_df = rows.filter(isnotnull(DELETED_AT_COLUMN))
    return hashed_df.union(
        deleted_df.select(
            *keys,
            xxhash64("id", DELETED_AT_COLUMN),
            greatest(arrived_at, DELETED_AT_COLUMN)
        )
    )


def _is_append_only(sources: Sources, table: str, files: FileState) -> bool:
    """Return whether the recorded files are all present and unchanged, and any additional files are newer."""
    return sources.is_files and sources.state(table, until=files.newest) == files


class _TableIncrement:
    """One table's changes since ``last_load``, computed in a single pass over the files that may contain them."""

    def __init__(
        self,
        sources: Sources,
        table: str,
        time: str | None,
        last_load: Load | None,
        end_times: Sequence[datetime],
    ) -> None:
        prev_extent = last_load and last_load.extents[table]
        self._files = sources.state(table)
        is_append_only = prev_extent is not None and _is_append_only(
            sources, table, prev_extent.files
        )
        self._files_after = (
            prev_extent.files.newest
            if is_append_only and prev_extent.exhausts_files
            else None
        )
        df, base_checksum = sources[table], 0
        if self._files_after is not None:
            df, base_checksum = (
                sources.modified_between(table, self._files_after, self._files.newest),
                prev_extent.checksum,
            )
        bounds = [None, *end_times, *([last_load.end] if last_load else [])]
        sum_exprs = [
            F.sum(
                when(
                    _arrived_between(ARRIVED_AT_COLUMN, None, end),
                    col("hash").cast("decimal(28,0)"),
                )
            )
            for end in bounds
        ]
        self.latest, *totals = (
            hash_arrivals(df, time).agg(F.max(ARRIVED_AT_COLUMN), *sum_exprs).first()
        )
        self._checksums = {
            end: base_checksum + int(total or 0)
            for end, total in zip(bounds, totals, strict=True)
        }
        self.is_amended = (
            prev_extent is not None
            and self._checksums[last_load.end] != prev_extent.checksum
        )
        self._late_after = prev_extent.files.newest if is_append_only else None

    def extent(self, end: datetime, is_next: bool) -> LoadExtent:
        """Return the extent for the load ending at ``end``. Only the ``is_next`` load gets late or revised rows."""
        checksum = self._checksums.get(end, self._checksums[None])
        is_exhausted = not self.latest or self.latest < end
        extent = LoadExtent(self._files, checksum, is_exhausted, self._files_after)
        if is_next and self.is_amended:
            return extent._replace(
                late_after=self._late_after, is_revised=self._late_after is None
            )
        return extent


def plan_next_loads(
    sources: Sources,
    arrival_columns: ArrivalColumns,
    last_load: Load | None,
    cutoffs: Sequence[date],
    include_rest: bool = True,
) -> list[Load]:
    """Plan the loads after ``last_load``: one per remaining cutoff, and optionally one up to the latest arrival.

    Late-arriving or revised rows get a dedicated load if no other load is planned.
    """
    end_times = [datetime.fromisoformat(str(cutoff)) for cutoff in cutoffs]
    if any(earlier >= later for earlier, later in pairwise(end_times)):
        raise ValueError("load cutoffs must be strictly ascending")
    last_number, start = (last_load.number, last_load.end) if last_load else (0, None)
    end_times = [end for end in end_times if start is None or end > start]
    sources.open(*arrival_columns)
    with ThreadPoolExecutor() as pool:
        increments = list(
            pool.map(
                lambda table: _TableIncrement(
                    sources, table, arrival_columns[table], last_load, end_times
                ),
                arrival_columns,
            )
        )
    latest_arrival = max(
        (increment.latest for increment in increments if increment.latest), default=None
    )
    watermark = end_times[-1] if end_times else start or datetime.min
    is_final_load_due = include_rest and last_number + len(end_times) <= len(cutoffs)
    if include_rest and latest_arrival and latest_arrival >= watermark:
        end_times.append(latest_arrival + timedelta(microseconds=1))
    elif is_final_load_due or (
        not end_times and any(increment.is_amended for increment in increments)
    ):
        end_times.append(watermark)
    loads = []
    for load_start, end in pairwise([start, *end_times]):
        extents = [increment.extent(end, is_next=not loads) for increment in increments]
        loads.append(
            Load(
                last_number + len(loads) + 1,
                load_start,
                end,
                dict(zip(arrival_columns, extents, strict=True)),
            )
        )
    return loads
