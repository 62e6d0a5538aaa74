"""Plain Parquet tables, partitioned by the number of the batch that wrote the rows.

A batch is written to a hidden directory along with a commit marker, then renamed to
``batch=<number>``. Readers therefore never see a partial write, and a batch that is already committed
is detected and skipped. Nothing is overwritten or deleted, so earlier versions remain available for audit.
Each table assumes a single writer and a file system with atomic directory renames.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from labeltrail.functions.rows import union_by_name
from labeltrail.operators.joins import anti_join, semi_join
from labeltrail.sources.files import Folder, join_path
from labeltrail.sources.scratch import discarding_scratch, stage
from labeltrail.sources.sizes import (
    cache_row_count,
    get_small_table_threshold,
    write_and_count,
)

logger = logging.getLogger(__name__)

BATCH, BUCKET = "batch", "bucket"
COMMIT_MARKER_FILE = "_finished.json"

BUCKET_WIDTH_SETTING = "spark.labeltrail.bucketWidth"
DEFAULT_BUCKET_WIDTH = 2**14
BUCKET_COUNT_SETTING = "spark.labeltrail.buckets"
DEFAULT_BUCKET_COUNT = 2**10

# When a bucket is rewritten, files below this size are compacted with the new rows to keep the file count low.
LARGE_FILE_BYTES = 2**23


class Buckets(NamedTuple):
    """Assigns ranges of ``width`` consecutive integers round-robin to ``count`` buckets.

    Ids that increase over time occupy few buckets at first, and spread evenly as the table grows.
    """

    width: int
    count: int

    @classmethod
    def configured(cls, spark: SparkSession) -> "Buckets":
        """Return the bucket layout for new tables from the session config."""
        width = spark.conf.get(BUCKET_WIDTH_SETTING, str(DEFAULT_BUCKET_WIDTH))
        return cls(
            int(width),
            int(spark.conf.get(BUCKET_COUNT_SETTING, str(DEFAULT_BUCKET_COUNT))),
        )

    def of(self, number: Column) -> Column:
        """Return the bucket id for an integer column. Null is treated as zero."""
        range_index = call_function(
            "div", coalesce(number, lit(0)).cast("bigint"), lit(self.width)
        )
        return pmod(range_index, lit(self.count)).cast("int").alias(BUCKET)

    def is_among(self, partitions: Iterable[tuple[int, int]]) -> Column:
        """Build a partition filter for the given (batch, bucket) pairs."""
        # A SQL string passes thousands of literals to the JVM in one call instead of one call each.
        partition_ids = ", ".join(
            f"{batch * self.count + bucket:d}L" for batch, bucket in partitions
        )
        return (
            expr(f"{BATCH} * {self.count:d} + {BUCKET} IN ({partition_ids})")
            if partition_ids
            else lit(False)
        )


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed batch.

    ``first`` is the most recent full refresh, and ``rows`` counts the rows written from that batch onward.
    In a keyed table, ``rewritten`` maps each bucket changed since then to the batch with its current data.
    """

    number: int
    first: int
    stamp: str
    rows: int = 0
    schema: dict = field(default_factory=dict)
    buckets: Buckets | None = None
    rewritten: Sequence[tuple[int, int]] = ()

    @property
    def is_whole(self) -> bool:
        """Whether this batch is a full refresh that supersedes all earlier ones."""
        return self.first == self.number


class BatchTable:
    """Base class for tables stored as numbered batches in one directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def folder(self, number: int) -> str:
        """Return the directory path of a batch."""
        return join_path(self.location, f"{BATCH}={number}")

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        name_parts = (
            name.partition("=") for name in Folder(self.spark, self.location).names()
        )
        return sorted(
            int(number) for column, _, number in name_parts if column == BATCH
        )

    def commit(self, number: int) -> Commit:
        """Read the commit metadata of a batch."""
        marker = Commit(
            **json.loads(
                Folder(self.spark, self.folder(number)).read(COMMIT_MARKER_FILE)
            )
        )
        return replace(marker, buckets=marker.buckets and Buckets(*marker.buckets))

    def commits(self) -> list[Commit]:
        """Return the commit history for auditing, oldest first."""
        return list(map(self.commit, self.numbers()))

    def latest(self, through: int | None = None) -> Commit | None:
        """Return the latest commit, optionally as of batch ``through``, or None if there is none."""
        numbers = [
            number for number in self.numbers() if through is None or number <= through
        ]
        return self.commit(numbers[-1]) if numbers else None

    def has(self, number: int, stamp: str = "") -> bool:
        """Return whether batch ``number`` is committed. Raises if it was committed with a different ``stamp``."""
        if not Folder(self.spark, self.folder(number)).exists():
            return False
        if (stored_stamp := self.commit(number).stamp) != stamp:
            raise ValueError(
                f"{self.location} holds batch {number} as {stored_stamp!r}, not as {stamp!r}"
            )
        return True

    def _required(self, through: int | None = None) -> Commit:
        if commit := self.latest(through):
            return commit
        raise FileNotFoundError(f"no table has been stored at {self.location}")

    def _next(self, number: int, stamp: str, afresh: bool) -> Commit:
        """Build the commit metadata for the next batch."""
        previous = self.latest()
        if previous and previous.number > number:
            raise ValueError(f"{self.location} is already past batch {number}")
        return (
            Commit(number, number, stamp)
            if afresh or not previous
            else replace(previous, number=number, stamp=stamp)
        )

    def _write(
        self,
        commit: Commit,
        rows: DataFrame,
        bucket_by: Column | None = None,
        prebucketed_rows: DataFrame | None = None,
        **options: object,
    ) -> Commit:
        """Write and commit a batch. Any ``prebucketed_rows`` are included without a shuffle."""
        if bucket_by is not None:
            commit = replace(
                commit, buckets=commit.buckets or Buckets.configured(self.spark)
            )
            rows = rows.select("*", commit.buckets.of(bucket_by)).hint(
                "rebalance", BUCKET
            )
            options["partition_by"] = (BUCKET,)
            if prebucketed_rows is not None:
                rows = rows.unionByName(
                    prebucketed_rows.select("*", commit.buckets.of(bucket_by))
                )
        staging_dir = Folder(
            self.spark, join_path(self.location, f"_draft-{uuid.uuid4().hex}")
        )
        row_count = write_and_count(rows, staging_dir.location, **options)
        commit = replace(
            commit, rows=commit.rows + row_count, schema=rows.schema.jsonValue()
        )
        staging_dir.write(COMMIT_MARKER_FILE, json.dumps(asdict(commit)))
        cache_row_count(staging_dir.publish(self.folder(commit.number)), row_count)
        logger.info(
            "stored %d rows as batch %d of %s", row_count, commit.number, self.location
        )
        return commit

    def _scan(self, commit: Commit, numbers: Iterable[int]) -> DataFrame:
        """Read the given batches, including partition columns, using the schema recorded in ``commit``."""
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema).add(BATCH, "long")
        )
        return reader.option("basePath", self.location).parquet(
            *map(self.folder, sorted(set(numbers)))
        )

    def _partitions(
        self, commit: Commit, partitions: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Read the given (batch, bucket) partitions."""
        rows = self._scan(commit, [batch for batch, _ in partitions] or [commit.number])
        return rows.filter(commit.buckets.is_among(partitions)).drop(BATCH, BUCKET)


class VersionedTable(BatchTable):
    """A table in which each version is a full snapshot."""

    def replace(self, rows: DataFrame, stamp: str = "", **options: object) -> DataFrame:
        """Write ``rows`` as the next version, with any Parquet writer ``options``, and read them back."""
        number = max(self.numbers(), default=0) + 1
        return self._version(
            self._write(Commit(number, number, stamp), rows, **options)
        )

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._version(self._required())

    def latest_folder(self) -> str:
        """Return the path of the plain Parquet directory containing the latest version."""
        return self.folder(self._required().number)

    def expose(self, view_name: str) -> None:
        """Create or replace a catalog view over the latest version, for SQL consumers."""
        escaped_path = self.latest_folder().replace("`", "``")
        statement = f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM parquet.`{escaped_path}`"
        self.spark.sql(statement, args={"view": view_name})

    def _version(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            self.folder(commit.number)
        )


class AppendTable(BatchTable):
    """An append-only table with idempotent batch writes."""

    def append(
        self,
        number: int,
        rows: DataFrame,
        stamp: str = "",
        afresh: bool = False,
        **options: object,
    ) -> None:
        """Append a batch unless it is already committed. With ``afresh``, it supersedes all earlier batches."""
        if not self.has(number, stamp):
            self._write(self._next(number, stamp, afresh), rows, **options)

    def read_with_partitions(self, through: int | None = None) -> DataFrame:
        """Like ``read``, but include the ``batch`` and, if present, ``bucket`` partition columns."""
        commit = self._required(through)
        return self._scan(
            commit,
            (
                number
                for number in self.numbers()
                if commit.first <= number <= commit.number
            ),
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table, optionally as of batch ``through``."""
        return self.read_with_partitions(through).drop(BATCH, BUCKET)

    def read_batch(self, number: int) -> DataFrame:
        """Read a single batch."""
        return self._scan(self.commit(number), [number]).drop(BATCH, BUCKET)


class KeyedTable(BatchTable):
    """A table in which each batch replaces all rows for the affected keys. Key matching is null-safe.

    Rows are bucketed by ``number``, an integer expression derived from the keys that defaults to the
    first key. Writes are copy-on-write: a batch rewrites only the affected buckets, so a read is
    just a scan with a partition filter. Large files are copied without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        number: Column | None = None,
    ) -> None:
        super().__init__(spark, location)
        self.keys = list(keys)
        self._number = col(keys[0]).try_cast("bigint") if number is None else number

    @discarding_scratch()
    def apply(
        self,
        number: int,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        stamp: str = "",
        afresh: bool = False,
        all_cleared: bool = False,
    ) -> None:
        """Upsert ``rows`` by key and delete keys found only in ``cleared``. With ``afresh``, replace the whole table.

        Reapplying a committed batch is a no-op. Set ``all_cleared`` if ``cleared`` contains every key in
        ``rows`` (this is not validated) to skip looking up those keys and write ``rows`` without staging them.
        """
        if self.has(number, stamp):
            return
        commit = self._next(number, stamp, afresh)
        large_file_rows = None
        if not commit.is_whole:
            rows = rows if all_cleared else stage(rows)
            key_sources = [cleared] if all_cleared else [rows, cleared]
            affected_keys = union_by_name(
                *(df.select(*self.keys) for df in key_sources if df is not None)
            )
            buckets = self._buckets_of(affected_keys, commit)
            existing_rows = self._read_buckets(self._required(), buckets)
            with_size_flag = existing_rows.withColumn(
                "_is_large", col("_metadata.file_size") >= LARGE_FILE_BYTES
            )
            unchanged_rows = anti_join(with_size_flag, affected_keys, self.keys)
            large_file_rows, small_file_rows = (
                unchanged_rows.filter(col("_is_large") == flag).drop("_is_large")
                for flag in (True, False)
            )
            rows = rows.unionByName(small_file_rows)
            commit = replace(
                commit,
                rewritten=list(
                    (dict(commit.rewritten) | dict.fromkeys(buckets, number)).items()
                ),
            )
        self._write(commit, rows, self._number, large_file_rows)

    def replace(self, rows: DataFrame, stamp: str = "") -> "KeyedTable":
        """Replace the table's contents with ``rows``."""
        self.apply(max(self.numbers(), default=0) + 1, rows, stamp=stamp, afresh=True)
        return self

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table, optionally as of batch ``through``."""
        commit = self._required(through)
        is_superseded = commit.buckets.is_among(
            (commit.first, bucket) for bucket, _ in commit.rewritten
        )
        is_latest_rewrite = commit.buckets.is_among(
            (batch, bucket) for bucket, batch in commit.rewritten
        )
        rows = self._scan(
            commit, [commit.first, *(batch for _, batch in commit.rewritten)]
        )
        return rows.filter(
            (col(BATCH) == commit.first) & ~is_superseded | is_latest_rewrite
        ).drop(BATCH, BUCKET)

    def near(self, lookup_df: DataFrame, through: int | None = None) -> DataFrame:
        """Read the buckets that the rows of ``lookup_df`` map to, or the whole table if it is small."""
        commit = self._required(through)
        if commit.rows < get_small_table_threshold(self.spark):
            return self.read(through)
        return self._read_buckets(commit, self._buckets_of(lookup_df, commit))

    def fetch(
        self, lookup_df: DataFrame, keys: Sequence[str], through: int | None = None
    ) -> DataFrame:
        """Return the rows whose ``keys`` are in ``lookup_df``, which should be cheap to read."""
        return semi_join(self.near(lookup_df, through), lookup_df, keys)

    def _buckets_of(self, rows: DataFrame, commit: Commit) -> list[int]:
        return rows.agg(collect_set(commit.buckets.of(self._number))).first()[0]

    def _read_buckets(self, commit: Commit, buckets: Sequence[int]) -> DataFrame:
        batch_by_bucket = dict(commit.rewritten)
        return self._partitions(
            commit,
            [(batch_by_bucket.get(bucket, commit.first), bucket) for bucket in buckets],
        )
