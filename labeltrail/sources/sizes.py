"""Classify tables as small or large, so that small ones can skip probe queries, pre-filtering and staging.

Size is measured in rows rather than bytes, since millions of duplicate rows compress to almost nothing.
Tables written by this library are counted during the write. Others are counted once, on the executors.
The classification only selects between equivalent query plans and never affects results.
"""

from collections import defaultdict
from functools import lru_cache
from math import inf
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from labeltrail.sources.files import Folder, literal_path

SMALL_INPUT_SETTING = "spark.labeltrail.smallTableRows"
DEFAULT_SMALL_TABLE_ROWS = 300_000

# Tables with more files than this are assumed to be large and are not counted.
_MAX_COUNTED_FILES = 64

# Once a plan reads more files than this, further size checks in that session are not worth the cost.
_MAX_LISTED_FILES = 20_000

_row_count_cache: dict[PurePosixPath, int] = {}
_large_sessions: WeakSet[SparkSession] = WeakSet()


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the row count at or above which a table is considered large."""
    return int(spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_TABLE_ROWS)))


def write_and_count(
    df: DataFrame, location: str, partition_by: tuple[str, ...] = (), **options: object
) -> int:
    """Write ``df`` as Parquet to a new directory and return the row count observed during the write."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.options(**options).partitionBy(*partition_by).parquet(location)
    return observation.get["rows"]


def cache_row_count(folder: Folder, row_count: int) -> None:
    """Cache the row count of a newly written table."""
    _row_count_cache[_uri_to_path(folder.uri())] = row_count


def evict_row_count(folder: Folder) -> None:
    """Evict the cached row count of a deleted table."""
    _row_count_cache.pop(_uri_to_path(folder.uri()), None)


def assume_large_tables(spark: SparkSession) -> None:
    """Treat all tables in a session as large. Use when table sizes cannot be determined from input files."""
    _large_sessions.add(spark)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed and each input table would fit comfortably in a single task."""
    spark = df.sparkSession
    threshold = get_small_table_threshold(spark)
    if not threshold or spark in _large_sessions:
        return False
    files = df.inputFiles()
    files_by_table = defaultdict(list)
    if len(files) > _MAX_LISTED_FILES:
        assume_large_tables(spark)
        return False
    for file in sorted(files):
        files_by_table[_get_table_path(_uri_to_path(file))].append(file)
    row_counts = (
        (
            _row_count_cache[table]
            if table in _row_count_cache
            else _count_rows(spark, table_files)
        )
        for table, table_files in files_by_table.items()
    )
    return bool(files_by_table) and all(
        row_count < threshold for row_count in row_counts
    )


def _uri_to_path(uri: str) -> PurePosixPath:
    parts = urlsplit(uri)
    return PurePosixPath(parts.netloc + unquote(parts.path))


def _get_table_path(file: PurePosixPath) -> PurePosixPath:
    """Return a file's table root: a cached table path, ``<table>.parquet``, or the directory above its partitions."""
    if table_path := next(
        (
            path
            for path in file.parents
            if path in _row_count_cache or path.suffix == ".parquet"
        ),
        None,
    ):
        return table_path
    if not file.name.startswith("part-"):
        return file
    return next(folder for folder in file.parents if "=" not in folder.name)


def _count_rows(spark: SparkSession, files: list[str]) -> float:
    if len(files) > _MAX_COUNTED_FILES or not all(
        file.endswith(".parquet") for file in files
    ):
        return inf
    return _count_rows_cached(
        spark,
        tuple(files),
        sum(Folder(spark, unquote(file)).length() for file in files),
    )


@lru_cache(maxsize=1024)
def _count_rows_cached(
    spark: SparkSession, files: tuple[str, ...], _length: int
) -> int:
    """Count the rows in ``files``. Their total size is part of the cache key, in case a file is replaced."""
    return (
        spark.read.schema("_no_column int").parquet(*map(literal_path, files)).count()
    )
