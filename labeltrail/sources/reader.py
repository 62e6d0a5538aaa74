"""Read source tables from files or a catalog, with schema validation."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from labeltrail.sources.files import FileState, Folder, get_file_state, join_path
from labeltrail.sources.schemas import SCHEMAS, check_schema
from labeltrail.sources.sizes import assume_large_tables

CATALOG_PREFIX = "catalog:"

# Caller-supplied version for catalog tables, whose current state cannot be determined from files alone.
SOURCE_VERSION_SETTING = "spark.labeltrail.sourceVersion"


class Sources:
    """The source tables at one location, accessed by name: ``sources["change_log"]``.

    A location is either a directory containing ``<table>.parquet`` (a file or a directory of files) for
    each table, or ``catalog:<namespace>`` for tables and views in the session's catalog.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self.is_files = not self.location.startswith(CATALOG_PREFIX)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Select a table's declared columns. Raises ``SchemaError`` if any is missing or has the wrong type."""
        self.open(table)
        return self._opened[table].selectExpr(*SCHEMAS[table].names)

    def open(self, *tables: str) -> None:
        """Open and validate tables concurrently, since file listing is slow for large tables."""
        unopened = [table for table in tables if table not in self._opened]
        with ThreadPoolExecutor() as pool:
            self._opened |= zip(unopened, pool.map(self._open, unopened), strict=True)

    def path(self, table: str) -> str | None:
        """Return the path to a table's files, or ``None`` for a catalog table."""
        return join_path(self.location, f"{table}.parquet") if self.is_files else None

    def is_folder(self, table: str) -> bool:
        """Return whether a table is a directory, to which new files can be appended."""
        path = self.path(table)
        return path is not None and Folder(self.spark, path).exists()

    def state(self, *tables: str, until: int | None = None) -> FileState:
        """Validate the tables and return their file state, ignoring files modified after ``until`` if it is given."""
        self.open(*tables)
        return get_file_state(
            self.spark,
            [file for table in tables for file in self[table].inputFiles()],
            until,
        )

    def modified_between(self, table: str, after: int | None, until: int) -> DataFrame:
        """Read the table's files with a modification time in ``(after, until]``. ``after=None`` means no lower bound.

        Times are in epoch milliseconds. Files outside the range are pruned without being opened.
        """
        self.open(table)
        modified_at = unix_millis("_metadata.file_modification_time")
        in_range = (
            modified_at <= until
            if after is None
            else (modified_at > after) & (modified_at <= until)
        )
        return self._opened[table].filter(in_range).selectExpr(*SCHEMAS[table].names)

    def describe(self, *tables: str) -> str:
        """Validate the tables and return a fingerprint of their state, so that a resumed run can detect changes.

        A catalog table with no input files is always treated as changed unless the caller sets a source version.
        """
        state = self.state(*tables)
        version = self.spark.conf.get(SOURCE_VERSION_SETTING, "")
        if not (
            version
            or self.is_files
            or all(self[table].inputFiles() for table in tables)
        ):
            version = uuid.uuid4().hex
        return f"{self.location} {state.digest} {version}".rstrip()

    def _open(self, table: str) -> DataFrame:
        path = self.path(table)
        if path is None:
            df = self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
            )
            if not df.inputFiles():
                assume_large_tables(self.spark)
        else:
            # Infer the schema, because an explicit one would silently fill missing columns with nulls.
            df = self.spark.read.parquet(path)
        check_schema(table, df.schema)
        return df
