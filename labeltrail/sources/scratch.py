"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from labeltrail.sources.files import Folder, join_path
from labeltrail.sources.sizes import (
    evict_row_count,
    is_small,
    cache_row_count,
    write_and_count,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Where that is unset, a single-machine session gets a temporary folder. A cluster gets an
    error, since its executors could not read each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="labeltrail-"))
        checkpoint_dir = sc.getCheckpointDir()
    return join_path(checkpoint_dir, "labeltrail", sc.applicationId, uuid.uuid4().hex)


class _ScratchTable(Folder):
    """A temporary table at a new random path. Callers cannot choose the path, so deleting it is always safe."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark))

    def store(self, df: DataFrame, **options: object) -> DataFrame:
        cache_row_count(self, write_and_count(df, self.location, **options))
        _scoped_scratch_tables.get([]).append(self)
        return df.sparkSession.read.schema(df.schema).parquet(self.location)

    def discard(self) -> None:
        evict_row_count(self)
        self._system.delete(self._path, True)


_scoped_scratch_tables: ContextVar[list[_ScratchTable]] = ContextVar("short_lived")


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """Delete the tables staged in this context on exit. Use for steps that persist their output elsewhere."""
    tables: list[_ScratchTable] = []
    token = _scoped_scratch_tables.set(tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for table in tables:
            table.discard()


def stage(df: DataFrame, **options: object) -> DataFrame:
    """Materialize ``df`` in a scratch table using the given Parquet writer ``options``, and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _ScratchTable(df.sparkSession).store(df, **options)


class IterationState:
    """Checkpointed state for an iterative computation. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._latest: _ScratchTable | None = None

    def stage(self, df: DataFrame, **options: object) -> DataFrame:
        """Materialize the next iteration using the given Parquet writer ``options``, then delete the previous one."""
        previous_table, self._latest = self._latest, _ScratchTable(df.sparkSession)
        staged_df = self._latest.store(df, **options)
        if previous_table:
            previous_table.discard()
        return staged_df


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` unless its inputs are small enough that recomputing it is cheaper than writing it."""
    return df if is_small(df) else stage(df)
