"""The warehouse directory for a job's tables, and resumable multi-step runs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from labeltrail.sources.files import join_path
from labeltrail.sources.scratch import discarding_scratch, new_scratch_path
from labeltrail.storage.tables import AppendTable, KeyedTable, VersionedTable

logger = logging.getLogger(__name__)


class Warehouse:
    """Provides stored tables by name. Uses a new scratch directory if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location) if location else new_scratch_path(spark)

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return join_path(self.location, *parts)

    def table(self, name: str) -> VersionedTable:
        """Return a table in which each version is a full snapshot."""
        return VersionedTable(self.spark, self.path(name))

    def append_table(self, name: str) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], bucket_by: Column | None = None
    ) -> KeyedTable:
        """Return a table that is upserted by key and bucketed on ``bucket_by``, an integer derived from the keys."""
        return KeyedTable(self.spark, self.path(name), keys, bucket_by)


class ResumableRun:
    """A sequence of checkpointed steps that resumes where an interrupted attempt stopped.

    The run is complete once ``last_step`` is committed, so the next run starts from scratch. It also starts from
    scratch if ``input_fingerprint``, which describes the sources and parameters, differs from the earlier attempt's.
    """

    def __init__(
        self, warehouse: Warehouse, last_step: str, input_fingerprint: str
    ) -> None:
        self._warehouse = warehouse
        self._stamp = f"{last_step} run {len(warehouse.table(last_step).numbers()) + 1} on {input_fingerprint}"

    @discarding_scratch()
    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, building and storing it first unless this run has already done so."""
        table = self._warehouse.table(name)
        if (commit := table.latest()) and commit.stamp == self._stamp:
            logger.info("keeping %s from the interrupted run", name)
            return table.read()
        return table.replace(build(), self._stamp)
