"""A journal of a table's input rows, stored alongside it so that later batches can look up earlier rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from labeltrail.functions.rows import union_by_name
from labeltrail.operators.joins import semi_join
from labeltrail.sources.scratch import stage_if_large
from labeltrail.sources.sizes import get_small_table_threshold
from labeltrail.storage.tables import BATCH, AppendTable, BatchTable, Commit

# For a small journal with at most this many batches, a full scan is faster than an index lookup.
SMALL_BATCH_COUNT = 16


class Journal(AppendTable):
    """A Parquet table partitioned by batch and bucketed by the first of the integer ``index_columns``.

    A narrow index table records which batches contain which values of those columns. Lookups query
    the index for the partitions to read, and Spark prunes the rest.
    """

    def __init__(self, table: BatchTable, index_columns: Sequence[str]) -> None:
        super().__init__(table.spark, f"{table.location}_journal")
        self._directory = AppendTable(table.spark, f"{self.location}_directory")
        self._listed = list(index_columns)

    def add(
        self, number: int, df: DataFrame, stamp: str = "", afresh: bool = False
    ) -> "Delivery":
        """Append a batch idempotently and return it as stored. With ``afresh``, it supersedes all earlier batches."""
        self.append(number, df, stamp, afresh, bucket_by=col(self._listed[0]))
        return Delivery(
            number, stamp, self.read_batch(number), self.commit(number).is_whole, self
        )

    def matching(self, condition: Column, through: int | None = None) -> DataFrame:
        """Return the rows that satisfy a condition on the index columns."""
        return self._pruned(
            lambda index_df: index_df.filter(condition), through
        ).filter(condition)

    def near(self, lookup_df: DataFrame, through: int | None = None) -> DataFrame:
        """Read the partitions that may match ``lookup_df`` on the first index column."""
        return self._pruned(
            lambda index_df: semi_join(index_df, lookup_df, self._listed[:1]), through
        )

    def _pruned(
        self, filter_index: Callable[[DataFrame], DataFrame], through: int | None
    ) -> DataFrame:
        commit = self._required(through)
        if (
            commit.rows < get_small_table_threshold(self.spark)
            and commit.number - commit.first < SMALL_BATCH_COUNT
        ):
            return self.read(through)
        partitions = filter_index(self._listing(commit)).select(
            BATCH, commit.buckets.of(col(self._listed[0]))
        )
        return self._partitions(commit, partitions.distinct().collect())

    def _listing(self, commit: Commit) -> DataFrame:
        """Index any unindexed batches up to ``commit`` and return the index."""
        last_indexed = max(self._directory.numbers(), default=commit.first - 1)
        for number in self.numbers():
            if max(last_indexed + 1, commit.first) <= number <= commit.number:
                entries = (
                    self.read_batch(number)
                    .select(self._listed)
                    .distinct()
                    .sortWithinPartitions(self._listed)
                )
                self._directory.append(number, entries, afresh=number == commit.first)
        return self._directory.read_with_partitions(commit.number)


@dataclass(frozen=True)
class Delivery:
    """A numbered batch of ``new`` rows and the ``stamp`` identifying its input. ``is_whole`` marks a full load."""

    number: int
    stamp: str
    new: DataFrame
    is_whole: bool
    journal: Journal

    @property
    def touched(self) -> DataFrame:
        """The rows whose keys are affected by this batch."""
        return self.new

    def histories(self, keys: Sequence[str]) -> DataFrame:
        """Return all rows for the affected keys, as of this batch."""
        return (
            self.new
            if self.is_whole
            else union_by_name(self.new, stage_if_large(self.earlier(self.new, keys)))
        )

    def earlier_near(self, lookup_df: DataFrame) -> DataFrame:
        """Apply ``Journal.near`` to the batches before this one."""
        return (
            self.new.limit(0)
            if self.is_whole
            else self.journal.near(lookup_df, through=self.number - 1)
        )

    def earlier(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows from earlier batches whose key is in ``lookup_df``, which should be cheap to read."""
        return semi_join(self.earlier_near(lookup_df), lookup_df, keys)

    def so_far(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows from this and earlier batches whose key is in ``lookup_df``."""
        return semi_join(
            union_by_name(self.new, self.earlier_near(lookup_df)), lookup_df, keys
        )


@dataclass(frozen=True)
class Correction(Delivery):
    """A batch that inserts ``new`` rows and retracts ``withdrawn`` ones. An updated row appears in both.

    A correction rewrites the journal, so this single batch contains all current rows.
    """

    withdrawn: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The inserted and retracted rows."""
        return union_by_name(self.new, self.withdrawn)

    def histories(self, keys: Sequence[str]) -> DataFrame:
        """Return all current rows for the affected keys."""
        return stage_if_large(self.so_far(self.touched, keys))

    def so_far(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows whose key is in ``lookup_df``."""
        return semi_join(
            self.journal.near(lookup_df, through=self.number), lookup_df, keys
        )
