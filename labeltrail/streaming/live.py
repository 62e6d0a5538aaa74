"""Streaming tables that process each row exactly once, even if it is redelivered."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from labeltrail.operators.joins import lookup
from labeltrail.sources.loads import LOAD_TIME_COLUMN
from labeltrail.sources.scratch import discarding_scratch
from labeltrail.storage.journal import Delivery, Journal
from labeltrail.storage.tables import AppendTable, KeyedTable

QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Days since the Unix epoch. Integer filters are pushed down to the Parquet reader; TIMESTAMP_NTZ filters are not.
LOAD_DAY_COLUMN = "load_day"


@dataclass(frozen=True)
class LiveTable:
    """A target ``table``, its input stream of ``rows``, and an ``apply`` callback run for each micro-batch.

    Each micro-batch is first appended to a journal alongside the table, which later batches can query by
    the integer column ``searched_by``. Writes are partitioned by batch id, so a batch that Spark
    retries after a failure is detected and skipped.
    With ``has_copies``, rows are deduplicated across batches and must have an ``id`` and a load time.
    """

    table: KeyedTable | AppendTable
    rows: DataFrame
    apply: Callable[[Delivery], None]
    searched_by: str | None = None
    has_copies: bool = True

    @property
    def journal(self) -> Journal:
        """The journal of all the table's input rows."""
        return Journal(
            self.table,
            [
                name
                for name in (self.searched_by, self.has_copies and LOAD_DAY_COLUMN)
                if name
            ],
        )

    def writer(self) -> DataStreamWriter:
        """Build the stream writer, which can be started with any trigger."""
        journal = self.journal

        @discarding_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart at 0 with a new checkpoint, so use the query id to detect another query's batches.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            if self.has_copies and not journal.has(batch_id, query_id):
                batch_df = deduplicate_against_journal(batch_df, journal)
            self.apply(journal.add(batch_id, batch_df, query_id))

        checkpoint_path = f"{self.table.location}_checkpoint"
        return self.rows.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(process_batch)

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches and return the table. Later calls resume from the checkpoint."""
        self.writer().trigger(availableNow=True).start().awaitTermination()
        return self.table.read()


def deduplicate_against_journal(batch_df: DataFrame, journal: Journal) -> DataFrame:
    """Return the distinct rows of a batch that are not yet in the journal, with a ``load_day`` column added.

    Duplicates have the same load time, so only the partitions containing the batch's load days are read.
    """
    batch_df = batch_df.withColumn(
        LOAD_DAY_COLUMN, unix_date(to_date(LOAD_TIME_COLUMN))
    )
    if not journal.numbers():
        return batch_df.distinct()
    load_days = (
        ", ".join(map(str, batch_df.agg(collect_set(LOAD_DAY_COLUMN)).first()[0]))
        or "NULL"
    )
    existing_rows = journal.matching(expr(f"{LOAD_DAY_COLUMN} IN ({load_days})"))
    return lookup(batch_df.distinct(), existing_rows.select("id"), ["id"], "left_anti")
