"""Raw log ingestion: each event is stored exactly once, even if it arrives late or is redelivered."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date, zeroifnull

from labeltrail.functions.rows import union_by_name
from labeltrail.functions.times import in_time_range
from labeltrail.operators.changes import ACCEPTED, screen_events
from labeltrail.operators.joins import anti_join, lookup, bloom_prefilter, semi_join
from labeltrail.sources.loads import LOAD_TIME_COLUMN, Load, row_hash
from labeltrail.sources.reader import Sources
from labeltrail.sources.scratch import discarding_scratch, stage, stage_if_large
from labeltrail.storage.capture import LOG, net_change
from labeltrail.storage.tables import AppendTable

logger = logging.getLogger(__name__)

COUNT, MONTH = "delivery_count", "event_month"


@dataclass(frozen=True)
class LandingZone:
    """Stores ``accepted`` events partitioned by month, and rejected events in ``quarantine``.

    Each event row counts its deliveries in the load that first stored it. Duplicates in later loads go to
    ``redeliveries``, so all three tables are append-only. A load writes ``accepted`` first and ``quarantine`` last.
    """

    accepted: AppendTable
    redeliveries: AppendTable
    quarantine: AppendTable

    def read(self, through: int | None = None) -> DataFrame:
        """Return all events with their total delivery counts, optionally as of load ``through``."""
        events = union_by_name(
            self.accepted.read(through), self.quarantine.read(through)
        )
        if not ((commit := self.redeliveries.latest(through)) and commit.rows):
            return events
        redelivery_counts = (
            self.redeliveries.read(through)
            .groupBy("id")
            .agg(F.sum(COUNT).alias("_further"))
        )
        with_totals = lookup(events, redelivery_counts, ["id"], "left").withColumn(
            COUNT, col(COUNT) + zeroifnull("_further")
        )
        return with_totals.select(events.columns)

    @discarding_scratch()
    def apply(self, sources: Sources, load: Load) -> None:
        """Append a load's events. The log is fully reloaded only if source rows were updated or deleted."""
        number, stamp = load.number, load.stamp
        events, full_refresh = self._arrivals(sources, load)
        events, duplicates = stage_if_large(events), None
        if full_refresh:
            duplicates = events.limit(0)
        elif load.amends(LOG):
            # Duplicates have the same load time, so only rows backdated to an earlier load can already be stored.
            stored_ids = stage(
                self._stored_ids(
                    events.filter(
                        in_time_range(col(LOAD_TIME_COLUMN), None, load.start)
                    ),
                    number - 1,
                )
            )
            events, duplicates = anti_join(events, stored_ids, ["id"]), semi_join(
                events, stored_ids, ["id"]
            )
        is_accepted = col("verdict") == ACCEPTED
        accepted_events = events.filter(is_accepted).hint("rebalance", MONTH)
        self.accepted.append(
            number, accepted_events, stamp, full_refresh, partition_by=(MONTH,)
        )
        if duplicates is not None:
            self.redeliveries.append(
                number, duplicates.select("id", COUNT), stamp, full_refresh
            )
        self.quarantine.append(number, events.filter(~is_accepted), stamp, full_refresh)

    def _arrivals(self, sources: Sources, load: Load) -> tuple[DataFrame, bool]:
        """Return the screened events with their new delivery counts, and whether this is a full refresh."""
        if not load.revises(LOG):
            return screen_events(load.new_rows(sources, LOG)), False
        log = load.rows_so_far(sources, LOG)
        join_keys = ["id", "hash"]
        hash_col = row_hash(log.columns).alias("hash")
        stored_counts = self.read(load.number - 1).select(
            "id", hash_col, col(COUNT).alias("copies")
        )
        count_deltas = stage(
            net_change(
                log.select("id", hash_col, lit(1).cast("bigint").alias("copies")),
                stored_counts,
            )
        )
        if not count_deltas.filter("copies < 0").isEmpty():
            logger.warning(
                "landed rows were altered or removed; load %d lands the log afresh",
                load.number,
            )
            return screen_events(log), True
        events = screen_events(bloom_prefilter(log, count_deltas, ["id"]))
        new_deliveries = lookup(
            events.select("*", hash_col), count_deltas, join_keys
        ).withColumn(COUNT, col("copies"))
        return new_deliveries.select(events.columns), False

    def _stored_ids(self, events: DataFrame, through: int) -> DataFrame:
        """Return the ids in ``events`` that are already stored, pruning ``accepted`` to the relevant months."""
        months = (
            events.filter(col("verdict") == ACCEPTED)
            .agg(collect_set(unix_date(MONTH)))
            .first()[0]
        )
        candidates = self.accepted.read(through).filter(
            f"unix_date({MONTH}) IN ({', '.join(map(str, months)) or 'NULL'})"
        )
        return semi_join(
            union_by_name(
                candidates.select("id"), self.quarantine.read(through).select("id")
            ),
            events,
            ["id"],
        )
