"""Intermediate DataFrames between the source tables and the SAR-value fact table, for reuse by jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators import attribution, fact, history, intervals, linking, routes
from labeltrail.operators.joins import bloom_prefilter
from labeltrail.sources.reader import Sources
from labeltrail.sources.scratch import stage_if_large

# Source tables that the fact table depends on, in addition to the change log.
LINK_SOURCES = (
    "action_steps",
    "direct_debits",
    "movements",
    "case_subjects",
    "case_base",
)


class Lineage:
    """Lazily evaluated intermediate results. Nothing is persisted, so Spark reads only what the final result needs.

    Assigning to a property overrides it for all downstream results built afterwards.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.sources = Sources(spark, source)

    @cached_property
    def events(self) -> DataFrame:
        """The team's label events on customer transactions."""
        return history.transaction_events(self.sources["change_log"])

    @cached_property
    def lenient_intervals(self) -> DataFrame:
        """Lenient intervals, including duplicates."""
        return intervals.lenient_intervals(self.events)

    @cached_property
    def distinct_intervals(self) -> DataFrame:
        """Deduplicated lenient intervals."""
        return intervals.distinct_intervals(self.lenient_intervals)

    @cached_property
    def strict_histories(self) -> DataFrame:
        """Strict intervals, plus placeholder rows for unresolved scopes."""
        return intervals.strict_histories(self.events)

    @cached_property
    def strict_intervals(self) -> DataFrame:
        """Strict intervals without placeholder rows."""
        return intervals.strict_intervals(self.events)

    @cached_property
    def current_labels(self) -> DataFrame:
        """The current label snapshot, filtered in the same way as ``events``."""
        return history.transaction_events(self.sources["current_labels"])

    @cached_property
    def label_matches(self) -> DataFrame:
        """Strict lifecycles with their stable label ids, for results that are unaffected by duplicate matches."""
        return attribution.match_live_labels(self.strict_intervals, self.current_labels)

    @cached_property
    def routes(self) -> DataFrame:
        """Routes that map transactions to movements."""
        return routes.build_movement_routes(
            self.sources["action_steps"], self.sources["direct_debits"]
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Routes joined to eligible movements and their attributes."""
        self.sources.open("action_steps", "direct_debits", "movements")
        return routes.join_routes_to_payments(self.routes, self.sources["movements"])

    def payments_of(self, transactions: DataFrame) -> DataFrame:
        """Return ``payments`` prefiltered to a stored table's transactions to reduce shuffle, with a few false positives."""
        self.sources.open("action_steps", "direct_debits", "movements")
        action_steps, direct_debits, movements = (
            self.sources[name]
            for name in ("action_steps", "direct_debits", "movements")
        )
        candidate_routes = stage_if_large(
            routes.build_movement_routes(
                action_steps, direct_debits, routes.with_route_key(transactions)
            )
        )
        return routes.join_routes_to_payments(
            candidate_routes,
            bloom_prefilter(movements, candidate_routes, ["money_movement_id"]),
        )

    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible movements, with one row per customer payment."""
        return routes.eligible_movements(self.sources["movements"])

    @cached_property
    def labelled(self) -> DataFrame:
        """Non-fraud intervals joined to their payments."""
        return linking.labelled_movements(self.distinct_intervals, self.payments)

    @cached_property
    def cases(self) -> DataFrame:
        """Case link times, with one row per profile and investigation."""
        self.sources.open("case_subjects", "case_base")
        return linking.case_link_times(
            self.sources["case_subjects"], self.sources["case_base"]
        )

    @cached_property
    def hot_owners(self) -> linking.HotOwners:
        """Skewed owner keys with very many payments or cases, detected on the source tables, where it is cheap."""
        return linking.HotOwners.probe(
            self.sources["movements"], self.sources["case_subjects"]
        )

    def every_link(self, labelled: DataFrame) -> DataFrame:
        """Join labelled payments to every case that was resolved while their label was active."""
        hot_owners = linking.HotOwners.for_listing(
            self.sources["movements"], self.sources["case_subjects"]
        )
        return linking.link_cases(labelled, self.cases, hot_owners)

    @cached_property
    def tallied_links(self) -> DataFrame:
        """Aggregated case links, for results that do not need individual cases."""
        return linking.count_case_links(self.labelled, self.cases, self.hot_owners)

    @cached_property
    def attempted_links(self) -> DataFrame:
        """Aggregated case links, plus labelled payments with no matching case (left join)."""
        return linking.count_case_links(
            self.labelled, self.cases, self.hot_owners, "left"
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table, with one row per payment that counts towards SAR value."""
        return fact.action_fact(self.tallied_links)

    @cached_property
    def strict_labelled(self) -> DataFrame:
        """Non-fraud strict intervals joined to their payments."""
        return linking.labelled_movements(
            fact.with_linking_columns(self.strict_intervals), self.payments
        )

    @cached_property
    def strict_fact(self) -> DataFrame:
        """The fact table built from strict intervals only."""
        return fact.action_fact(
            linking.count_case_links(self.strict_labelled, self.cases, self.hot_owners)
        )
