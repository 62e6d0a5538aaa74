"""Incremental maintenance of the SAR-value fact table at the movement level.

A movement's row depends on its versions, the histories of all transactions that map to it, and its
owners' cases. Each input is stored alongside the fact table and bucketed by its lookup key, so a batch
of label events reads only a few partitions and never scans the payment or case sources.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from labeltrail.functions.rows import union_by_name
from labeltrail.operators.changes import differing_keys
from labeltrail.operators.joins import semi_join
from labeltrail.operators.linking import case_link_times, has_alert_type
from labeltrail.operators.routes import (
    ROUTE_KEY_COLUMNS,
    build_movement_routes,
    join_routes_to_payments,
)
from labeltrail.sources.loads import Load
from labeltrail.sources.reader import Sources
from labeltrail.sources.scratch import discarding_scratch, stage, stage_if_large
from labeltrail.storage.capture import capture_keys
from labeltrail.storage.impact import (
    MOVEMENT,
    PROFILE,
    TRACKED,
    Tables,
    altered_movements,
    altered_owners,
    cases_of,
    fact_from,
    movements_of,
    owners_of,
    payments_of,
)
from labeltrail.storage.journal import Delivery
from labeltrail.storage.tables import KeyedTable

# The published fact table uses all available payments and cases, regardless of their dates.
TRACKED_WITHOUT_TIME = {
    name: tracked._replace(time=None) for name, tracked in TRACKED.items()
}


def _select_supporting_cases(cases: DataFrame) -> DataFrame:
    """Filter to cases that can support a payment, keeping only the columns needed for linking."""
    linkable_cases = cases.filter(has_alert_type() & isnotnull("case_link_timestamp"))
    return linkable_cases.select(
        *PROFILE, "case_id_inv", "case_link_timestamp", "subject_alert_type_enhanced"
    )


def _select_routes(payments: DataFrame) -> DataFrame:
    return payments.select(*ROUTE_KEY_COLUMNS, *MOVEMENT)


def _select_stored_movement_ids(movements: DataFrame) -> DataFrame:
    return movements.select(col(MOVEMENT[0]).cast("string"))


class FactMaintainer:
    """Maintains a persisted SAR-value fact table and its payment, route and case lookup tables."""

    def __init__(self, table: KeyedTable) -> None:
        self._table = table
        self._payments = KeyedTable(table.spark, f"{table.location}_payments", MOVEMENT)
        self._routes = KeyedTable(
            table.spark, f"{table.location}_routes", [*ROUTE_KEY_COLUMNS, *MOVEMENT]
        )
        self._cases = KeyedTable(table.spark, f"{table.location}_cases", PROFILE)

    def against(
        self, payments: DataFrame, cases: DataFrame, state: str = ""
    ) -> "FactMaintainer":
        """Store the payments and cases used by ``apply``, skipping the write if ``state`` is given and unchanged."""

        def refresh_if_stale(lookup_table: KeyedTable, df: DataFrame) -> None:
            if not (
                state
                and (latest_version := lookup_table.latest())
                and latest_version.stamp == state
            ):
                lookup_table.replace(df, state)

        refresh_if_stale(self._payments, payments)
        refresh_if_stale(self._routes, _select_routes(self._payments.read()))
        refresh_if_stale(self._cases, _select_supporting_cases(cases))
        return self

    @discarding_scratch()
    def merge(self, sources: Sources, load: Load, delivery: Delivery) -> None:
        """Apply a load's events, along with any inserted, updated or deleted payment and case rows.

        Every write is versioned by the load number, so an interrupted merge resumes where it stopped.
        """
        corrected_movements = None
        if load.start is None or any(map(load.amends, TRACKED_WITHOUT_TIME)):
            changed_keys = capture_keys(
                self._table, TRACKED_WITHOUT_TIME, sources, load
            )
            tables = {
                name: load.rows_so_far(sources, name, time=None)
                for name in TRACKED_WITHOUT_TIME
            }
            if load.start is None:
                self._take_all(load, tables)
            else:
                changed_movements = self._correct_payments(
                    load,
                    tables,
                    stage(altered_movements(tables, changed_keys).distinct()),
                )
                changed_owners = self._correct_cases(
                    load, tables, altered_owners(tables, changed_keys)
                )
                corrected_movements = stage(
                    union_by_name(
                        changed_movements,
                        _select_stored_movement_ids(
                            movements_of(tables, changed_owners)
                        ),
                    ).distinct()
                )
        self.apply(delivery, corrected_movements)

    @discarding_scratch()
    def apply(
        self, delivery: Delivery, corrected_movements: DataFrame | None = None
    ) -> None:
        """Upsert or delete the fact rows for movements affected by the batch's events or in ``corrected_movements``.

        Other transactions may support the same movement, so their histories are rebuilt as well.
        """
        if self._table.has(delivery.number, delivery.stamp):
            return
        affected_movements = None
        if delivery.is_whole:
            events = delivery.new
            payments = self._payments.read()
            cases = self._cases.read()
        else:
            affected_movements = self._routes.fetch(
                delivery.touched, ROUTE_KEY_COLUMNS
            ).select(MOVEMENT)
            affected_movements = stage(
                affected_movements
                if corrected_movements is None
                else union_by_name(affected_movements, corrected_movements)
            )
            payments = stage(self._payments.fetch(affected_movements, MOVEMENT))
            events = stage_if_large(delivery.so_far(payments, ROUTE_KEY_COLUMNS))
            cases = stage_if_large(self._cases.fetch(owners_of(payments), PROFILE))
        fact_df = fact_from(events, payments, cases)
        self._table.apply(
            delivery.number,
            fact_df,
            affected_movements,
            delivery.stamp,
            delivery.is_whole,
        )

    def _take_all(self, load: Load, tables: Tables) -> None:
        routes = build_movement_routes(tables["action_steps"], tables["direct_debits"])
        cases = case_link_times(tables["case_subjects"], tables["case_base"])
        self._payments.apply(
            load.number,
            join_routes_to_payments(routes, tables["movements"]),
            stamp=load.stamp,
        )
        self._routes.apply(
            load.number, _select_routes(self._payments.read()), stamp=load.stamp
        )
        self._cases.apply(
            load.number, _select_supporting_cases(cases), stamp=load.stamp
        )

    def _correct_payments(
        self, load: Load, tables: Tables, movements: DataFrame
    ) -> DataFrame:
        """Recompute and store the given movements' payments and routes, and return the movements that changed."""
        new_df = stage(payments_of(tables, movements))
        old_df = stage(
            self._payments.fetch(
                _select_stored_movement_ids(movements),
                MOVEMENT,
                through=load.number - 1,
            )
        )
        _apply_correction(
            self._routes, load, _select_routes(old_df), _select_routes(new_df)
        )
        return _apply_correction(self._payments, load, old_df, new_df)

    def _correct_cases(
        self, load: Load, tables: Tables, owners: DataFrame
    ) -> DataFrame:
        """Recompute and store the given profiles' supporting cases, and return the profiles whose cases changed."""
        new_df = _select_supporting_cases(cases_of(tables, owners))
        return _apply_correction(
            self._cases,
            load,
            self._cases.fetch(owners, PROFILE, through=load.number - 1),
            stage(new_df),
        )


def _apply_correction(
    table: KeyedTable, load: Load, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Replace ``old_df`` rows with ``new_df`` rows, rewriting only the keys that changed, and return those keys."""
    changed_keys = stage(differing_keys(old_df, new_df, table.keys))
    if not changed_keys.isEmpty():
        table.apply(
            load.number,
            semi_join(new_df, changed_keys, table.keys),
            changed_keys,
            load.stamp,
        )
    return changed_keys
