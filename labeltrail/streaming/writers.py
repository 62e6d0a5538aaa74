"""Live table definitions and their micro-batch update logic. Any streaming DataFrame can be used as input."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    to_date,
    unix_date,
    window,
)

from labeltrail.functions.predicates import is_event
from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.functions.text import typology_group
from labeltrail.functions.times import calendar_days_between, epoch_seconds
from labeltrail.operators import intervals
from labeltrail.operators.attribution import filter_not_deleted
from labeltrail.operators.history import classify_histories, transaction_events
from labeltrail.operators.joins import lookup, bloom_prefilter, semi_join
from labeltrail.operators.ranges import merge_periods
from labeltrail.operators.routes import ROUTE_KEY_COLUMNS, entity_number, with_route_key
from labeltrail.sources.loads import LOAD_TIME_COLUMN
from labeltrail.sources.scratch import stage_if_large
from labeltrail.storage import incremental
from labeltrail.storage.fact import FactMaintainer
from labeltrail.storage.journal import Delivery
from labeltrail.storage.tables import KeyedTable
from labeltrail.storage.warehouse import Warehouse
from labeltrail.streaming.live import LiveTable
from labeltrail.vocabulary import (
    DELETE,
    FRAUD_LABEL_GROUP,
    INSERT,
    MAX_LABEL_DELAY_DAYS,
    SCOPE_COLUMNS,
    TEAM,
    UPDATE,
)

ANALYST_ACTOR_TYPE = "EMPLOYEE"
SESSION_GAP = timedelta(minutes=30)
MIN_BURST_INSERTS = 5


def _quarter_hour_bucket(time_col: str) -> Column:
    """Return quarter-hours since the Unix epoch. Bucketing on this means recent events rewrite only recent buckets."""
    return floor(epoch_seconds(col(time_col)) / 900)


def _build_history_live_table(
    table: KeyedTable, log: DataFrame, apply_batch: Callable[[Delivery], None]
) -> LiveTable:
    return LiveTable(
        table,
        with_route_key(transaction_events(log)),
        apply_batch,
        searched_by=incremental.EVENT_NUMBER,
    )


def label_intervals(log: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain lenient intervals. A late event may close, reopen, re-pair or remove stored intervals."""
    table = warehouse.keyed_table(
        "live_label_intervals", intervals.LENIENT_SCOPE_COLUMNS, entity_number()
    )
    return _build_history_live_table(
        table, log, partial(incremental.refresh_intervals, table)
    )


def strict_intervals(log: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain strict intervals, retracting them while their history is unresolved and restoring them once resolved."""
    table = warehouse.keyed_table(
        "live_strict_intervals", SCOPE_COLUMNS, entity_number()
    )
    refresh = partial(
        incremental.refresh_scopes, table, rebuild=intervals.strict_intervals
    )
    return _build_history_live_table(table, log, refresh)


def history_status(log: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain each history's reconstruction status. Late events can invalidate or resolve a history."""
    table = warehouse.keyed_table("live_history_status", SCOPE_COLUMNS, entity_number())

    def classify(events: DataFrame) -> DataFrame:
        histories = classify_histories(events, event_count=count("*"))
        return histories.select(*SCOPE_COLUMNS, "event_count", "reconstruction_status")

    return _build_history_live_table(
        table, log, partial(incremental.refresh_scopes, table, rebuild=classify)
    )


def action_fact(
    log: DataFrame,
    warehouse: Warehouse,
    payments: DataFrame,
    cases: DataFrame,
    state: str = "",
) -> LiveTable:
    """Maintain the SAR-value fact table against static payments and cases.

    Pass their fingerprint as ``state`` to avoid rereading them on restart.
    """
    table = warehouse.keyed_table("live_action_fact", ["money_movement_id"])
    return _build_history_live_table(
        table, log, FactMaintainer(table).against(payments, cases, state).apply
    )


def label_activity(log: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain event counts by type for each team and event date."""
    table = warehouse.keyed_table(
        "live_label_activity", ["event_date", "team"], unix_date("event_date")
    )
    count_exprs = {
        "event_count": count("*"),
        "insert_count": count_if(is_event(INSERT)),
        "update_count": count_if(is_event(UPDATE)),
        "delete_count": count_if(is_event(DELETE)),
    }

    def upsert_counts(delivery: Delivery) -> None:
        daily_counts = delivery.new.groupBy(*table.keys).agg(
            *alias_columns(**count_exprs)
        )
        if not delivery.is_whole:
            combined_counts = union_by_name(
                daily_counts,
                lookup(
                    table.read(),
                    daily_counts.select(*table.keys),
                    table.keys,
                    "left_semi",
                ),
            )
            daily_counts = combined_counts.groupBy(*table.keys).agg(
                *[F.sum(name).alias(name) for name in count_exprs]
            )
        table.apply(delivery.number, daily_counts)

    dated_events = log.filter(col("created_at").isNotNull()).withColumn(
        "event_date", to_date("created_at")
    )
    return LiveTable(
        table,
        dated_events.select("id", LOAD_TIME_COLUMN, *table.keys, "event_type"),
        upsert_counts,
    )


def owner_bursts(
    log: DataFrame, warehouse: Warehouse, min_inserts: int = MIN_BURST_INSERTS
) -> LiveTable:
    """Find one-hour windows, sliding every 15 minutes, in which a customer has at least ``min_inserts`` new labels."""
    keys = ["owner_entity_id", "period_start"]
    table = warehouse.keyed_table(
        "live_owner_bursts", keys, _quarter_hour_bucket("period_start")
    )

    def assign_windows(events: DataFrame) -> DataFrame:
        return events.withColumn(
            "period_start", window("created_at", "1 hour", "15 minutes")["start"]
        )

    def upsert_bursts(delivery: Delivery) -> None:
        events = assign_windows(delivery.new)
        if not delivery.is_whole:
            lookup_hours = delivery.new.select(
                explode(sequence(col("hour") - 1, col("hour") + 1)).alias("hour")
            )
            events = union_by_name(
                events,
                semi_join(
                    assign_windows(delivery.earlier_near(lookup_hours)),
                    events,
                    table.keys,
                ),
            )
        window_counts = events.groupBy(*table.keys).agg(
            *alias_columns(
                insert_count=count("*"),
                first_event_at=F.min("created_at"),
                last_event_at=F.max("created_at"),
            )
        )
        table.apply(
            delivery.number, window_counts.filter(col("insert_count") >= min_inserts)
        )

    inserts = (
        transaction_events(log)
        .filter(is_event(INSERT))
        .select("id", LOAD_TIME_COLUMN, "owner_entity_id", "created_at")
    )
    epoch_hour = floor(epoch_seconds(col("created_at")) / 3600)
    return LiveTable(
        table,
        inserts.dropna().withColumn("hour", epoch_hour),
        upsert_bursts,
        searched_by="hour",
    )


def movement_alerts(
    log: DataFrame, warehouse: Warehouse, routes: DataFrame, eligible: DataFrame
) -> LiveTable:
    """Emit one alert per new non-fraud label and matching payment, using static routes and payments."""
    table = warehouse.append_table("live_movement_alerts")
    payments = Warehouse(warehouse.spark).keyed_table("payments", ROUTE_KEY_COLUMNS)
    payments.replace(
        routes.withColumn("money_movement_id", col("money_movement_id").cast("string"))
        .join(eligible, "money_movement_id")
        .select(
            *ROUTE_KEY_COLUMNS,
            "money_movement_id",
            "profile_id",
            "action_amount_gbp",
            "action_completed_at_timestamp"
        )
    )
    delay_days = calendar_days_between("action_completed_at_timestamp", "created_at")
    alert_columns = [
        col("id").alias("event_id"),
        "money_movement_id",
        "label",
        "profile_id",
        "action_amount_gbp",
        *alias_columns(
            action_to_label_days=delay_days,
            within_90_days=delay_days <= MAX_LABEL_DELAY_DAYS,
        ),
    ]

    def append_alerts(delivery: Delivery) -> None:
        candidate_payments = bloom_prefilter(
            payments.near(delivery.new), delivery.new, ROUTE_KEY_COLUMNS
        )
        table.append(
            delivery.number,
            delivery.new.join(candidate_payments, ROUTE_KEY_COLUMNS).select(
                *alert_columns
            ),
        )

    labels = transaction_events(log).filter(
        is_event(INSERT) & ~typology_group().eqNullSafe(FRAUD_LABEL_GROUP)
    )
    required_columns = (
        "id",
        LOAD_TIME_COLUMN,
        *ROUTE_KEY_COLUMNS,
        "label",
        "created_at",
    )
    return LiveTable(
        table, with_route_key(labels).select(*required_columns), append_alerts
    )


def same_day_cases(
    labels: DataFrame, associations: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Join labels to their case associations created on the same day, regardless of arrival order."""
    table = warehouse.append_table("live_same_day_cases")
    join_keys = ["label_id", "day"]
    day = to_date("created_at").alias("day")
    label_rows = (
        filter_not_deleted(labels)
        .filter(col("team") == TEAM)
        .select(
            day,
            "label",
            *alias_columns(label_id=col("id"), label_created_at=col("created_at"))
        )
    )
    association_rows = (
        filter_not_deleted(associations)
        .filter(col("dd_case_id").isNotNull())
        .select(
            day,
            "label_id",
            "dd_case_id",
            *alias_columns(association_id=col("id"), associated_at=col("created_at"))
        )
    )

    def join_associations(
        label_side: DataFrame, association_side: DataFrame
    ) -> DataFrame:
        is_label = isnull("association_id")
        return (
            association_side.filter(~is_label)
            .select(*association_rows.columns)
            .join(label_side.filter(is_label).select(*label_rows.columns), join_keys)
            .select(
                "association_id",
                "label_id",
                "label",
                "label_created_at",
                "dd_case_id",
                "associated_at",
            )
        )

    def append_matches(delivery: Delivery) -> None:
        new_rows = delivery.new
        prior_rows = (
            new_rows.limit(0)
            if delivery.is_whole
            else stage_if_large(delivery.earlier(new_rows, join_keys))
        )
        table.append(
            delivery.number,
            union_by_name(
                join_associations(union_by_name(new_rows, prior_rows), new_rows),
                join_associations(new_rows, prior_rows),
            ),
        )

    combined_stream = union_by_name(label_rows, association_rows).dropna(
        subset=join_keys
    )
    return LiveTable(
        table, combined_stream, append_matches, searched_by="label_id", has_copies=False
    )


def actor_sessions(
    log: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> LiveTable:
    """Sessionize each analyst's events, starting a new session after inactivity longer than ``gap``.

    Each new event is treated as a single-event session and merged with nearby stored sessions,
    so a late event can merge two sessions into one.
    """
    table = warehouse.keyed_table(
        "live_actor_sessions",
        ["actor", "first_event_at"],
        _quarter_hour_bucket("first_event_at"),
    )
    event_time = col("created_at")
    max_gap = lit(gap)
    count_exprs = {"event_count": lit(1), "delete_count": is_event(DELETE).cast("int")}

    def merge_sessions(delivery: Delivery) -> None:
        partial_sessions = delivery.new.select(
            "actor",
            *alias_columns(
                first_event_at=event_time, last_event_at=event_time, **count_exprs
            )
        )
        nearby_sessions = None
        if not delivery.is_whole:
            time_bounds = delivery.new.groupBy("actor").agg(
                *alias_columns(
                    since=F.min(event_time) - max_gap, until=F.max(event_time) + max_gap
                )
            )
            overlaps_bounds = (col("last_event_at") >= col("since")) & (
                col("first_event_at") <= col("until")
            )
            nearby_sessions = stage_if_large(
                lookup(table.read(), time_bounds, ["actor"])
                .filter(overlaps_bounds)
                .select(*partial_sessions.columns)
            )
            partial_sessions = union_by_name(partial_sessions, nearby_sessions)
        sum_exprs = {name: F.sum(name) for name in count_exprs}
        sessions = merge_periods(
            partial_sessions,
            ["actor"],
            ("first_event_at", "last_event_at"),
            gap,
            **sum_exprs
        )
        table.apply(
            delivery.number,
            sessions.toDF(*partial_sessions.columns),
            cleared=nearby_sessions,
        )

    events = log.filter(col("actor_type") == ANALYST_ACTOR_TYPE).select(
        "id", LOAD_TIME_COLUMN, "actor", "created_at", "event_type"
    )
    return LiveTable(
        table, events.dropna(subset=["actor", "created_at"]), merge_sessions
    )
