"""Reports on labels over time: point-in-time snapshots, durations and transitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    least,
    lit,
    median,
    product,
    sequence,
    to_date,
    when,
)

from labeltrail.functions.money import safe_divide, sum_amount
from labeltrail.functions.predicates import is_active_at
from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.functions.text import parse_canonical_long, typology_group
from labeltrail.functions.times import (
    calendar_days_between,
    day_start,
    month_start,
    open_end_timestamp,
)
from labeltrail.operators.joins import lookup
from labeltrail.operators.linking import (
    ACTIVE_PERIOD_COLUMNS,
    HotOwners,
    filter_externally_reported,
    link_cases,
)
from labeltrail.operators.ranges import sum_overlapping_date_spans
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import INSERT, SCOPE_COLUMNS

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
REVERSAL_WINDOW = timedelta(days=7)


def labels_as_of(intervals: DataFrame, as_of: Column) -> DataFrame:
    """Return the intervals active at ``as_of``, which may be a literal or a per-row timestamp."""
    return intervals.filter(is_active_at(as_of))


def with_owner_profile(df: DataFrame) -> DataFrame:
    """Add the label's owner as the numeric ``transaction_profile_id``, the join key for cases."""
    return df.withColumn(
        "transaction_profile_id", parse_canonical_long(col("owner_entity_id"))
    )


def get_labels_at_report_date(
    intervals: DataFrame, cases: DataFrame, hot_owners: HotOwners = HotOwners()
) -> DataFrame:
    """Return, for each filed report, the labels active on the subject's transactions at the start of the report date."""
    reports = filter_externally_reported(cases).withColumn(
        "case_link_timestamp", day_start("external_report_date")
    )
    return link_cases(with_owner_profile(intervals), reports, hot_owners).select(
        col("transaction_profile_id").alias("profile_id"),
        "case_id_inv",
        "external_report_date",
        "label_lifecycle_key",
        "entity_id",
        "entity_type",
        "label",
        "label_value_active_from",
    )


def _latest_event_time(event_log: DataFrame) -> Column:
    return event_log.select(F.max("created_at")).scalar()


def count_daily_active_labels(intervals: DataFrame, event_log: DataFrame) -> DataFrame:
    """Count active labels and their distinct owners at each midnight, up to the last day of the event log.

    Only change points are shuffled. Date ranges are exploded into days last, once per typology group.
    """
    first_day, stop_day = (
        date_add(to_date(col(bound) - lit(TIMESTAMP_RESOLUTION)), 1)
        for bound in ACTIVE_PERIOD_COLUMNS
    )
    spans = intervals.filter(first_day < stop_day).select(
        "owner_entity_id",
        *alias_columns(
            typology_group=typology_group(), first_day=first_day, stop_day=stop_day
        )
    )
    active_count = col("active_count")
    per_owner = sum_overlapping_date_spans(
        spans, ["typology_group", "owner_entity_id"], active_count=lit(1)
    ).filter(active_count > 0)
    per_group = sum_overlapping_date_spans(
        per_owner, ["typology_group"], active_count=active_count, owner_count=lit(1)
    )
    last_day = least(date_sub("stop_day", 1), to_date(_latest_event_time(event_log)))
    return (
        per_group.withColumn("last_day", last_day)
        .filter((active_count > 0) & (col("first_day") <= col("last_day")))
        .select(
            explode(sequence("first_day", "last_day")).alias("active_date"),
            "typology_group",
            "active_count",
            "owner_count",
        )
    )


def compute_month_end_value(
    labelled: DataFrame, eligible_payments: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Return the count and value of distinct payments with an active label at the end of each month in the log."""
    first_month, stop_month = (
        month_start(col(bound) - lit(TIMESTAMP_RESOLUTION))
        for bound in ACTIVE_PERIOD_COLUMNS
    )
    spans = labelled.filter(first_month < stop_month).select(
        "money_movement_id", *alias_columns(first_day=first_month, stop_day=stop_month)
    )
    span_totals = (
        sum_overlapping_date_spans(spans, ["money_movement_id"], labels=lit(1))
        .filter(col("labels") > 0)
        .join(eligible_payments, "money_movement_id")
        .groupBy("first_day", "stop_day")
        .agg(*alias_columns(movements=count("*"), value=sum_amount()))
    )
    last_month = least(
        add_months("stop_day", -1), month_start(_latest_event_time(event_log))
    )
    calendar = event_log.select(
        *alias_columns(
            first_day=month_start(F.min("created_at")),
            last_day=month_start(F.max("created_at")),
            movements=lit(0),
            in_calendar=lit(True),
        )
    )
    months = sequence("first_day", "last_day", expr("INTERVAL 1 MONTH"))
    return (
        union_by_name(span_totals.withColumn("last_day", last_month), calendar)
        .filter(col("first_day") <= col("last_day"))
        .withColumn("report_month", explode(months))
        .groupBy("report_month")
        .agg(
            *alias_columns(
                movement_count=F.sum("movements"),
                value_gbp=sum_amount("value"),
                shown=F.max("in_calendar"),
            )
        )
        .filter(col("shown"))
        .drop("shown")
    )


def summarize_label_transitions(intervals: DataFrame) -> DataFrame:
    """Return the count, share and median days to transition for each label-to-label change within a lifecycle."""
    transitions = intervals.filter(col("is_relabelled")).select(
        *alias_columns(
            from_label=col("label"),
            to_label=col("next_label"),
            days=calendar_days_between(*ACTIVE_PERIOD_COLUMNS),
        )
    )
    # The exact median stores one count per distinct duration in days, so the date range bounds its memory use.
    pair_stats = stage(
        transitions.groupBy("from_label", "to_label").agg(
            *alias_columns(transition_count=count("*"), median_days=median("days"))
        )
    )
    from_label_totals = pair_stats.groupBy("from_label").agg(
        F.sum("transition_count").alias("departures")
    )
    return lookup(pair_stats, from_label_totals, ["from_label"]).select(
        "from_label",
        "to_label",
        "transition_count",
        safe_divide(col("transition_count"), col("departures")).alias("share_of_from"),
        "median_days",
    )


def estimate_label_survival(intervals: DataFrame, event_log: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of labels, grouped by their initial typology group.

    Labels that are still active are right-censored at the last event in the log.
    """
    first_label = F.max(when(col("interval_start_event_type") == INSERT, col("label")))
    lifecycles = (
        intervals.filter(col("origin_event_type") == INSERT)
        .groupBy("lifecycle_created_at", *SCOPE_COLUMNS, "lifecycle_number")
        .agg(
            *alias_columns(
                typology_group=typology_group(first_label),
                ended_at=F.max("label_value_active_to"),
            )
        )
    )
    is_removed = col("ended_at") != open_end_timestamp()
    last_observed_at = when(is_removed, col("ended_at")).otherwise(
        _latest_event_time(event_log)
    )
    duration_counts = (
        lifecycles.withColumn(
            "duration_days",
            calendar_days_between("lifecycle_created_at", last_observed_at),
        )
        .filter(col("duration_days") >= 0)
        .groupBy("typology_group", "duration_days")
        .agg(*alias_columns(removed_count=count_if(is_removed), exits=count("*")))
    )
    # Each window partition has one row per duration, so the date range bounds its size.
    group_window = Window.partitionBy("typology_group")
    conditional_survival = 1 - col("removed_count") / col("at_risk_count")
    return (
        duration_counts.withColumn(
            "at_risk_count",
            F.sum("exits").over(group_window.orderBy(desc("duration_days"))),
        )
        .filter(col("removed_count") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(group_window.orderBy("duration_days")),
        )
        .drop("exits")
    )


def compute_reversal_rates(
    intervals: DataFrame, window: timedelta = REVERSAL_WINDOW
) -> DataFrame:
    """Compute the share of each actor's distinct lenient intervals that another actor ended within ``window``."""
    actor, (start, end) = col("label_value_started_by"), map(col, ACTIVE_PERIOD_COLUMNS)
    is_reversed = (col("label_value_ended_by") != actor) & end.between(
        start, start + lit(window)
    )
    return (
        intervals.filter(actor.isNotNull() & start.isNotNull())
        .groupBy(actor.alias("actor"))
        .agg(
            *alias_columns(
                started_count=count("*"),
                ended_count=count("label_end_event_id"),
                reversed_count=count_if(is_reversed),
            )
        )
        .withColumn(
            "reversal_rate", safe_divide(col("reversed_count"), col("started_count"))
        )
    )
