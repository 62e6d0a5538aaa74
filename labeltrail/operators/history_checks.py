"""Data quality checks for label histories and the intervals reconstructed from them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    struct,
    to_date,
    when,
)

from labeltrail.functions.predicates import (
    has_complete_scope,
    is_event,
    is_open,
    is_unresolved,
)
from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.functions.text import typology_group
from labeltrail.functions.times import format_timestamp, calendar_days_between
from labeltrail.operators import scans
from labeltrail.operators.attribution import filter_not_deleted
from labeltrail.operators.history import (
    EVENT_ORDER,
    attach_scope_status,
    classify_histories,
    get_full_history,
    apply_per_scope,
)
from labeltrail.operators.intervals import (
    LENIENT_TRANSACTION_COLUMNS,
    pair_leniently,
    pair_strictly,
)
from labeltrail.operators.joins import lookup
from labeltrail.operators.scans import Scan, by_group
from labeltrail.sources.scratch import stage, stage_if_large
from labeltrail.vocabulary import (
    FRAUD_LABEL_GROUP,
    INSERT,
    SCOPE_COLUMNS,
    TRANSACTION_COLUMNS,
    UPDATE,
)

LATE_EVENT_THRESHOLD = timedelta(hours=24)


def find_interval_anomalies(intervals: DataFrame) -> DataFrame:
    """Return one row per start event and anomaly type found in its lenient intervals."""
    start = col("label_value_active_from")
    end = col("label_value_active_to")
    anomaly_counts = {
        "REVERSED": count_if(end < start),
        "EMPTY": count_if(end == start),
        "UNDATED_START": count_if(start.isNull()),
        "UNDATED_END": count_if(col("label_end_event_id").isNotNull() & is_open()),
        "NEVER_CLOSES": count_if(
            isnull("label") | isnull("label_owner_profile_id") | isnull("entity_id")
        ),
        "REPLAYED_START": when(count("*") > 1, count("*")),
    }
    anomalies = explode_rows(
        {"anomaly": name, "interval_count": col(name)} for name in anomaly_counts
    )
    return (
        intervals.groupBy("label_start_event_id", *LENIENT_TRANSACTION_COLUMNS)
        .agg(*alias_columns(**anomaly_counts))
        .select("label_start_event_id", *LENIENT_TRANSACTION_COLUMNS, anomalies)
        .filter(col("interval_count") > 0)
        .select(
            "label_start_event_id",
            "anomaly",
            *LENIENT_TRANSACTION_COLUMNS,
            "interval_count",
        )
    )


def build_unresolved_worklist(events: DataFrame) -> DataFrame:
    """Return each history that cannot be reconstructed, with the first event that made it invalid or ambiguous."""
    position = col("event_position")
    active_count = col("active_label_count")
    event_fault = (
        when(isnull("created_at"), "UNDATED_EVENT")
        .when((position == 1) & (col("event_type") != INSERT), "NO_OPENING_INSERT")
        .when(active_count < 0, "SURPLUS_DELETE")
        .when(is_event(UPDATE) & (active_count == 0), "UPDATE_WITHOUT_LABEL")
    )
    fault = coalesce(event_fault, lit("PARALLEL_AND_UPDATE"))
    fault_details = struct(
        *alias_columns(fault_position=position, fault_event_id=col("id"), fault=fault)
    )
    histories = classify_histories(
        events,
        event_count=count("*"),
        first_faulty=F.min(when(event_fault.isNotNull(), fault_details)),
        first_update=F.min(when(is_event(UPDATE), fault_details)),
        first_overlap=F.min(when(active_count > 1, fault_details)),
    )
    # A history becomes ambiguous at the later of its first UPDATE and its first overlap.
    is_ambiguous = col("first_update").isNotNull() & col("first_overlap").isNotNull()
    first_fault = least(
        "first_faulty", when(is_ambiguous, greatest("first_update", "first_overlap"))
    )
    return histories.filter(is_unresolved()).select(
        *TRANSACTION_COLUMNS,
        "reconstruction_status",
        "event_count",
        *[
            first_fault[name].alias(name)
            for name in ("fault", "fault_event_id", "fault_position")
        ],
    )


def diff_lenient_and_strict(events: DataFrame) -> DataFrame:
    """Return the start events on which the lenient and strict reconstructions differ, with both end times."""
    lenient_end = col("lenient_active_to")
    strict_end = col("strict_active_to")

    def compute_end_times(sequenced: DataFrame, scan: Scan) -> DataFrame:
        classified = attach_scope_status(sequenced, scan)
        return union_by_name(
            *[
                pair_func(classified, scan).select(
                    "id",
                    "reconstruction_status",
                    col("label_value_active_to").alias(end_column),
                )
                for pair_func, end_column in (
                    (pair_leniently, "lenient_active_to"),
                    (pair_strictly, "strict_active_to"),
                )
            ]
        )

    # Strict pairing also emits placeholder rows, which must not be treated as intervals.
    is_interval = ~is_unresolved()
    difference = when(strict_end.isNull(), "LENIENT_ONLY").when(
        lenient_end.isNull(), "STRICT_ONLY"
    )
    return (
        apply_per_scope(events, compute_end_times)
        .groupBy(col("id").alias("start_event_id"), "reconstruction_status")
        .agg(
            *alias_columns(
                lenient_active_to=F.max(lenient_end),
                strict_active_to=F.max(when(is_interval, strict_end)),
            )
        )
        .filter(~lenient_end.eqNullSafe(strict_end))
        .select(
            "start_event_id",
            difference.otherwise("END_DIFFERS").alias("difference"),
            *alias_columns(
                lenient_active_to=format_timestamp(lenient_end),
                strict_active_to=format_timestamp(strict_end),
            ),
            "reconstruction_status",
        )
    )


def detect_snapshot_drift(histories: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Return mismatches between the active labels in the log and the non-deleted labels in the snapshot.

    Both inputs must cover the same team and entity types. Unresolved histories are skipped because
    their current state is unknown. ``histories`` is read twice.
    """
    live_labels = filter_not_deleted(current_labels).filter(has_complete_scope())
    combined_labels = union_by_name(
        histories.filter(is_open()).select(
            *TRANSACTION_COLUMNS, "label", lit(True).alias("from_log")
        ),
        live_labels.select(*TRANSACTION_COLUMNS, "label", lit(False).alias("from_log")),
    )
    log_count = col("open_interval_count")
    snapshot_count = col("live_label_count")
    mismatches = (
        combined_labels.groupBy(*TRANSACTION_COLUMNS, "label")
        .agg(
            *alias_columns(
                open_interval_count=count_if("from_log"),
                live_label_count=count_if(~col("from_log")),
            )
        )
        .filter(log_count != snapshot_count)
    )
    drift = (
        when(snapshot_count == 0, "LOG_ONLY")
        .when(log_count == 0, "SNAPSHOT_ONLY")
        .otherwise("COUNT_DIFFERS")
    )
    unresolved = histories.filter(is_unresolved()).select(*TRANSACTION_COLUMNS)
    return lookup(mismatches, unresolved, TRANSACTION_COLUMNS, "left_anti").withColumn(
        "drift", drift
    )


def count_late_events(events: DataFrame) -> DataFrame:
    """Count late-arriving and out-of-order events per load date."""
    loaded_at = col("_sdc_batched_at")
    created_at = col("created_at")

    def scan_and_deduplicate(df: DataFrame, scan: Scan) -> DataFrame:
        scanned = scan.running(
            df,
            backward=True,
            next_id=scans.Lag(col("id")),
            successors_loaded_at=scans.running_min(loaded_at),
        )
        # Duplicates are adjacent in event order, so this keeps one row per event.
        return scanned.filter(~col("id").eqNullSafe(col("next_id")))

    return (
        by_group(
            events,
            SCOPE_COLUMNS,
            EVENT_ORDER,
            scan_and_deduplicate,
            shuffle_on=TRANSACTION_COLUMNS,
        )
        .groupBy(to_date(loaded_at).alias("load_date"))
        .agg(
            *alias_columns(
                event_count=count("*"),
                undated_count=count_if(created_at.isNull()),
                late_count=count_if(loaded_at - lit(LATE_EVENT_THRESHOLD) > created_at),
                out_of_order_count=count_if(col("successors_loaded_at") < loaded_at),
                max_lag_days=F.max(calendar_days_between(created_at, loaded_at)),
            )
        )
    )


def measure_replay_impact(events: DataFrame) -> DataFrame:
    """Return each history that contains replayed events, with its status before and after deduplication."""
    duplicates = events.groupBy("id", *SCOPE_COLUMNS).count().filter(col("count") > 1)
    histories = stage(get_full_history(events, stage_if_large(duplicates)))
    raw_statuses = classify_histories(histories, row_count=count("*"))
    deduplicated_statuses = classify_histories(
        histories.distinct(), event_count=count("*")
    )
    return raw_statuses.select(
        *TRANSACTION_COLUMNS, "row_count", "reconstruction_status"
    ).join(
        deduplicated_statuses.select(
            *TRANSACTION_COLUMNS,
            "event_count",
            col("reconstruction_status").alias("status_without_copies"),
        ),
        list(TRANSACTION_COLUMNS),
    )


def find_label_spelling_variants(events: DataFrame) -> DataFrame:
    """Find case, whitespace and Unicode variants of more frequent labels, and all misspelt fraud labels.

    The models compare labels exactly, so a variant is reported as a separate typology, and a
    misspelt fraud label counts towards SAR value, even if it is the most frequent spelling.
    """
    stripped_label = regexp_replace("label", r"[\s\x{85}\p{Z}\p{Cf}]", "")
    normalised_label = collate(stripped_label, "UNICODE_CI").alias("reading")
    spellings = (
        events.dropna(subset="label")
        .groupBy("label")
        .agg(count("*").alias("event_count"), normalised_label)
    )
    most_frequent_label = F.min(struct(-col("event_count"), "label"))["label"]
    canonical_spellings = spellings.groupBy("reading").agg(
        *alias_columns(
            usual_label=most_frequent_label, usual_event_count=F.max("event_count")
        )
    )
    bypasses_fraud_rule = (
        collate(typology_group(stripped_label), "UNICODE_CI") == FRAUD_LABEL_GROUP
    ) & (typology_group() != FRAUD_LABEL_GROUP)
    return (
        spellings.join(canonical_spellings, "reading")
        .filter((col("label") != col("usual_label")) | bypasses_fraud_rule)
        .select(
            "label",
            "event_count",
            "usual_label",
            "usual_event_count",
            bypasses_fraud_rule.alias("escapes_fraud_rule"),
        )
    )
