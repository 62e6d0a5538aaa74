"""Link reconstructed lifecycles to their persistent label ids and attribute them to their origin cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lag,
    row_number,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from labeltrail.functions.predicates import is_open, is_unresolved
from labeltrail.functions.rows import alias_columns, nulls_last_sort_fields
from labeltrail.functions.times import open_end_timestamp
from labeltrail.operators.intervals import filter_resolved_intervals
from labeltrail.operators.joins import (
    skew_aware_left_join,
    lookup,
    bloom_prefilter,
    repartition_for_lookup,
)
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import (
    HISTORY_UNRESOLVED,
    INSERT,
    NO_ASSOCIATION,
    NO_LABEL_ID,
    ORIGIN_NOT_OBSERVED,
    OTHER_DAYS_ONLY,
    SCOPE_COLUMNS,
    MULTIPLE_SAME_DAY_CASES,
    UNIQUE_ORIGIN,
)

LIFECYCLE_KEY = ["label_lifecycle_key"]
CASE_COLUMNS = (
    "retained_case_association_count",
    "retained_case_ids",
    "earliest_retained_case_association_id",
    "earliest_retained_case_bridge_date",
    "same_day_case_count",
    "candidate_origin_case_id",
    "case_attribution_status",
)
EVIDENCE_COLUMNS = (
    "label_lifecycle_key",
    "label_value_interval_key",
    "label_id",
    *SCOPE_COLUMNS,
    "label",
    "interval_started_by",
    "interval_start_actor_type",
    "interval_start_event_type",
    "interval_start_event_id",
    "label_value_active_from",
    "label_value_active_to",
    "is_currently_active",
    "reconstruction_status",
    *CASE_COLUMNS,
)


def filter_not_deleted(
    snapshot: DataFrame, deleted_at_column: str = "_sdc_deleted_at"
) -> DataFrame:
    """The rows of a snapshot table that have not been soft-deleted."""
    return snapshot.filter(col(deleted_at_column).isNull())


def match_live_labels(intervals: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Left join each lifecycle's open or last interval to the ``label_id`` of every matching non-deleted label.

    The log has no label ids, so labels are matched on scope and value. This only works for open
    intervals: the id of a removed label cannot be recovered.
    """
    join_keys = [*SCOPE_COLUMNS, "label", "label_value_active_to"]
    live_labels = (
        filter_not_deleted(current_labels)
        .filter(col("label").isNotNull())
        .withColumn("label_value_active_to", open_end_timestamp())
    )
    candidates = intervals.filter(is_open() | ~col("is_relabelled"))
    return skew_aware_left_join(
        candidates,
        live_labels.select(*join_keys, col("id").alias("label_id")),
        join_keys,
        probe=live_labels,
    )


def recover_label_ids(intervals: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Return one row per lifecycle and matching snapshot label id, with a null id if there is no match.

    ``intervals`` is read twice, so stage it first if it is expensive to compute.
    """
    label_id = col("label_id")
    matches = match_live_labels(intervals, current_labels)
    columns = (*LIFECYCLE_KEY, label_id, "lifecycle_created_at", "origin_event_type")
    # Duplicate matches require multiple open intervals in a lifecycle, which only an UPDATE at the open-end timestamp can cause.
    if intervals.filter(
        col("label_value_active_from") == open_end_timestamp()
    ).isEmpty():
        return matches.select(*columns)
    may_be_duplicate = col("is_relabelled") | (
        col("label_value_active_from") >= open_end_timestamp()
    )
    dedup_window = Window.partitionBy(*LIFECYCLE_KEY, "_own_id").orderBy(
        label_id.asc_nulls_last()
    )
    is_first_occurrence = (row_number().over(dedup_window) == 1) | (
        label_id != lag(label_id).over(dedup_window)
    )
    return (
        matches.withColumn("_own_id", when(~may_be_duplicate, label_id))
        .withColumn("_is_new", is_first_occurrence)
        .filter("_is_new")
        .select(*columns)
    )


def collect_label_ids() -> Column:
    """Return an aggregate expression that collects a lifecycle's distinct ids as ``label_ids``."""
    return collect_set("label_id").alias("label_ids")


def _join_case_associations(label_ids: DataFrame, case_bridge: DataFrame) -> DataFrame:
    """Left join each label id to its non-deleted case associations, keeping the earliest per case and day."""
    sort_key = struct(
        *nulls_last_sort_fields("created_at", "_sdc_extracted_at"), "id", "dd_case_id"
    )
    live_associations = filter_not_deleted(case_bridge).filter(
        col("label_id").isNotNull()
    )
    by_case_and_day = live_associations.groupBy(
        "label_id", "dd_case_id", to_date("created_at").alias("day")
    )
    earliest_associations = by_case_and_day.agg(F.min(sort_key).alias("association"))
    return skew_aware_left_join(
        label_ids,
        earliest_associations,
        ["label_id"],
        probe=live_associations,
        scatter_nulls_by=LIFECYCLE_KEY,
    )


def attribute_cases(label_ids: DataFrame, case_bridge: DataFrame) -> DataFrame:
    """Return one row per lifecycle, with its ``label_ids`` and its case associations summarised in ``CASE_COLUMNS``.

    A case is the candidate origin only if the INSERT was observed and it is the only case associated
    with the label on that day. Only the ids and cases published in the evidence table are collected
    per lifecycle, and partial aggregation deduplicates them before the shuffle.
    """
    case_id = col("dd_case_id")
    first_association = col("first_association")
    is_origin_observed = col("origin_event_type") == INSERT
    is_same_day = is_origin_observed & (col("day") == to_date("lifecycle_created_at"))
    case_entry = struct(case_id, is_same_day.eqNullSafe(True).alias("same_day"))
    lifecycles = (
        _join_case_associations(label_ids, case_bridge)
        .groupBy(LIFECYCLE_KEY)
        .agg(
            *alias_columns(
                has_id=count("label_id") > 0,
                origin_observed=bool_or(is_origin_observed),
                first_association=F.min("association"),
                cases=collect_set(when(case_id.isNotNull(), case_entry)),
            ),
            collect_label_ids(),
        )
    )
    retained_case_ids = sort_array(array_distinct("cases.dd_case_id"))
    same_day_case_ids = F.filter("cases", lambda entry: entry["same_day"])["dd_case_id"]
    same_day_count = size(same_day_case_ids).cast("bigint")
    summary_columns = {
        "retained_case_association_count": size(retained_case_ids).cast("bigint"),
        "retained_case_ids": retained_case_ids,
        "earliest_retained_case_association_id": first_association["dd_case_id"],
        "earliest_retained_case_bridge_date": first_association["created_at"],
        "same_day_case_count": same_day_count,
        "candidate_origin_case_id": when(
            same_day_count == 1, array_min(same_day_case_ids)
        ),
    }
    return lifecycles.select(
        "label_lifecycle_key",
        *[
            when(first_association.isNotNull(), column).alias(name)
            for name, column in summary_columns.items()
        ],
        _attribution_status(same_day_count).alias("case_attribution_status"),
        "label_ids",
    )


def _attribution_status(same_day_count: Column) -> Column:
    return (
        when(~col("has_id"), NO_LABEL_ID)
        .when(~col("origin_observed"), ORIGIN_NOT_OBSERVED)
        .when(col("first_association").isNull(), NO_ASSOCIATION)
        .when(same_day_count == 1, UNIQUE_ORIGIN)
        .when(same_day_count > 1, MULTIPLE_SAME_DAY_CASES)
        .otherwise(OTHER_DAYS_ONLY)
    )


def enrich_intervals(histories: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Join each lifecycle's ``label_ids`` and other columns onto its intervals, and flag the active intervals.

    For a lifecycle with k ids, the published table contains each interval k times per id. This
    fan-out is preserved deliberately so that the audits can report the duplicate rows.
    ``histories`` is read twice if it is large.
    """
    histories = repartition_for_lookup(histories, LIFECYCLE_KEY)
    return (
        lookup(
            histories, lifecycles.filter(size("label_ids") > 0), LIFECYCLE_KEY, "left"
        )
        .withColumn("label_id", explode_outer("label_ids"))
        .withColumn("label_ids", explode_outer("label_ids"))
        .withColumn("is_currently_active", col("label_id").isNotNull() & is_open())
        .drop("label_ids")
    )


def assemble_evidence(histories: DataFrame, attribution: DataFrame) -> DataFrame:
    """Build the evidence table from histories and attribution. Cases are pre-aggregated, so they cause no fan-out."""
    fallback_status = when(is_unresolved(), HISTORY_UNRESOLVED).otherwise(NO_LABEL_ID)
    return (
        enrich_intervals(histories, attribution)
        .withColumn(
            "case_attribution_status",
            coalesce("case_attribution_status", fallback_status),
        )
        .select(*EVIDENCE_COLUMNS)
    )


def label_evidence(
    histories: DataFrame, current_labels: DataFrame, case_bridge: DataFrame
) -> DataFrame:
    """Enrich strict histories with label ids and origin cases. ``histories`` is read more than once.

    When ``histories`` is a small subset, both snapshots are prefiltered to avoid shuffling unrelated rows.
    """
    label_ids = stage(
        recover_label_ids(
            filter_resolved_intervals(histories),
            bloom_prefilter(current_labels, histories, SCOPE_COLUMNS),
        )
    )
    attribution = attribute_cases(
        label_ids, bloom_prefilter(case_bridge, label_ids, ["label_id"])
    )
    return assemble_evidence(histories, attribution)
