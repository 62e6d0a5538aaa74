"""Infer likely intervals for histories in which an UPDATE does not identify which of several labels it changed.

Interval starts and ends are matched in successive passes, strongest evidence first: the label value on
a DELETE, the label's last-modified time in the snapshot, transition rates learned from unambiguous
histories, and finally recency. Each pass scans all unmatched boundaries in the history, so a history
of any length is resolved as a whole, in linear time and distributed across tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    struct,
    when,
)

from labeltrail.functions.predicates import is_event
from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.functions.times import open_end_timestamp
from labeltrail.operators import scans
from labeltrail.operators.history import (
    attach_scope_status,
    get_full_history,
    apply_per_scope,
)
from labeltrail.operators.joins import lookup
from labeltrail.operators.scans import Scan, by_group
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import (
    AMBIGUOUS_PARALLEL_UPDATE,
    DELETE,
    INSERT,
    SCOPE_COLUMNS,
    SINGLE_ACTIVE_LABEL,
    TRANSACTION_COLUMNS,
    UPDATE,
)

# Prior probability of a transition not seen in unambiguous histories, and the prior's weight as an interval pseudo-count.
RARE_CHANGE_RATE = 0.002
PRIOR_INTERVALS = 100

# Assumed error rate of the event log and snapshot, even when they allow only one match.
EVIDENCE_ERROR_RATE = 0.02

# Snapshot status of a start event: the last change to a live label, the last change to a soft-deleted one, or absent.
LIVE, SOFT_DELETED, ABSENT = range(3)

# No interval spans a point with no active labels, so those points split a history into independent periods.
_PERIOD_KEYS = (*TRANSACTION_COLUMNS, "period")


def learn_change_rates(classified_df: DataFrame) -> DataFrame:
    """Estimate the smoothed transition ``rate`` from each ``label`` to each ``next_value`` in single-label histories."""
    single_label_df = classified_df.filter(
        col("reconstruction_status") == SINGLE_ACTIVE_LABEL
    )
    transitions_df = single_label_df.filter(is_event(UPDATE)).select(
        *alias_columns(label=col("previous_label"), next_value=col("label"))
    )
    start_counts_df = (
        single_label_df.filter(is_event(INSERT) | is_event(UPDATE))
        .groupBy("label")
        .agg(count("*").alias("starts"))
    )
    rate = (col("count") + PRIOR_INTERVALS * RARE_CHANGE_RATE) / (
        col("starts") + PRIOR_INTERVALS
    )
    counts_df = lookup(
        transitions_df.groupBy("label", "next_value").count(),
        start_counts_df,
        ["label"],
    )
    return counts_df.select("label", "next_value", rate.alias("rate"))


def _add_snapshot_evidence(events_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Add each event's snapshot status (``seen``) and, for an INSERT, its label's ``last_update`` time."""
    changed_at = coalesce("updated_at", "created_at")
    last_changes_df = snapshot_df.groupBy(
        *TRANSACTION_COLUMNS, "label", changed_at.alias("created_at")
    ).agg(
        F.min(when(isnull("_sdc_deleted_at"), LIVE).otherwise(SOFT_DELETED)).alias(
            "seen"
        )
    )
    # Labels created at the same timestamp are indistinguishable, so they provide no evidence.
    creations_df = snapshot_df.groupBy(
        *TRANSACTION_COLUMNS, "created_at", lit(INSERT).alias("event_type")
    ).agg(when(count("*") == 1, F.max("updated_at")).alias("last_update"))
    with_status_df = lookup(
        events_df,
        last_changes_df,
        [*TRANSACTION_COLUMNS, "label", "created_at"],
        "left",
    ).fillna({"seen": ABSENT})
    return lookup(
        with_status_df,
        creations_df,
        [*TRANSACTION_COLUMNS, "created_at", "event_type"],
        "left",
    )


def _build_boundaries(sequenced: DataFrame, scan: Scan) -> DataFrame:
    """Return one row per interval start and end, with ``place`` as the sort key. An UPDATE emits an end, then a start.

    An UPDATE to a value known to be active is treated as a no-op. The existing start for that value
    inherits the UPDATE's position and snapshot evidence.
    """
    active_count = col("active_label_count")
    is_start = is_event(INSERT) | is_event(UPDATE)
    with_update_count_df = scan.running(
        sequenced, updates=scans.count(is_event(UPDATE))
    )
    with_last_set_df = scan.running(
        with_update_count_df,
        within=["label"],
        when_set=scans.Lag(when(is_start, col("updates"))),
    )
    is_noop = is_event(UPDATE) & col("when_set").eqNullSafe(col("updates") - 1)
    is_period_start = is_start & ~is_noop & (active_count == 1)
    with_period_df = scan.running(with_last_set_df, period=scans.count(is_period_start))
    with_run_id_df = scan.running(
        with_period_df, within=["label"], spell=scans.count(~is_noop)
    )
    run_aggs = {
        "shown": scans.running_min(col("seen")),
        "confirmed_at": scans.running_max(col("event_position")),
    }
    with_evidence_df = scan.running(
        with_run_id_df, within=["label", "spell"], backward=True, **run_aggs
    )
    is_end = (is_event(UPDATE) & (active_count > 0)) | (
        is_event(DELETE) & (active_count >= 0)
    )
    boundary_flags = array_compact(array(when(is_end, False), when(is_start, True)))
    is_start_boundary = col("starts")
    return (
        with_evidence_df.filter(~is_noop)
        .withColumn("starts", explode(boundary_flags))
        .select(
            *TRANSACTION_COLUMNS,
            "starts",
            "id",
            "event_type",
            "label",
            "created_at",
            "last_update",
            *alias_columns(
                seen=col("shown"),
                period=col("period")
                - (is_period_start & ~is_start_boundary).cast("int"),
                place=when(is_start_boundary, 2 * col("confirmed_at") + 1).otherwise(
                    2 * col("event_position")
                ),
                confidence=lit(1.0),
            ),
        )
    )


def _end_event_struct() -> Column:
    return struct("place", "id", "event_type", "label", "created_at")


def _pair_with_latest_start(
    rows: DataFrame, scan: Scan, takes_part: Column, lane: Column
) -> DataFrame:
    """Match each end to the latest unmatched start with the same ``lane`` key (LIFO, as in bracket matching).

    Only rows satisfying ``takes_part`` are matched. A start's confidence is scaled by the probability of
    its outcome if every end picked uniformly at random among the open starts with that key.
    """
    is_start = col("starts")
    stack_depth = col("height")
    candidate_count = col("rivals")
    keyed_df = rows.withColumn("lane", when(takes_part, struct(lane.alias("value"))))
    with_depth_df = scan.running(
        keyed_df, within=["lane"], height=scans.total(when(is_start, 1).otherwise(-1))
    )
    with_level_df = scan.running(
        with_depth_df, within=["lane"], floor=scans.running_min(stack_depth).before()
    ).withColumns(
        {
            "level": stack_depth + (~is_start).cast("int"),
            "rivals": when(
                takes_part & ~is_start, stack_depth + 1 - least("floor", lit(0))
            ),
        }
    )
    log_survival_prob = when(
        candidate_count > 1, log1p(-1 / candidate_count)
    ).otherwise(0.0)
    with_survival_df = scan.running(
        with_level_df,
        within=["lane"],
        backward=True,
        escapes=scans.total(log_survival_prob),
    )
    candidate_end = when(
        candidate_count > 0,
        struct(_end_event_struct().alias("end"), "rivals", "escapes"),
    )
    paired_df = scan.running(
        with_survival_df,
        within=["lane", "level"],
        backward=True,
        offer=scans.Lag(candidate_end),
    )
    probability = coalesce(
        exp(col("escapes") - col("offer.escapes")) / col("offer.rivals"), exp("escapes")
    )
    return paired_df.withColumns(
        {"end": col("offer.end"), "is_used": candidate_count > 0, "chance": probability}
    )


def _pair_by_snapshot_time(rows: DataFrame, scan: Scan) -> DataFrame:
    """Match an INSERT to its label's last UPDATE, unless an intervening UPDATE absent from the snapshot may have ended it."""
    is_start = col("starts")
    with_unexplained_df = scan.running(
        rows,
        unexplained=scans.count(is_start & is_event(UPDATE) & (col("seen") == ABSENT)),
    )
    match_time = when(is_start, col("last_update")).when(
        is_event(UPDATE), col("created_at")
    )
    return _pair_with_latest_start(
        with_unexplained_df,
        scan,
        match_time.isNotNull(),
        struct(match_time.alias("time"), "unexplained"),
    )


def _pair_by_change_rate(boundaries: DataFrame, rates: DataFrame) -> DataFrame:
    """Match each UPDATE to the start with the highest transition likelihood, among the starts since the previous end.

    Each start has only one next end, so only one candidate pair is scored per start.
    """
    is_start = col("starts")
    weight = col("weight")
    is_candidate = is_start & (col("seen") != LIVE)

    def add_next_end(rows: DataFrame, scan: Scan) -> DataFrame:
        with_depth_df = scan.running(
            rows,
            height=scans.total(when(is_candidate, 1).when(~is_start, -1).otherwise(0)),
        )
        with_min_depth_df = scan.running(
            with_depth_df, floor=scans.running_min(col("height")).before()
        )
        end_event = _end_event_struct().withField(
            "rivals", col("height") + 1 - least("floor", lit(0))
        )
        return scan.running(
            with_min_depth_df,
            backward=True,
            next_end=scans.running_min(when(~is_start, end_event)),
        )

    def select_best_start(rows: DataFrame, scan: Scan) -> DataFrame:
        best_candidate = F.max(when(weight.isNotNull(), struct("weight", "place")))
        with_stats_df = scan.totals(rows, best=best_candidate, mean_weight=avg(weight))
        # Starts from before the previous end still count as candidates, each at the mean weight.
        normalised_weight = weight / (col("mean_weight") * col("next_end.rivals"))
        has_match = col("best.weight") > RARE_CHANGE_RATE
        is_selected = has_match & (col("place") == col("best.place"))
        probability = coalesce(
            when(is_selected, normalised_weight).when(has_match, 1 - normalised_weight),
            lit(1.0),
        )
        end_event = when(is_selected, col("next_end").dropFields("rivals"))
        return with_stats_df.withColumns(
            {"end": end_event, "is_used": has_match & ~is_start, "chance": probability}
        )

    with_next_end_df = by_group(
        boundaries, _PERIOD_KEYS, ["place"], add_next_end
    ).withColumn("next_value", col("next_end.label"))
    # Upweight labels that the snapshot shows as last modified at or after this UPDATE; downweight those before it.
    timing_factor = when(
        col("last_update") >= col("next_end.created_at"), 1 / EVIDENCE_ERROR_RATE
    ).when(isnotnull("last_update"), EVIDENCE_ERROR_RATE)
    likelihood = coalesce("rate", lit(RARE_CHANGE_RATE)) * coalesce(
        timing_factor, lit(1.0)
    )
    candidates_df = lookup(
        with_next_end_df, rates, ["label", "next_value"], "left"
    ).withColumns(
        {
            "weight": when(
                is_candidate & (col("next_end.event_type") == UPDATE), likelihood
            ),
            "next_place": coalesce("next_end.place", "place"),
        }
    )
    return by_group(
        stage(candidates_df),
        [*TRANSACTION_COLUMNS, "next_place"],
        ["place"],
        select_best_start,
    )


def _build_pairing_steps(rates: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Build the matching passes in priority order.

    Each pass adds a start's matched ``end``, if any, and the probability of that outcome (``chance``),
    and flags matched ends with ``is_used``.
    """

    def per_period(
        transform: Callable[[DataFrame, Scan], DataFrame],
    ) -> Callable[[DataFrame], DataFrame]:
        return partial(by_group, keys=_PERIOD_KEYS, order=["place"], work=transform)

    def build_lifo_step(
        takes_part: Column, lane: Column
    ) -> Callable[[DataFrame], DataFrame]:
        return per_period(
            partial(_pair_with_latest_start, takes_part=takes_part, lane=lane)
        )

    is_start_or_delete = col("starts") | is_event(DELETE)
    is_end_or_not_live = ~col("starts") | (col("seen") != LIVE)
    return [
        build_lifo_step(is_start_or_delete & is_end_or_not_live, col("label")),
        build_lifo_step(is_start_or_delete, col("label")),
        per_period(_pair_by_snapshot_time),
        partial(_pair_by_change_rate, rates=rates),
        build_lifo_step(is_end_or_not_live, lit("")),
        build_lifo_step(lit(True), lit("")),
    ]


def propose_intervals(events_df: DataFrame, current_labels_df: DataFrame) -> DataFrame:
    """Return the most likely value intervals for each ambiguous history, with their start and end events.

    ``confidence`` is the estimated probability of the proposed end, or of the interval being open. Replayed
    events are deduplicated, which alone resolves many histories. Where the log is inconsistent, such as when
    DELETEs account for every value that an UPDATE could have changed, that UPDATE closes no interval.
    """
    required_cols = (
        *SCOPE_COLUMNS,
        "reconstruction_status",
        "event_type",
        "label",
        "previous_label",
    )
    classified_df = stage(
        apply_per_scope(events_df, attach_scope_status).select(*required_cols)
    )
    ambiguous_df = classified_df.filter(
        col("reconstruction_status") == AMBIGUOUS_PARALLEL_UPDATE
    )
    with_evidence_df = _add_snapshot_evidence(
        get_full_history(events_df, ambiguous_df).distinct(),
        get_full_history(current_labels_df, ambiguous_df),
    )
    unmatched_df = stage(apply_per_scope(stage(with_evidence_df), _build_boundaries))
    matched_dfs = []
    for step in _build_pairing_steps(learn_change_rates(classified_df)):
        scored_df = step(unmatched_df).withColumn(
            "confidence", col("confidence") * col("chance")
        )
        step_result_df = stage(
            scored_df.filter(~col("is_used").eqNullSafe(True)).select(
                *unmatched_df.columns, "end"
            )
        )
        matched_dfs.append(step_result_df.filter(isnotnull("end")))
        unmatched_df = step_result_df.filter(isnull("end")).drop("end")
    return union_by_name(*matched_dfs, unmatched_df.filter("starts")).select(
        *TRANSACTION_COLUMNS,
        "label",
        *alias_columns(
            interval_start_event_type=col("event_type"),
            interval_start_event_id=col("id"),
            label_value_active_from=col("created_at"),
            label_value_active_to=coalesce("end.created_at", open_end_timestamp()),
            interval_end_event_type=col("end.event_type"),
            interval_end_event_id=col("end.id"),
            next_label=when(col("end.event_type") == UPDATE, col("end.label")),
            confidence=least("confidence", lit(1 - EVIDENCE_ERROR_RATE)),
        ),
    )
