"""Tests for interval and origin case inference, using handwritten cases and held-out ground truth."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5, pmod

from labeltrail.learning import jobs
from labeltrail.learning.ambiguity import propose_intervals
from labeltrail.learning.origins import rank_origin_cases
from labeltrail.operators.attribution import attribute_cases, recover_label_ids
from labeltrail.operators.history import build_scope_diagnostics
from labeltrail.operators.intervals import lenient_intervals
from labeltrail.plans.histories import lifecycle_case_attribution
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage
from labeltrail.vocabulary import (
    AMBIGUOUS_PARALLEL_UPDATE,
    OTHER_DAYS_ONLY,
    SCOPE_COLUMNS,
    MULTIPLE_SAME_DAY_CASES,
    SINGLE_ACTIVE_LABEL,
)
from tests.builders import OPEN_END_TIME, day, make_source_df, make_history, make_scope
from tests.compare import assert_same_rows


def test_each_evidence_type_resolves_ambiguous_update(spark):
    training_events = [
        event
        for transaction_id in range(40)
        for event in make_history(transaction_id, "I P@1, U R@2")
    ]
    scenarios = {
        "snapshot": "I A@1, I B@2, U C@3",
        "delete": "I A@1, I B@2, U C@3, D B@4",
        "habit": "I P@1, I Q@2, U R@3",
        "no overlap": "I A@1, U B@2, I C@3",
        "no clue": "I A@1, I B@2, U C@3",
    }
    replayed = make_history("replay", "I A@1, U B@2")
    events = [
        event
        for name, history_spec in scenarios.items()
        for event in make_history(name, history_spec)
    ]
    events += training_events + replayed + replayed[:1]
    snapshot = [
        make_scope("snapshot")
        | {"id": 1, "label": "C", "created_at": day(1), "updated_at": day(3)}
    ]
    rows = propose_intervals(
        make_source_df(spark, "change_log", events),
        make_source_df(spark, "current_labels", snapshot),
    ).collect()
    updated_intervals = {
        row.entity_id: row for row in rows if row.interval_end_event_type == "UPDATE"
    }
    assert updated_intervals.pop("no clue").confidence == pytest.approx(0.5)
    expected = {
        "snapshot": "A",
        "delete": "A",
        "habit": "P",
        "no overlap": "A",
        "replay": "A",
    }
    assert {
        name: row.label
        for name, row in updated_intervals.items()
        if row.confidence > 0.95
    } == expected


def test_long_histories_are_resolved_using_all_events(spark):
    count = 3_000
    transient_spec = ", ".join(
        f"I X{n}@{5 + n}, D X{n}@{5.5 + n}" for n in range(count)
    )
    chain_spec = ", ".join(f"U V{n + 1}@{3 + n}" for n in range(count))
    overlapping_spec = ", ".join(
        [
            *(f"I A{n}@{n}" for n in range(count)),
            *(f"U B{n}@{count + n}" for n in range(count)),
        ]
    )
    events = make_history(
        "passing", f"I KEEP@1, I P@2, U Q@3, D Q@4, {transient_spec}"
    ) + make_history("crossing", overlapping_spec)
    events += make_history("chain", f"I KEEP@1, I V0@2, {chain_spec}")
    snapshot = [make_scope("chain") | {"label": "KEEP", "created_at": day(1)}]
    for n in range(count):
        snapshot.append(
            make_scope("crossing")
            | {"label": f"B{n}", "created_at": day(n), "updated_at": day(count + n)}
        )
    rows = propose_intervals(
        make_source_df(spark, "change_log", events),
        make_source_df(spark, "current_labels", snapshot),
    ).collect()
    end_times = {
        (row.entity_id, row.label): row.label_value_active_to
        for row in rows
        if row.confidence > 0.9
    }
    assert all(
        end_times["passing", f"X{n}"] == day(5.5 + n)
        and end_times["chain", f"V{n}"] == day(3 + n)
        for n in range(count)
    )
    assert all(end_times["crossing", f"A{n}"] == day(count + n) for n in range(count))
    assert [row.label_value_active_to for row in rows if row.label == "KEEP"] == [
        OPEN_END_TIME,
        OPEN_END_TIME,
    ]


def test_rare_transition_is_used_among_many_distinct_transitions(spark):
    events = [
        event
        for n in range(2 * 21_000)
        for event in make_history(n, f"I P{n // 2}@1, U R@2")
    ]
    events += make_history("rare", "I A@1, U C@2") + make_history(
        "asked", "I A@1, I B@2, U C@3"
    )
    intervals = propose_intervals(
        stage(make_source_df(spark, "change_log", events)),
        make_source_df(spark, "current_labels", []),
    )
    assert intervals.filter("next_label = 'C'").first().label == "A"


def test_each_start_event_gets_one_valid_end_regardless_of_history_splitting(
    spark, splitting_spark, messy
):
    lineage = Lineage(spark, messy)
    split_lineage = Lineage(splitting_spark, messy)
    rows = propose_intervals(
        lineage.events, lineage.sources["current_labels"]
    ).collect()
    assert_same_rows(
        propose_intervals(
            split_lineage.events, split_lineage.sources["current_labels"]
        ).collect(),
        rows,
    )
    ambiguous_scopes = build_scope_diagnostics(lineage.events).filter(
        col("reconstruction_status") == AMBIGUOUS_PARALLEL_UPDATE
    )
    start_events = (
        lineage.events.join(ambiguous_scopes, list(SCOPE_COLUMNS))
        .filter("event_type IN ('INSERT', 'UPDATE')")
        .collect()
    )
    start_counts = Counter(row.interval_start_event_id for row in rows)
    assert set(start_counts.values()) == {1} and set(start_counts) <= {
        event.id for event in start_events
    }
    for event in start_events:
        is_noop_update = event.event_type == "UPDATE" and any(
            (row.owner_entity_id, row.entity_id, row.label)
            == (event.owner_entity_id, event.entity_id, event.label)
            and row.label_value_active_from
            <= event.created_at
            <= row.label_value_active_to
            for row in rows
        )
        assert event.id in start_counts or is_noop_update
    assert (
        max(
            Counter(
                row.interval_end_event_id
                for row in rows
                if row.label_value_active_to != OPEN_END_TIME
            ).values()
        )
        == 1
    )
    assert all(
        row.label_value_active_from <= row.label_value_active_to
        and 0 <= row.confidence <= 1
        for row in rows
    )


def test_recovers_exact_histories_after_merging_scopes(spark, supplied):
    lineage = Lineage(spark, supplied)
    exact_intervals = stage(
        lineage.strict_intervals.filter(
            col("reconstruction_status") == SINGLE_ACTIVE_LABEL
        )
    )

    def merge_scopes(df):
        merged_keys = {
            "owner_entity_id": lit("1"),
            "entity_id": pmod(F.hash("entity_id"), lit(700)).cast("string"),
        }
        return stage(
            df.join(exact_intervals, list(SCOPE_COLUMNS), "left_semi").withColumns(
                merged_keys
            )
        )

    events = merge_scopes(lineage.events)
    true_ends = {
        row.interval_start_event_id: row.label_value_active_to
        for row in exact_intervals.collect()
    }
    baseline_ends = {
        row.label_start_event_id: row.label_value_active_to
        for row in lenient_intervals(events).collect()
    }
    proposed = propose_intervals(
        events, merge_scopes(lineage.sources["current_labels"])
    ).collect()
    scored = [row for row in proposed if row.interval_start_event_id in true_ends]
    inferred_ends = {
        row.interval_start_event_id: row.label_value_active_to for row in scored
    }
    accuracy, baseline_accuracy = (
        np.mean([ends.get(key) == true_ends[key] for key in inferred_ends])
        for ends in (inferred_ends, baseline_ends)
    )
    assert len(scored) > 2_000
    assert accuracy > max(0.9, baseline_accuracy + 0.05)
    assert np.mean([row.confidence for row in scored]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_ranks_all_candidate_cases_for_lifecycles_with_unresolved_origin(
    either_spark, messy
):
    rankings = defaultdict(list)
    for row in (
        jobs.origin_case_ranking(either_spark, messy).orderBy("origin_rank").collect()
    ):
        rankings[row.label_lifecycle_key, row.case_attribution_status].append(row)
    expected = [
        (row.label_lifecycle_key, row.case_attribution_status, row.retained_case_ids)
        for row in lifecycle_case_attribution(either_spark, messy).collect()
        if row.case_attribution_status in (MULTIPLE_SAME_DAY_CASES, OTHER_DAYS_ONLY)
        and row.retained_case_ids
    ]
    assert_same_rows(
        [
            (*key, sorted(row.dd_case_id for row in rows))
            for key, rows in rankings.items()
        ],
        expected,
    )
    for rows in rankings.values():
        probabilities = [row.origin_probability for row in rows]
        assert [row.origin_rank for row in rows] == list(range(1, len(rows) + 1))
        assert (
            probabilities == sorted(probabilities, reverse=True)
            and 0 < sum(probabilities) < 1
        )


def test_recovers_known_origins_with_same_day_decoy(spark, supplied):
    lineage = Lineage(spark, supplied)
    bridge = lineage.sources["case_bridge"]
    label_ids = stage(
        recover_label_ids(lineage.strict_intervals, lineage.sources["current_labels"])
    )
    known_origins = attribute_cases(label_ids, bridge).filter(
        "candidate_origin_case_id IS NOT NULL"
    )
    held_out = stage(
        label_ids.join(known_origins, "label_lifecycle_key").filter(
            "label_lifecycle_key < '4'"
        )
    )
    # Associate synthetic cases with a quarter of the known-origin labels, at a different time on the same day.
    decoys = held_out.selectExpr(
        "-label_id AS id",
        "label_id",
        "-label_id AS dd_case_id",
        "to_date(lifecycle_created_at)::TIMESTAMP_NTZ + pmod(hash(label_id), 86400) * INTERVAL 1 SECOND AS created_at",
    )
    ranked = rank_origin_cases(
        label_ids, bridge.unionByName(decoys, allowMissingColumns=True)
    )
    top_ranked = ranked.filter("origin_rank = 1").join(held_out, "label_lifecycle_key")
    is_correct = [
        row.dd_case_id == row.candidate_origin_case_id for row in top_ranked.collect()
    ]
    assert len(is_correct) > 200
    assert np.mean(is_correct) > 0.8


def test_recovers_known_origins_with_delayed_associations(spark, supplied):
    lineage = Lineage(spark, supplied)
    bridge = lineage.sources["case_bridge"]
    label_ids = stage(
        recover_label_ids(lineage.strict_intervals, lineage.sources["current_labels"])
    )
    holdout_filter = (
        "candidate_origin_case_id IS NOT NULL AND retained_case_association_count > 1"
    )
    held_out = stage(
        label_ids.join(
            attribute_cases(label_ids, bridge).filter(holdout_filter),
            "label_lifecycle_key",
        )
    )
    delays = held_out.selectExpr(
        "label_id", "candidate_origin_case_id AS dd_case_id", "INTERVAL 2 DAYS AS delay"
    )
    delayed_bridge = bridge.join(
        delays.distinct(), ["label_id", "dd_case_id"], "left"
    ).withColumn("created_at", col("created_at") + coalesce("delay", lit(timedelta(0))))
    ranked = rank_origin_cases(label_ids, delayed_bridge).filter(
        col("case_attribution_status") == OTHER_DAYS_ONLY
    )
    top_ranked = ranked.filter("origin_rank = 1").join(held_out, "label_lifecycle_key")
    is_correct = [
        row.dd_case_id == row.candidate_origin_case_id for row in top_ranked.collect()
    ]
    assert len(is_correct) > 100
    assert np.mean(is_correct) > 0.8


def test_smaller_lags_rank_higher_regardless_of_data_volume(spark, supplied):
    lineage = Lineage(spark, supplied)
    label_ids = stage(lineage.label_matches)
    bridge = lineage.sources["case_bridge"]
    rows = rank_origin_cases(label_ids, bridge).orderBy("origin_rank").collect()
    lags_by_group = defaultdict(list)
    for row in rows:
        abs_lag = np.inf if row.lag_seconds is None else abs(row.lag_seconds)
        lags_by_group[row.label_lifecycle_key, row.sibling_origin_count].append(abs_lag)
    assert all(
        lag <= next_lag
        for lags in lags_by_group.values()
        for lag, next_lag in pairwise(lags)
    )
    remapped_label_id = {"label_id": -col("label_id") - 1}
    doubled = rank_origin_cases(
        label_ids.union(
            label_ids.withColumns(
                remapped_label_id | {"label_lifecycle_key": md5("label_lifecycle_key")}
            )
        ),
        bridge.union(
            bridge.withColumns(
                remapped_label_id | {"dd_case_id": -col("dd_case_id") - 1}
            )
        ),
    )
    probabilities = {
        (row.label_lifecycle_key, row.dd_case_id): row.origin_probability
        for row in doubled.collect()
    }
    ratios = [
        probabilities[row.label_lifecycle_key, row.dd_case_id] / row.origin_probability
        for row in rows
    ]
    assert np.quantile(ratios, [0.01, 0.99]) == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    "job", [jobs.ambiguous_history_resolution, jobs.origin_case_ranking]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
