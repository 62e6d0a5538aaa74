"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from labeltrail.plans import histories, labels, models, quality, value
from labeltrail.plans.lineage import Lineage
from labeltrail.storage.tables import VersionedTable


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "result", ["lenient_intervals", "distinct_intervals", "strict_histories"]
)
def test_reconstruction_scans_and_shuffles_change_log_once(
    spark, supplied, plan_of, result
):
    operators = extract_operators(plan_of(getattr(Lineage(spark, supplied), result)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [operator for operator in operators if "Join" in operator]


def test_materialized_models_have_expected_shuffle_counts(
    spark, supplied, plan_of, monkeypatch
):
    session = spark.newSession()
    exchange_counts = []
    original_replace = VersionedTable.replace
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count_and_replace(table, df, *args):
        exchange_counts.append(extract_operators(plan_of(df)).count("Exchange"))
        return original_replace(table, df, *args)

    monkeypatch.setattr(VersionedTable, "replace", count_and_replace)
    models.investigation_base(session, supplied)
    models.label_evidence(session, supplied)
    assert (exchange_counts[:2], exchange_counts[2:]) == ([1, 16], [1, 2, 4, 2])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, supplied, plan_of):
    plan = plan_of(Lineage(spark, supplied).fact)
    [log_scan] = [
        section for section in plan.split("\n\n") if "change_log.parquet" in section
    ]
    assert "EqualTo(team,AML)" in log_scan and "In(entity_type" in log_scan
    assert "actor" not in log_scan
    assert "md5" not in plan


def test_subject_deduplication_applies_partial_window_limit_before_shuffle(
    spark, supplied, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(Lineage(spark, supplied).cases)
    )


@pytest.mark.parametrize(
    "job",
    [
        histories.lifecycle_case_attribution,
        histories.labels_at_report_date,
        labels.daily_active_labels,
        labels.month_end_labelled_value,
        labels.cross_team_overlap,
        quality.linkage_funnel,
        quality.nearest_case_for_unlinked,
        value.reporting_time_sensitivity,
        value.trailing_profile_value,
    ],
)
def test_range_jobs_avoid_nested_loop_joins_and_python_udfs(
    spark, supplied, plan_of, job
):
    assert not [
        operator
        for operator in extract_operators(plan_of(job(spark, supplied)))
        if re.search("Nested|Cartesian|Python", operator)
    ]
