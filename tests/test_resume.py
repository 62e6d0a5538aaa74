"""Tests for resuming and rerunning jobs that write tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from labeltrail.plans import models
from labeltrail.storage.warehouse import Warehouse
from tests.builders import make_history, write_sources
from tests.compare import assert_matches_definition
from tests.faults import stopped_at, count_table_writes


def test_full_rebuild_resumes_from_first_incomplete_job(spark, messy, tmp_path):
    with stopped_at("action_fact", 1):
        models.rebuild_all_models(spark, messy, tmp_path)
    assert_matches_definition(
        models.rebuild_all_models(spark, messy, tmp_path), "rebuild_all_models", messy
    )
    assert {
        name for name, count in count_table_writes(tmp_path).items() if count != 1
    } == {"action_fact"}
    for name in ("action_fact", "value_comparison", "sample_validation_report"):
        assert_matches_definition(
            Warehouse(spark, tmp_path).table(name).read(), name, messy
        )


def test_downstream_models_read_materialized_upstream_tables(
    spark, messy, empty, tmp_path
):
    models.investigation_base(spark, messy, tmp_path)
    assert_matches_definition(
        models.action_fact(spark, empty, tmp_path), "action_fact", messy
    )
    for name in ("label_intervals", "investigation_base"):
        assert (
            dict(Warehouse(spark, tmp_path).table(name).read().dtypes)[
                "label_value_active_to"
            ]
            == "timestamp_ntz"
        )


def test_label_evidence_reuses_completed_stages(spark, messy, tmp_path):
    with stopped_at("lifecycle_case_attribution", 1):
        models.label_evidence(spark, messy, tmp_path)
    assert_matches_definition(
        models.label_evidence(spark, messy, tmp_path), "label_evidence", messy
    )
    assert_matches_definition(
        models.validation_report(spark, messy, tmp_path), "validation_report", messy
    )
    assert {
        name for name, count in count_table_writes(tmp_path).items() if count != 1
    } == {"lifecycle_case_attribution"}


def test_resumed_run_detects_source_change_with_same_file_size(spark, tmp_path):
    [event] = make_history(1, "I TAX.X@1")
    source = write_sources(tmp_path / "source", change_log=[event])
    with stopped_at("label_evidence", 1):
        models.label_evidence(spark, source, tmp_path / "target")
    log_path = tmp_path / "source" / "change_log.parquet"
    log_path.write_bytes(log_path.read_bytes().replace(b"TAX.X", b"TAX.Y"))
    assert (
        models.label_evidence(spark, source, tmp_path / "target").first().label
        == "TAX.Y"
    )
