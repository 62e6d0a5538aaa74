"""Tests for the command-line interface."""

import pytest

from labeltrail import cli
from tests.builders import make_history, write_sources


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout and job.__doc__ for name, job in cli.JOBS.items())


def test_options_are_passed_to_job(spark, tmp_path):
    source = write_sources(
        tmp_path / "source",
        change_log=make_history(1, "I A@1, U B@3") + make_history(2, "I C@9"),
    )
    cli.main(
        [
            "labels_as_of",
            source,
            "--at",
            "2026-09-02",
            "--output",
            str(tmp_path / "then"),
        ]
    )
    assert [
        row.label for row in spark.read.parquet(str(tmp_path / "then")).collect()
    ] == ["A"]


def test_grouped_options_are_passed_to_job(spark, tmp_path, capsys):
    source = write_sources(
        tmp_path,
        change_log=make_history("early", "I A@1") + make_history("late", "I A@9"),
    )
    cli.main(
        [
            "sampled_scope_histories",
            source,
            "--sample-buckets",
            "1",
            "--sample-start",
            "2026-09-05",
        ]
    )
    stdout = capsys.readouterr().out
    assert "late" in stdout and "early" not in stdout
