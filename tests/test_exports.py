"""Tests for diffing two exports, checked against a Python reference, a case per table and two full rebuilds."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from labeltrail import cli
from labeltrail.definitions import definition
from labeltrail.operators.corrections import diff_rows
from labeltrail.plans.exports import correction_impact, export_changes
from labeltrail.sources.schemas import KEY_COLUMN_BY_TABLE, SCHEMAS
from tests.builders import day, make_history, movement, write_sources
from tests.compare import assert_same_rows, open_duckdb
from tests.messy import generate_messy_tables


@pytest.fixture(scope="module")
def exports():
    """Return the messy tables and a copy with rows randomly dropped, duplicated and edited."""
    rng = random.Random(11)
    before = generate_messy_tables()
    replacements = generate_messy_tables(seed=3)

    def mutate_row(row, table):
        column = rng.choice([column for column in row if column != "id"])
        edited = row | {column: rng.choice(replacements[table]).get(column)}
        if table == "change_log":
            return [[], [row | {"label": "FRAUD.X"}], [row]][min(row["id"] % 30, 2)]
        return rng.choices(
            [[], [edited], [row] * (1 + ("id" not in row)), [row]], [1, 2, 1, 30]
        )[0]

    return before, {
        table: [new_row for row in rows for new_row in mutate_row(row, table)]
        for table, rows in before.items()
    }


def write_exports(folder, before, after):
    return write_sources(folder / "after", **after), write_sources(
        folder / "before", **before
    )


def reference_changes(table, before, after):
    columns = SCHEMAS[table].names
    diffs_by_key = defaultdict(lambda: ([], []))
    old_counts, new_counts = (
        Counter(tuple(map(row.get, columns)) for row in rows)
        for rows in (before, after)
    )
    for side, rows in enumerate([old_counts - new_counts, new_counts - old_counts]):
        for row in rows.elements():
            diffs_by_key[row[columns.index(KEY_COLUMN_BY_TABLE[table])]][side].append(
                row
            )
    for key, (removed, added) in diffs_by_key.items():
        changed_columns = sorted(
            name
            for name, old_values, new_values in zip(columns, zip(*removed), zip(*added))
            if set(old_values) != set(new_values)
        )
        change_type = "EDITED" if removed and added else "ADDED" if added else "REMOVED"
        yield table, key, len(removed), len(added), (
            ",".join(changed_columns) if change_type == "EDITED" else None
        ), change_type


def test_export_changes_match_python_reference(spark, tmp_path, exports):
    before, after = exports
    expected = [
        change
        for table in SCHEMAS
        for change in reference_changes(table, before[table], after[table])
    ]
    assert {change[-1] for change in expected} == {"ADDED", "REMOVED", "EDITED"}
    assert_same_rows(
        export_changes(spark, *write_exports(tmp_path, before, after)).collect(),
        expected,
    )


def test_diff_rows_counts_duplicates_and_distinguishes_null_positions(splitting_spark):
    before = [(1, None), (None, None), (2, 2), (2, 2), (2, 2), (3, 3)]
    after = [(None, 1), (None, None), (None, None), (2, 2), (3, 3)]
    duplicates = splitting_spark.range(100_000).select(lit(7), lit(7))
    dfs = (
        splitting_spark.createDataFrame(rows, "a long, b long").union(duplicates)
        for rows in (before, after)
    )
    assert_same_rows(
        diff_rows(*dfs).collect(),
        [(1, None, -1), (None, 1, 1), (None, None, 1), (2, 2, -2)],
    )


def test_correction_impact_matches_diff_of_full_rebuilds(
    splitting_spark, tmp_path, exports
):
    def query_action_fact(folder):
        with open_duckdb(folder) as connection:
            return {
                row[0]: row
                for row in connection.sql(definition("action_fact")).fetchall()
            }

    folders = write_exports(tmp_path, *exports)
    expected = []
    new_fact, old_fact = map(query_action_fact, folders)
    for key in {key for key, _ in new_fact.items() ^ old_fact.items()}:
        old_amount, new_amount = (
            fact[key][3] if key in fact else None for fact in (old_fact, new_fact)
        )
        action = (
            "INSERTED"
            if key not in old_fact
            else "UPDATED" if key in new_fact else "DELETED"
        )
        expected.append(
            (
                key,
                action,
                old_amount,
                new_amount,
                (new_amount or Decimal("0.00")) - (old_amount or 0),
            )
        )
    assert {row[1] for row in expected} == {"INSERTED", "UPDATED", "DELETED"}
    assert_same_rows(
        correction_impact(splitting_spark, *folders).drop("changed_sources").collect(),
        expected,
    )


def test_cli_reports_changed_source_tables_for_each_restatement(spark, tmp_path):
    def make_tables():
        ids = range(8)
        debit = {
            "balance_transaction_id": 50,
            "balance_step_type": "WITHDRAWAL",
            "not_duplicate": 1,
        }
        alert_fields = {"subject_alert_type_enhanced": "alert"}
        return {
            "change_log": events.copy(),
            "action_steps": [
                {"action_id": n} | ({"request_id": n} if n else debit) for n in ids
            ],
            "direct_debits": [{"id": 9, "balance_transaction_id": 50}],
            "movements": list(map(movement, ids)),
            "case_subjects": [
                alert_fields | {"profile_id": n, "case_id_inv": n} for n in ids
            ],
            "case_base": [
                {"case_id_inv": n, "case_resolution_timestamp": day(9)} for n in ids
            ],
        }

    events = make_history(9, "I TAX.A@1", entity_type="DIRECT_DEBIT_TRANSACTION")
    events += [
        event
        for transaction_id in range(1, 8)
        for event in make_history(transaction_id, "I TAX.A@1")
    ]
    before, after = make_tables(), make_tables()
    before["direct_debits"].clear()
    after["movements"][1]["action_amount_gbp"] = Decimal(5)
    after["action_steps"][2]["request_id"] = 70
    after["change_log"] += make_history(3, "U FRAUD.X@2")
    after["case_base"][4]["case_resolution_timestamp"] = day(0)
    before["case_subjects"][5]["subject_alert_type_enhanced"] = None
    del before["movements"][5]
    after["case_subjects"][6]["external_report_date"] = date(2026, 10, 1)
    cli.main(
        [
            "correction_impact",
            *write_exports(tmp_path, before, after),
            "--output",
            str(tmp_path / "impact"),
        ]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "impact")).collect()) == [
        ("0", "INSERTED", None, 100, 100, "direct_debits"),
        ("1", "UPDATED", 100, 5, -95, "movements"),
        ("2", "DELETED", 100, None, -100, "action_steps"),
        ("3", "DELETED", 100, None, -100, "change_log"),
        ("4", "DELETED", 100, None, -100, "case_base"),
        ("5", "INSERTED", None, 100, 100, "case_subjects,movements"),
    ]


@pytest.mark.parametrize("job", [export_changes, correction_impact])
def test_empty_exports_produce_empty_diff(spark, empty, job):
    assert job(spark, empty, empty).collect() == []
