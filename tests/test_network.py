"""Tests for the graph algorithms on worst-case topologies: long chains and one very large case."""

import random

import numpy as np
import pytest

from labeltrail.operators import network
from labeltrail.storage.tables import AppendTable
from tests.builders import make_source_df


def make_memberships(spark, pairs, reported=()):
    rows = [
        {
            "profile_id": profile,
            "case_id_inv": case,
            "is_externally_reported": profile in reported or None,
        }
        for profile, case in pairs
    ]
    dirty_rows = [*rows[:3], {"profile_id": -9}, {"case_id_inv": 0}]
    return network.build_case_memberships(
        make_source_df(spark, "case_subjects", rows + dirty_rows)
    )


def make_chain_memberships(profiles):
    """Return (profile, case) pairs in which each profile shares one case with the next."""
    return [
        (profile, case)
        for case in range(len(profiles) - 1)
        for profile in profiles[case : case + 2]
    ]


def test_linked_groups_for_long_chain_large_case_and_isolated_profile(spark):
    shuffled_ids = random.Random(2).sample(range(400), 400)
    pairs = (
        make_chain_memberships(shuffled_ids)
        + [(profile, 1000) for profile in range(1000, 3000)]
        + [(5000, 5000), (5000, 5001)]
    )
    groups_df = (
        network.find_linked_groups(make_memberships(spark, pairs))
        .groupBy("group_id", "group_size", "case_count")
        .count()
    )
    assert sorted(groups_df.collect()) == [
        (0, 400, 399, 400),
        (1000, 2000, 1, 2000),
        (5000, 1, 2, 1),
    ]


def test_hops_to_reported_breaks_ties_by_lowest_id(spark):
    chain = [90, 1, 2, 3, 4, 5, 80]
    hops_df = network.compute_hops_to_reported(
        make_memberships(
            spark, make_chain_memberships(chain) + [(7, 70), (8, 70)], reported={80, 90}
        )
    )
    assert {row.profile_id: row[1:] for row in hops_df.collect()} == {
        90: (0, 90),
        1: (1, 90),
        2: (2, 90),
        3: (3, 80),
        4: (2, 80),
        5: (1, 80),
        80: (0, 80),
        7: (None, None),
        8: (None, None),
    }


def test_propagated_risk_matches_linear_system_solution(spark):
    rng, profile_count = random.Random(4), 120
    pairs = {
        *make_chain_memberships(range(60)),
        *[(profile, 60) for profile in range(50, profile_count - 1)],
        (profile_count - 1, 99),
    }
    pairs |= {
        (rng.randrange(profile_count - 1), rng.randrange(61, 80)) for _ in range(60)
    }
    reported = set(rng.sample(range(profile_count), 40))
    incidence_matrix = np.zeros((profile_count, 100))
    incidence_matrix[tuple(zip(*pairs))] = 1
    case_counts = incidence_matrix.sum(axis=1)
    member_counts = np.maximum(incidence_matrix.sum(axis=0), 1)
    own_risk = (np.isin(range(profile_count), list(reported)) * case_counts + 1) / (
        case_counts + 2
    )
    transition_matrix = (incidence_matrix / case_counts[:, None]) @ (
        incidence_matrix / member_counts
    ).T
    expected = np.linalg.solve(
        np.eye(profile_count) - transition_matrix / 2, own_risk / 2
    )
    actual = sorted(
        network.propagate_risk(
            make_memberships(spark, sorted(pairs), reported)
        ).collect()
    )
    assert [row.own_risk for row in actual] == pytest.approx(own_risk)
    assert [row.network_risk for row in actual] == pytest.approx(
        expected, rel=0, abs=network.RISK_TOLERANCE
    )


def test_each_iteration_writes_only_its_frontier_despite_many_unreachable_profiles(
    spark, monkeypatch, capsys
):
    writes, original_append = [], AppendTable.append

    def count_table_scans(df):
        df.explain("extended")
        return capsys.readouterr().out.split("Logical Plan ==")[2].count("Relation [")

    def count_and_append(table, batch_id, df):
        original_append(table, batch_id, df)
        writes.append((table.read_batch(batch_id).count(), count_table_scans(df)))

    monkeypatch.setattr(AppendTable, "append", count_and_append)
    pairs = make_chain_memberships(range(15)) + [
        (profile, 1000 + profile % 3) for profile in range(1000, 21_000)
    ]
    hops_df = network.compute_hops_to_reported(
        make_memberships(spark, pairs, reported={0})
    )
    assert sorted(hops_df.dropna().collect()) == [(hops, hops, 0) for hops in range(15)]
    assert (hops_df.count(), count_table_scans(hops_df)) == (20_015, 2)
    assert [row_count for row_count, _ in writes] == [1] * 15 + [0]
    assert max(scan_count for _, scan_count in writes) == writes[2][1]
