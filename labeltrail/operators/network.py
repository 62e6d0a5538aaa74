"""Graph algorithms on the network of customers who were investigated together.

All algorithms run on memberships, with one row per profile and case. Cases are never expanded into
profile pairs, so a case with a million subjects takes only a million rows. Each loop checkpoints its
state, so losing an executor requires recomputing one step rather than the full lineage.
"""

import math
from itertools import batched, count

from numpy.polynomial import Chebyshev, Polynomial
from numpy.polynomial.chebyshev import chebpts2
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    when,
)

from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.operators.joins import lookup, bloom_prefilter
from labeltrail.sources.scratch import IterationState, stage, stage_if_large
from labeltrail.storage.tables import KeyedTable
from labeltrail.storage.warehouse import Warehouse

# Weight of a customer's own risk. The remainder goes to the mean score of their cases.
OWN_RISK_WEIGHT = 0.5
RISK_TOLERANCE = 1e-8
STEPS_PER_STAGE = 4


def build_case_memberships(case_subjects: DataFrame) -> DataFrame:
    """Return one row per profile and case, flagged if any of its subject rows was reported."""
    return (
        case_subjects.filter(
            col("profile_id").isNotNull() & col("case_id_inv").isNotNull()
        )
        .groupBy("profile_id", "case_id_inv")
        .agg((count_if("is_externally_reported") > 0).alias("is_reported"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return lookup(edges, min_parents, ["parent"], "left").select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        isnotnull("grandparent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_min_parent = col("parent") == col("smallest")
    return (
        lookup(edges, min_parents, ["node"])
        .groupBy(
            *alias_columns(
                node=when(is_min_parent, col("node")).otherwise(col("parent")),
                parent=col("smallest"),
            )
        )
        .agg(bool_or(col("moved") | ~is_min_parent).alias("moved"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``node`` to a smaller ``parent`` until each points to its component's smallest node.

    Uses the large-star/small-star algorithm (Kiveris et al., SoCC 2014). The number of iterations
    grows logarithmically with path length.
    """
    state = IterationState()
    while True:
        edges = state.stage(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def find_linked_groups(memberships: DataFrame) -> DataFrame:
    """Return each profile's connected component, identified by its lowest profile ID, with profile and case counts."""
    memberships = stage(memberships)
    anchors = memberships.groupBy("case_id_inv").agg(
        F.min("profile_id").alias("parent")
    )
    edges = lookup(memberships, anchors, ["case_id_inv"]).select(
        col("profile_id").alias("node"), "parent"
    )
    is_anchor = col("node") == col("parent")
    components = find_connected_components(stage(edges.filter(~is_anchor)))
    # Each case has exactly one anchor (its lowest profile ID), so summing anchored cases avoids double counting.
    profiles = stage(
        edges.groupBy("node")
        .agg(count_if(is_anchor).alias("anchored_cases"))
        .join(components, "node", "left")
        .select(
            "anchored_cases",
            *alias_columns(profile_id=col("node"), group_id=coalesce("parent", "node"))
        )
    )
    group_stats = profiles.groupBy("group_id").agg(
        *alias_columns(group_size=F.count("*"), case_count=F.sum("anchored_cases"))
    )
    return lookup(profiles.drop("anchored_cases"), group_stats, ["group_id"])


def compute_hops_to_reported(memberships: DataFrame) -> DataFrame:
    """Compute each profile's distance to the nearest reported profile using multi-source breadth-first search.

    Memberships are stored twice, bucketed by profile and by case. Each iteration reads only the frontier's
    buckets and writes only the next frontier, so components without a reported profile are never visited.
    """
    profile_key = ["profile_id"]
    case_key = ["case_id_inv"]
    nearest_col = "nearest_reported_profile_id"
    scratch = Warehouse(memberships.sparkSession)
    by_profile = scratch.keyed_table("by_profile", profile_key).replace(memberships)
    memberships = by_profile.read()
    frontiers = scratch.append_table("frontiers")
    by_case = scratch.keyed_table("by_case", case_key).replace(
        memberships.drop("is_reported")
    )

    def propagate_nearest(
        messages: DataFrame,
        edge_table: KeyedTable,
        source_key: list[str],
        target_key: list[str],
    ) -> DataFrame:
        candidate_edges = bloom_prefilter(
            edge_table.near(messages), messages, source_key
        )
        return (
            lookup(candidate_edges, messages, source_key)
            .groupBy(target_key)
            .agg(F.min(nearest_col).alias(nearest_col))
        )

    discovered = (
        memberships.filter("is_reported")
        .select(*profile_key, col("profile_id").alias(nearest_col))
        .distinct()
    )
    previous_frontier = discovered.limit(0)
    for hops in count():
        frontiers.append(
            hops, discovered.select(*profile_key, lit(hops).alias("hops"), nearest_col)
        )
        frontier = frontiers.read_batch(hops)
        if frontier.isEmpty():
            return (
                memberships.select(profile_key)
                .distinct()
                .join(frontiers.read(), profile_key, "left")
            )
        cases = propagate_nearest(frontier, by_profile, profile_key, case_key)
        neighbours = propagate_nearest(
            stage_if_large(cases), by_case, case_key, profile_key
        )
        # A neighbour is at most one hop closer, so if already visited it is in the current or previous frontier.
        discovered = neighbours.join(
            union_by_name(frontier, previous_frontier), profile_key, "left_anti"
        )
        previous_frontier = frontier


def _series_coefficients(membership_count: int, tolerance: float) -> list[float]:
    """Return the coefficients of a polynomial in the averaging operator, within ``tolerance`` of the exact solution.

    The solution is ``w / (1 - (1 - w) A)`` applied to the ``own_risk`` vector, where ``A`` averages from
    profiles to cases and back and has eigenvalues in [0, 1]. Chebyshev interpolation of that function needs
    fewer than half the steps of fixed-point iteration. The error for any profile is at most the
    interpolation error on that range times the square root of the number of memberships.
    """
    sqrt_condition_number = math.sqrt(1 / OWN_RISK_WEIGHT)
    convergence_rate = (sqrt_condition_number - 1) / (sqrt_condition_number + 1)
    degree = math.ceil(
        math.log(tolerance / math.sqrt(max(membership_count, 1)), convergence_rate)
    )
    # The interpolation nodes include 1, so a profile with no shared cases keeps its own risk.
    nodes = (chebpts2(degree + 1) + 1) / 2
    series = Chebyshev.fit(
        nodes, OWN_RISK_WEIGHT / (1 - (1 - OWN_RISK_WEIGHT) * nodes), degree
    )
    return series.convert(kind=Polynomial).coef.tolist()


def propagate_risk(
    memberships: DataFrame, tolerance: float = RISK_TOLERANCE
) -> DataFrame:
    """Compute each profile's smoothed reporting rate and blend it with the risk of profiles that share its cases.

    A case's score is the mean ``network_risk`` of its profiles. A profile's ``network_risk`` is half
    its ``own_risk`` plus half the mean score of its cases.
    """
    smoothed_rate = (count_if("is_reported") + 1) / (F.count("*") + 2)
    own_risk = memberships.groupBy("profile_id").agg(smoothed_rate.alias("own_risk"))
    members = stage(lookup(memberships, own_risk, ["profile_id"]))
    *coefficients, leading_coefficient = _series_coefficients(
        members.count(), tolerance
    )
    profile_cols = ["profile_id", "own_risk"]
    risk = members.select(
        *profile_cols, (leading_coefficient * col("own_risk")).alias("network_risk")
    ).distinct()
    state = IterationState()
    for coefficient_batch in batched(reversed(coefficients), STEPS_PER_STAGE):
        for coefficient in coefficient_batch:
            member_risk = lookup(members, risk.drop("own_risk"), ["profile_id"])
            case_scores = member_risk.groupBy("case_id_inv").agg(
                avg("network_risk").alias("score")
            )
            updated_risk = coefficient * col("own_risk") + avg("score")
            risk = (
                lookup(members, case_scores, ["case_id_inv"])
                .groupBy(*profile_cols)
                .agg(updated_risk.alias("network_risk"))
            )
        risk = state.stage(risk)
    return risk
