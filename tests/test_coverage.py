"""Tests that counting links for hot owners matches the full join and scales to inputs too skewed to join."""

import random
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, desc, expr, lit, nullif

from labeltrail.operators.crosswalk import build_case_crosswalk
from labeltrail.operators.fact import canonical_case
from labeltrail.operators.linking import (
    HEAVY_OWNER_CASE_THRESHOLD,
    OWNER_COLUMN,
    HotOwners,
    count_case_links,
)
from labeltrail.operators.value_reports import case_exposure, report_lead_times
from labeltrail.sources.scratch import stage
from tests.builders import OPEN_END_TIME, day
from tests.compare import assert_same_rows

ROW_COUNT = 100_000


def as_labelled_payments(df):
    """Add the remaining labelled payment columns to rows with a payment id, owner, amount and active period."""
    active_from = col("label_value_active_from")
    return df.withColumns(
        {
            "entity_id": col("money_movement_id"),
            "label_lifecycle_key": col("money_movement_id"),
            "included_in_90d_sar_value": lit(True),
            "action_completed_at_timestamp": active_from,
            "label_created_at": active_from,
        }
    )


def as_cases(df):
    """Add the remaining case columns to rows with a profile id, case id and link timestamp."""
    return df.selectExpr(
        "*",
        "case_id_inv AS case_id_reporting",
        "true AS is_externally_reported",
        "'alert' AS subject_alert_type_enhanced",
        "date(case_link_timestamp) AS external_report_date",
    )


def test_hot_owner_path_matches_full_join_when_owners_share_payments_and_cases(spark):
    rng = random.Random(6)
    timestamps = [day(10 * i) for i in range(12)]
    intervals = [
        (
            str(rng.randrange(60)),
            rng.randrange(3),
            Decimal(n),
            *map(rng.choice, ([*timestamps, None], [*timestamps, OPEN_END_TIME])),
        )
        for n in range(400)
    ]
    subjects = [
        (owner, case, rng.choice([*timestamps, None]))
        for owner in range(3)
        for case in rng.sample(range(20), 9)
    ]
    payment_schema = f"money_movement_id string, {OWNER_COLUMN} long, action_amount_gbp decimal(18,2)"
    period_schema = (
        "label_value_active_from timestamp_ntz, label_value_active_to timestamp_ntz"
    )
    labelled = stage(
        as_labelled_payments(
            spark.createDataFrame(intervals, f"{payment_schema}, {period_schema}")
        )
    )
    case_schema = "profile_id long, case_id_inv long, case_link_timestamp timestamp_ntz"
    cases = stage(as_cases(spark.createDataFrame(subjects, case_schema)))
    hot_owners = HotOwners(
        with_many_cases=spark.range(2).selectExpr(
            f"id AS {OWNER_COLUMN}", "3 AS shares"
        )
    )
    order = [
        nullif(col("case_id_reporting") % 4, lit(1)).desc_nulls_first(),
        desc("case_link_timestamp"),
    ]
    for report in (
        canonical_case,
        partial(canonical_case, order=order),
        case_exposure,
        report_lead_times,
    ):
        assert_same_rows(
            report(labelled, cases, hot_owners).collect(),
            report(labelled, cases).collect(),
        )


def make_skewed_inputs(spark, owners, payments, cases):
    """Build inputs where each owner's n-th payment gets an open-ended label, and its n-th case is resolved, at second n."""
    timestamp_sql = (
        f"TIMESTAMP_NTZ '2026-01-01' + (id DIV {owners}) * INTERVAL 1 SECOND"
    )
    labelled = spark.range(owners * payments).selectExpr(
        "string(id) AS money_movement_id",
        f"id % {owners} AS {OWNER_COLUMN}",
        "1.00 AS action_amount_gbp",
        f"{timestamp_sql} AS label_value_active_from",
        "TIMESTAMP_NTZ '9999-01-01' AS label_value_active_to",
    )
    subjects = spark.range(owners * cases).selectExpr(
        f"id % {owners} AS profile_id",
        "id AS case_id_inv",
        f"{timestamp_sql} AS case_link_timestamp",
    )
    hot_owners = HotOwners.probe(
        labelled.withColumnRenamed(OWNER_COLUMN, "profile_id"), subjects
    )
    return as_labelled_payments(labelled), as_cases(subjects), hot_owners


@pytest.fixture(scope="module")
def five_billion_links(spark):
    return make_skewed_inputs(spark, owners=1, payments=ROW_COUNT, cases=ROW_COUNT)


def test_reports_scale_to_owner_with_five_billion_links(five_billion_links):
    is_correct = f"case_id_inv = money_movement_id AND candidate_case_count = {ROW_COUNT} - case_id_inv"
    assert canonical_case(*five_billion_links).filter(is_correct).count() == ROW_COUNT
    assert (
        case_exposure(*five_billion_links).filter("value_gbp = case_id_inv + 1").count()
        == ROW_COUNT
    )
    assert report_lead_times(*five_billion_links).first().report_count == ROW_COUNT


def test_canonical_case_with_custom_order_scales_to_five_billion_links(
    five_billion_links,
):
    canonical_cases = canonical_case(
        *five_billion_links, order=[(col("case_id_reporting") % 1000).desc()]
    )
    assert (
        canonical_cases.filter(
            "case_id_inv = bigint(money_movement_id) DIV 1000 * 1000 + 999"
        ).count()
        == ROW_COUNT
    )


def test_crosswalk_scales_to_five_billion_links(spark, five_billion_links):
    labelled, cases, hot_owners = five_billion_links
    attribution = spark.range(ROW_COUNT).selectExpr(
        "string(id) AS label_lifecycle_key",
        "array(7L, 8L) AS retained_case_ids",
        "7L AS candidate_origin_case_id",
    )
    counts_match = (
        "lifecycle_count = case_id_inv + 1 AND movement_count = lifecycle_count"
    )
    origins_match = "origin_lifecycle_count = if(dd_case_id = 7, lifecycle_count, 0)"
    is_correct = expr(
        f"{counts_match} AND {origins_match} AND shared_value_gbp = movement_count"
    )
    assert build_case_crosswalk(labelled, cases, attribution, hot_owners).groupBy(
        is_correct
    ).count().collect() == [(True, 2 * ROW_COUNT)]


def test_counts_links_for_any_number_of_hot_owners(spark):
    links = count_case_links(
        *make_skewed_inputs(
            spark, owners=1_500, payments=1, cases=HEAVY_OWNER_CASE_THRESHOLD + 1
        )
    )
    assert links.groupBy("link_count").count().collect() == [
        (HEAVY_OWNER_CASE_THRESHOLD + 1, 1_500)
    ]
