"""Map due-diligence cases to investigations without materialising the links between them.

Each lifecycle and each payment under a due-diligence case is a *unit* that counts once towards every
investigation that its owner had while it was labelled. Each unit's periods are merged, the units of a
case are summed along the owner's timeline, and only those totals are joined to the investigations. The
cost therefore scales with the output size rather than with payments times cases.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    zeroifnull,
)

from labeltrail.functions.money import sum_amount
from labeltrail.functions.predicates import has_duration
from labeltrail.functions.rows import explode_rows, union_by_name
from labeltrail.operators.coverage import CASE, LINK_TIME, PAYMENT
from labeltrail.operators.fact import FACT_MAX_COLUMNS, action_fact
from labeltrail.operators.joins import lookup
from labeltrail.operators.linking import (
    ACTIVE_PERIOD_COLUMNS,
    OWNER_COLUMN,
    HotOwners,
    has_alert_type,
    count_case_links,
)
from labeltrail.operators.ranges import (
    SECONDS_TO_MONTHS,
    join_points,
    merge_periods,
    sum_overlapping_spans,
)
from labeltrail.sources.scratch import stage

LIFECYCLE = "label_lifecycle_key"
DILIGENCE = "dd_case_id"
REPORTED = "is_externally_reported"
COUNTS = ("lifecycle_count", "origin_lifecycle_count", "movement_count")
VALUE = "shared_value_gbp"

# The weights are a unit's contribution to an output row. They also distinguish lifecycles from payments.
WEIGHT_COLUMNS = (*COUNTS, VALUE)
UNIT_COLUMNS = (DILIGENCE, "unit", *WEIGHT_COLUMNS)


def _build_unit_periods(
    labelled: DataFrame, fact: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Return the disjoint periods of each unit and owner, with a ``has_several_owners`` flag."""
    retained_cases = attribution.withColumn(DILIGENCE, explode("retained_case_ids"))
    intervals = labelled.filter(has_duration() & isnotnull(OWNER_COLUMN)).select(
        LIFECYCLE, PAYMENT, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS
    )
    attributed = lookup(
        lookup(intervals, retained_cases, [LIFECYCLE]),
        fact.select(PAYMENT, "action_amount_gbp"),
        [PAYMENT],
    )
    is_origin = col("candidate_origin_case_id").eqNullSafe(col(DILIGENCE)).cast("int")
    unit_specs = [
        (col(LIFECYCLE), 1, is_origin, 0, 0),
        (col(PAYMENT), 0, 0, 1, zeroifnull("action_amount_gbp")),
    ]
    units = explode_rows(
        dict(zip(("unit", *WEIGHT_COLUMNS), spec, strict=True)) for spec in unit_specs
    )
    merged = merge_periods(
        stage(
            attributed.select(DILIGENCE, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS, units)
        ),
        [*UNIT_COLUMNS, OWNER_COLUMN],
        ACTIVE_PERIOD_COLUMNS,
    )
    periods = merged.toDF(*UNIT_COLUMNS, OWNER_COLUMN, *ACTIVE_PERIOD_COLUMNS)
    owner_flags = periods.groupBy(*UNIT_COLUMNS).agg(
        (F.min(OWNER_COLUMN) < F.max(OWNER_COLUMN)).alias("has_several_owners")
    )
    return stage(lookup(periods, owner_flags, UNIT_COLUMNS))


def build_case_crosswalk(
    labelled: DataFrame,
    cases: DataFrame,
    attribution: DataFrame,
    hot: HotOwners = HotOwners(),
) -> DataFrame:
    """Return one row per due-diligence case and investigation that share a label, with label and payment totals.

    ``labelled`` must come from strict intervals. A payment counts once per row, at its fact table amount.
    Double counting is possible only when a unit with several owners matches an investigation with several
    subjects, so only those links are materialised and deduplicated.
    """
    eligible = labelled.filter("included_in_90d_sar_value")
    labelled = stage(
        eligible.select(
            LIFECYCLE,
            PAYMENT,
            "entity_id",
            "included_in_90d_sar_value",
            *FACT_MAX_COLUMNS,
            *ACTIVE_PERIOD_COLUMNS
        )
    )
    alerted_cases = cases.filter(has_alert_type()).select(
        col("profile_id").alias(OWNER_COLUMN),
        CASE,
        LINK_TIME,
        REPORTED,
        "subject_alert_type_enhanced",
    )
    cases = stage(
        lookup(
            alerted_cases,
            alerted_cases.groupBy(CASE).agg(
                (count("*") > 1).alias("has_several_subjects")
            ),
            [CASE],
        )
    )
    periods = _build_unit_periods(
        labelled, action_fact(count_case_links(labelled, cases, hot)), attribution
    )
    totals = sum_overlapping_spans(
        periods,
        [DILIGENCE, OWNER_COLUMN, "has_several_owners"],
        ACTIVE_PERIOD_COLUMNS,
        *WEIGHT_COLUMNS
    )
    join_options = {
        "keys": [OWNER_COLUMN],
        "bounds": ACTIVE_PERIOD_COLUMNS,
        "at": LINK_TIME,
        "cell_bits": SECONDS_TO_MONTHS,
    }
    range_join = partial(join_points, crowded=hot.with_many_cases, **join_options)
    case_totals = range_join(
        totals.filter("lifecycle_count + movement_count > 0"), cases
    )
    multi_owner_links = range_join(
        periods.filter("has_several_owners"), cases.filter("has_several_subjects")
    )
    contributions = union_by_name(
        case_totals.filter("NOT (has_several_owners AND has_several_subjects)"),
        multi_owner_links.groupBy(*UNIT_COLUMNS, CASE).agg(
            bool_or(REPORTED).alias(REPORTED)
        ),
    )
    sums = [
        *(F.sum(name).alias(name) for name in COUNTS),
        sum_amount(VALUE).alias(VALUE),
    ]
    return contributions.groupBy(DILIGENCE, CASE).agg(
        *sums, (count_if(REPORTED) > 0).alias(REPORTED)
    )
