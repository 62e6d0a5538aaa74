"""SAR value reports. Each deduplicates links to payment level first to avoid double counting amounts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    lit,
    median,
    percentile,
    row_number,
    when,
)

from labeltrail.functions.money import TOTAL_TYPE, safe_divide, sum_amount
from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.functions.times import (
    calendar_days_between,
    calendar_months_between,
    month_start,
)
from labeltrail.operators import scans
from labeltrail.operators.coverage import compute_coverage, get_earliest_times_by_case
from labeltrail.operators.fact import action_fact, is_supporting_link
from labeltrail.operators.joins import lookup
from labeltrail.operators.linking import (
    HotOwners,
    filter_externally_reported,
    has_alert_type,
    count_case_links,
)
from labeltrail.operators.scans import Scan, by_group
from labeltrail.parameters import MaturePeriod
from labeltrail.sources.scratch import stage, stage_if_large

DELAY_LIMITS = (30, 60, 90, 120, 180, 365)

# Candidate columns for a case's reporting time. The first is the baseline currently in use.
REPORTING_TIME_COLUMNS = (
    "case_link_timestamp",
    "investigation_case_creation_date",
    "reporting_case_resolution_date",
    "external_report_date",
)


def _completion_month() -> Column:
    return month_start("action_completed_at_timestamp").alias("completion_month")


def compute_monthly_value_rate(
    eligible: DataFrame, fact: DataFrame, period: MaturePeriod
) -> DataFrame:
    """Compute SAR value as a share of all eligible payment value, by completion month."""
    amount = col("action_amount_gbp")
    is_sar = col("is_sar")
    payments = union_by_name(
        eligible.select(_completion_month(), amount, lit(False).alias("is_sar")),
        fact.select(_completion_month(), amount, lit(True).alias("is_sar")),
    )
    return (
        payments.filter(col("completion_month").isNotNull())
        .groupBy("completion_month")
        .agg(
            *alias_columns(
                movement_count=count_if(~is_sar),
                total_value_gbp=sum_amount(when(~is_sar, amount)),
                sar_movement_count=count_if(is_sar),
                sar_value_gbp=sum_amount(when(is_sar, amount)),
            )
        )
        .withColumns(
            {
                "sar_value_rate": safe_divide(
                    col("sar_value_gbp"), col("total_value_gbp")
                ),
                "is_mature": add_months("completion_month", 1)
                <= lit(str(period.cutoff)).cast("date"),
            }
        )
    )


def compute_value_breakdown(fact: DataFrame, eligible: DataFrame) -> DataFrame:
    """Aggregate SAR value by month, product and target currency, including all subtotals."""
    dimensions = ("completion_month", "product_type", "target_currency")
    # The cube expands each row into eight grouping sets, so pre-aggregate by profile and dimensions first.
    profile_totals = (
        fact.join(
            eligible.select("money_movement_id", "product_type", "target_currency"),
            "money_movement_id",
        )
        .groupBy(
            _completion_month(),
            "product_type",
            "target_currency",
            "transaction_profile_id",
        )
        .agg(*alias_columns(movements=count("*"), value=sum_amount()))
    )
    measures = {
        "movement_count": F.sum("movements"),
        "profile_count": count_distinct("transaction_profile_id"),
        "sar_value_gbp": sum_amount("value"),
    }
    return (
        profile_totals.cube(*dimensions)
        .agg(*alias_columns(rolled_up=grouping_id().cast("int"), **measures))
        .select("rolled_up", *dimensions, *measures)
    )


def _build_payment_allocations(
    links: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return one row per qualifying payment and group, with the payment's ``amount`` and group count (``claimants``)."""
    payment_groups = stage(
        links.filter(is_supporting_link())
        .groupBy("money_movement_id", *group_columns)
        .agg(F.max("action_amount_gbp").alias("amount"))
    )
    payments = payment_groups.groupBy("money_movement_id").agg(
        *alias_columns(amount=F.max("amount"), claimants=count("*"))
    )
    return lookup(payment_groups.drop("amount"), payments, ["money_movement_id"])


def compute_value_by_typology(links: DataFrame) -> DataFrame:
    """Compute SAR value per typology, both in full and with each payment split evenly across its typologies."""
    typology_columns = ("typology_group_raw", "typology")
    # Sum amounts with the same divisor before dividing, since division is the only step that loses precision.
    return (
        _build_payment_allocations(links, typology_columns)
        .groupBy(*typology_columns, "claimants")
        .agg(*alias_columns(movements=count("*"), value=sum_amount("amount")))
        .groupBy(*typology_columns)
        .agg(
            *alias_columns(
                movement_count=F.sum("movements"),
                touched_value_gbp=sum_amount("value"),
                allocated_value_gbp=F.sum(safe_divide(col("value"), col("claimants"))),
            )
        )
    )


def case_exposure(
    labelled: DataFrame, cases: DataFrame, hot: HotOwners = HotOwners()
) -> DataFrame:
    """Compute each investigation's total SAR value and the portion exclusive to that case."""
    coverage = compute_coverage(labelled, cases, hot)
    amount = col("amount")
    amounts = coverage.links.groupBy("money_movement_id").agg(
        F.max("action_amount_gbp").alias("amount")
    )
    payments = amounts.join(coverage.case_counts(), "money_movement_id").select(
        "money_movement_id",
        amount,
        *alias_columns(payments=lit(1), exclusive=when(col("case_count") == 1, amount))
    )
    return (
        union_by_name(
            cases.select("case_id_inv", "profile_id", "is_externally_reported"),
            coverage.sums_by_case(payments),
        )
        .groupBy("case_id_inv")
        .agg(
            *alias_columns(
                subject_count=count("profile_id"),
                any_reported=count_if("is_externally_reported") > 0,
                movement_count=coalesce(F.sum("payments"), lit(0)),
                value_gbp=sum_amount(amount),
                exclusive_value_gbp=sum_amount("exclusive"),
            )
        )
    )


def compute_delay_limit_sensitivity(
    links: DataFrame, limits: Sequence[int] = DELAY_LIMITS
) -> DataFrame:
    """Compute SAR value for each payment-to-label delay limit (in days), in a single pass over the links."""
    delay_days = col("action_to_label_days")
    amounts = array(
        *[
            F.max(when(delay_days <= limit, col("action_amount_gbp")))
            for limit in limits
        ]
    )
    payments = (
        links.filter(has_alert_type())
        .groupBy("money_movement_id")
        .agg(*alias_columns(days=F.min(delay_days), amounts=amounts))
    )
    return payments.select(
        explode_rows(
            {
                "max_days": limit,
                "movement_count": count_if(col("days") <= limit),
                "sar_value_gbp": sum_amount(col("amounts")[index]),
            }
            for index, limit in enumerate(limits)
        )
    )


def compute_reporting_time_sensitivity(
    labelled: DataFrame, cases: DataFrame, hot: HotOwners = HotOwners()
) -> DataFrame:
    """Compute SAR value for each reporting time column, and count payments gained and lost against the baseline."""
    reporting_times = explode_rows(
        {"basis": index, "case_link_timestamp": col(name).cast("timestamp_ntz")}
        for index, name in enumerate(REPORTING_TIME_COLUMNS)
    )
    cases_by_basis = cases.select(
        "profile_id", "subject_alert_type_enhanced", reporting_times
    )
    links = count_case_links(labelled, cases_by_basis, hot, per=["basis"])
    basis_conditions = [
        col("basis") == index for index in range(len(REPORTING_TIME_COLUMNS))
    ]
    payments = (
        links.filter(is_supporting_link())
        .groupBy("money_movement_id")
        .agg(
            array(*[bool_or(condition) for condition in basis_conditions]).alias(
                "counted"
            ),
            array(
                *[
                    F.max(when(condition, col("action_amount_gbp")))
                    for condition in basis_conditions
                ]
            ).alias("amounts"),
        )
    )
    is_counted = col("counted")
    return payments.select(
        explode_rows(
            {
                "time_basis": name,
                "movement_count": count_if(is_counted[index]),
                "sar_value_gbp": sum_amount(col("amounts")[index]),
                "gained_count": count_if(is_counted[index] & ~is_counted[0]),
                "lost_count": count_if(is_counted[0] & ~is_counted[index]),
            }
            for index, name in enumerate(REPORTING_TIME_COLUMNS)
        )
    )


def build_maturity_triangle(links: DataFrame) -> DataFrame:
    """Compute cumulative SAR value per completion month, by months from completion to the first supporting case."""
    fact = action_fact(links, recognised_at=F.min("case_link_timestamp"))
    age_months = greatest(
        calendar_months_between("action_completed_at_timestamp", "recognised_at"),
        lit(0),
    )
    # Each window partition has one row per age, so its size is bounded by the number of months.
    month_window = Window.partitionBy("completion_month")
    cumulative_value = F.sum("value_gbp").over(month_window.orderBy("age_months"))
    return (
        fact.groupBy(_completion_month(), age_months.alias("age_months"))
        .agg(*alias_columns(movement_count=count("*"), value_gbp=sum_amount()))
        .withColumns(
            {
                "cumulative_value_gbp": cumulative_value.cast(TOTAL_TYPE),
                "developed_share": safe_divide(
                    cumulative_value, F.sum("value_gbp").over(month_window)
                ),
            }
        )
    )


def get_top_profiles(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by SAR value in each month, with their share of the monthly total."""
    profile_totals = stage(
        fact.groupBy(_completion_month(), "transaction_profile_id").agg(
            *alias_columns(movement_count=count("*"), value_gbp=sum_amount())
        )
    )
    # Spark applies the top-N limit within each task before shuffling a month to a single partition.
    rank_window = Window.partitionBy("completion_month").orderBy(
        desc("value_gbp"), "transaction_profile_id"
    )
    top_profiles = profile_totals.withColumn(
        "profile_rank", row_number().over(rank_window)
    ).filter(col("profile_rank") <= top_n)
    monthly_totals = profile_totals.groupBy("completion_month").agg(
        F.sum("value_gbp").alias("month_value")
    )
    return top_profiles.join(monthly_totals, "completion_month").select(
        "completion_month",
        "profile_rank",
        "transaction_profile_id",
        "movement_count",
        "value_gbp",
        safe_divide(col("value_gbp"), col("month_value")).alias("share_of_month"),
    )


def compute_trailing_value(
    fact: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """For each qualifying payment, compute its owner's count and value over the trailing ``lookback`` window.

    Both window bounds are inclusive. Each payment emits three events: add to the owner's running
    totals at completion, read the totals, and expire after ``lookback``. The scan runs in linear
    time, whereas a sliding window frame would recompute the sum for every row.
    """
    add_step, read_step, expire_step = range(3)
    completed_at = col("action_completed_at_timestamp")
    amount = coalesce("action_amount_gbp", lit(0))
    window_events = explode_rows(
        [
            {
                "at": completed_at,
                "step": add_step,
                "payments": 1,
                "value": amount,
                "reader": None,
            },
            {
                "at": completed_at,
                "step": read_step,
                "payments": 0,
                "value": 0,
                "reader": col("money_movement_id"),
            },
            {
                "at": completed_at + lit(lookback),
                "step": expire_step,
                "payments": -1,
                "value": -amount,
                "reader": None,
            },
        ]
    )

    def compute_running_totals(df: DataFrame, scan: Scan) -> DataFrame:
        totals = {
            "trailing_count": scans.total(col("payments")),
            "trailing_value": scans.total(col("value")),
        }
        return scan.running(df, **totals).filter(col("step") == read_step)

    timeline = stage_if_large(fact).select("transaction_profile_id", window_events)
    return by_group(
        timeline, ["transaction_profile_id"], ["at", "step"], compute_running_totals
    ).select(
        col("reader").alias("money_movement_id"),
        "transaction_profile_id",
        col("at").alias("action_completed_at_timestamp"),
        "trailing_count",
        col("trailing_value").cast(TOTAL_TYPE).alias("trailing_value_gbp"),
    )


def compute_origin_case_value(labelled: DataFrame, attribution: DataFrame) -> DataFrame:
    """Aggregate distinct labelled payments by origin case, for labels whose origin is unambiguous.

    ``labelled`` holds strict intervals joined to their payments. This attribution is direct: the
    label was created in the case, which a join on owner and time cannot establish.
    """
    origin_case_id = col("candidate_origin_case_id")
    origin_cases = attribution.filter(origin_case_id.isNotNull()).select(
        "label_lifecycle_key", origin_case_id.alias("dd_case_id")
    )
    return (
        lookup(labelled, origin_cases, ["label_lifecycle_key"])
        .groupBy("dd_case_id", "money_movement_id")
        .agg(
            *alias_columns(
                amount=F.max("action_amount_gbp"),
                in_time=bool_or("included_in_90d_sar_value"),
                labelled_at=F.min("label_created_at"),
            )
        )
        .groupBy("dd_case_id")
        .agg(
            *alias_columns(
                first_labelled_at=F.min("labelled_at"),
                movement_count=count("*"),
                value_gbp=sum_amount("amount"),
                value_within_90_days_gbp=sum_amount(
                    when(col("in_time"), col("amount"))
                ),
            )
        )
    )


def report_lead_times(
    labelled: DataFrame, cases: DataFrame, hot: HotOwners = HotOwners()
) -> DataFrame:
    """Summarize the days from a subject's first linked payment and label to the report, by filing month."""
    start_columns = ("action_completed_at_timestamp", "label_created_at")
    reported_cases = filter_externally_reported(cases).select(
        "profile_id", "case_id_inv", "external_report_date", "case_link_timestamp"
    )
    reports = get_earliest_times_by_case(
        labelled, reported_cases.dropna(), hot, *start_columns
    )
    days_since_payment, days_since_label = (
        calendar_days_between(column, "external_report_date")
        for column in start_columns
    )
    # Exact percentiles keep one counter per distinct day count, so memory is bounded by the date range.
    return reports.groupBy(
        month_start("external_report_date").alias("report_month")
    ).agg(
        *alias_columns(
            report_count=count("*"),
            median_days_since_payment=median(days_since_payment),
            median_days_since_label=median(days_since_label),
            p90_days_since_label=percentile(days_since_label, 0.9),
        )
    )
