"""Feature engineering that builds training examples from cases and payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from labeltrail.functions.money import safe_divide
from labeltrail.functions.rows import (
    alias_columns,
    nulls_last_sort_fields,
    union_by_name,
)
from labeltrail.operators.joins import lookup
from labeltrail.vocabulary import CROSS_CURRENCY_ROUTE

CARD_PRODUCT = "CARD"
UNSPECIFIED_GROUPS = ("", "OTHER")

BEHAVIOUR_FEATURES = ("log_count", "log_amount", "cross_share", "card_share")
CASE_FEATURES = (
    "subject_alert_type_enhanced",
    "subject_alert_type_grouped",
    "is_primary_alerted_profile",
    *BEHAVIOUR_FEATURES,
)
PAYMENT_FEATURES = (
    "product_type",
    "action_type",
    "source_currency",
    "target_currency",
    "aggregation_type",
    "payment_size",
    "size_band",
)
# Features derivable from the others are excluded because Naive Bayes would double-count them.
TYPOLOGY_FEATURES = (
    "product_type",
    "source_currency",
    "target_currency",
    "size_band",
    *BEHAVIOUR_FEATURES,
)


def _payment_aggregates() -> dict[str, Column]:
    """Return the additive payment aggregates that ``_behaviour_features`` is computed from."""
    return {
        "payments": count("money_movement_id"),
        "volume": F.sum(F.abs(coalesce("action_amount_gbp", lit(0)))),
        "cross_payments": count_if(col("aggregation_type") == CROSS_CURRENCY_ROUTE),
        "card_payments": count_if(col("product_type") == CARD_PRODUCT),
    }


def _behaviour_features() -> list[Column]:
    payment_count = col("payments")
    return alias_columns(
        log_count=log1p(payment_count),
        log_amount=log1p(safe_divide(col("volume"), payment_count)),
        cross_share=safe_divide(col("cross_payments"), payment_count),
        card_share=safe_divide(col("card_payments"), payment_count),
    )


def build_behaviour_features(eligible_df: DataFrame) -> DataFrame:
    """Return one row per customer with log payment count, log mean amount, and cross-currency and card shares."""
    totals_df = (
        eligible_df.filter(col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(*alias_columns(**_payment_aggregates()))
    )
    return totals_df.select("profile_id", *_behaviour_features())


def build_case_examples(cases_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
    """Return cases that have a creation date, with the subject's behaviour features from before that date.

    Payments are pre-aggregated per customer and day, so each window partition has at most one row per day.
    """
    date_col = "investigation_case_creation_date"
    dated_cases_df = cases_df.filter(col(date_col).isNotNull())
    payments_df = eligible_df.withColumn(
        date_col, to_date("action_completed_at_timestamp")
    ).dropna(subset=["profile_id", date_col])
    aggregates = _payment_aggregates()
    daily_df = (
        union_by_name(payments_df, dated_cases_df.select("profile_id", date_col))
        .groupBy("profile_id", date_col)
        .agg(*alias_columns(**aggregates))
    )
    prior_days_window = (
        Window.partitionBy("profile_id")
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = daily_df.withColumns(
        {
            name: coalesce(F.sum(name).over(prior_days_window), lit(0))
            for name in aggregates
        }
    )
    return lookup(
        dated_cases_df,
        cumulative_df.select("profile_id", date_col, *_behaviour_features()),
        ["profile_id", date_col],
    )


def _prepare_dated_payments(eligible_df: DataFrame) -> DataFrame:
    log_amount = log1p(F.abs("action_amount_gbp"))
    return eligible_df.filter(
        col("action_completed_at_timestamp").isNotNull()
    ).withColumns(
        {
            "payment_size": log_amount,
            "size_band": coalesce(floor(log_amount).cast("string"), lit("unknown")),
        }
    )


def build_payment_examples(eligible_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return payments that have a completion time, flagging those given a non-fraud label within 90 days."""
    positive_ids_df = (
        labelled_df.filter(col("included_in_90d_sar_value"))
        .select("money_movement_id")
        .distinct()
    )
    return (
        _prepare_dated_payments(eligible_df)
        .join(
            positive_ids_df.withColumn("was_labelled", lit(True)),
            "money_movement_id",
            "left",
        )
        .fillna({"was_labelled": False})
    )


def build_typology_examples(
    eligible_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Return labelled payments that have a completion time, with customer features and their earliest specific typology group."""
    group = col("typology_group_raw")
    sort_key = struct(
        *nulls_last_sort_fields("label_value_active_from"),
        "label_start_event_id",
        group
    )
    first_group = F.min(when(~group.isin(*UNSPECIFIED_GROUPS), sort_key))[
        "typology_group_raw"
    ]
    groups_df = labelled_df.groupBy("money_movement_id").agg(
        first_group.alias("known_group")
    )
    payments_df = _prepare_dated_payments(eligible_df).join(
        groups_df, "money_movement_id"
    )
    return lookup(
        payments_df, build_behaviour_features(eligible_df), ["profile_id"], "left"
    )
