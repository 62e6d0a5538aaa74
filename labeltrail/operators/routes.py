"""Mapping of labelled transaction IDs to their underlying customer payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, when

from labeltrail.functions.rows import explode_rows, alias_columns
from labeltrail.functions.text import parse_canonical_long, parse_rounded_long
from labeltrail.operators.joins import lookup, bloom_prefilter, shuffle_if_large
from labeltrail.vocabulary import (
    BRIDGE_PATHS,
    CARD,
    CROSS_CURRENCY_ROUTE,
    DEPOSIT,
    DIRECT_DEBIT,
    SAME_CURRENCY,
    TRANSFER,
    WITHDRAWAL,
)

# Join key for a transaction, using its parsed numeric ID. Joins sort fastest with the numeric column first.
ROUTE_KEY_COLUMNS = ["entity_number", "entity_type"]

MOVEMENT_ATTRIBUTES = (
    "action_completed_at_timestamp",
    "action_amount_gbp",
    "product_type",
    "action_type",
    "source_currency",
    "target_currency",
)


def entity_number() -> Column:
    """Parse ``entity_id`` as a long. Transfer and card IDs may use any numeric format; debit IDs must be canonical."""
    entity_id = col("entity_id")
    return when(
        col("entity_type") == DIRECT_DEBIT, parse_canonical_long(entity_id)
    ).otherwise(parse_rounded_long(entity_id))


def with_route_key(df: DataFrame) -> DataFrame:
    """Add the ``entity_number`` column."""
    return df.withColumn("entity_number", entity_number())


def bridge_path() -> Column:
    """Return the published route name for the row's transaction type."""
    paths = map_from_arrays(lit(list(BRIDGE_PATHS)), lit(list(BRIDGE_PATHS.values())))
    return paths[col("entity_type")].alias("bridge_path")


def build_movement_routes(
    action_steps: DataFrame,
    direct_debits: DataFrame,
    required_keys: DataFrame | None = None,
) -> DataFrame:
    """Build the distinct routes from a transaction (``ROUTE_KEY_COLUMNS``) to a numeric ``money_movement_id``.

    Transfers map through all of their steps, card transactions through their original withdrawals and
    deposits, and direct debits through the original withdrawals of their balance transaction. Keeping
    all three in one narrow table means that labels are joined once rather than once per type.
    If ``required_keys`` is given, a Bloom filter drops most other transactions' routes at scan time.
    """
    steps = action_steps.filter(col("action_id").isNotNull()).withColumnRenamed(
        "action_id", "money_movement_id"
    )

    def is_original_step(*step_types: str) -> Column:
        return (col("not_duplicate") == 1) & col("balance_step_type").isin(*step_types)

    card_transaction_id = when(
        is_original_step(WITHDRAWAL, DEPOSIT), col("plastic_transaction_id")
    )
    step_routes = steps.select(
        explode_rows(
            [
                {"entity_type": TRANSFER, "entity_number": col("request_id")},
                {"entity_type": CARD, "entity_number": card_transaction_id},
            ]
        ),
        "money_movement_id",
    ).filter(col("entity_number").isNotNull())
    withdrawals = steps.filter(is_original_step(WITHDRAWAL)).select(
        "balance_transaction_id", "money_movement_id"
    )
    balance_key = "balance_transaction_id"
    debits = direct_debits.select(
        balance_key,
        *alias_columns(entity_type=lit(DIRECT_DEBIT), entity_number=col("id"))
    )
    if required_keys is not None:
        step_routes = bloom_prefilter(step_routes, required_keys, ROUTE_KEY_COLUMNS)
        debits = bloom_prefilter(debits, required_keys, ROUTE_KEY_COLUMNS)
        withdrawals = bloom_prefilter(withdrawals, debits, [balance_key])
    # Debit IDs are unique, so deduplicating withdrawals is enough to make the routes distinct.
    debit_routes = (
        shuffle_if_large(debits)
        .join(withdrawals.distinct(), balance_key)
        .drop(balance_key)
    )
    return step_routes.distinct().unionByName(debit_routes)


def resolve_entities(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Map each labelled transaction ID to all of its movements, with the route used."""
    entities = with_route_key(events.select("entity_type", "entity_id").distinct())
    return lookup(
        entities, routes, ROUTE_KEY_COLUMNS, scatter_nulls_by=["entity_id"]
    ).select(
        "entity_type",
        "entity_id",
        col("money_movement_id").cast("string"),
        bridge_path(),
    )


def filter_eligible_rows(movements: DataFrame) -> DataFrame:
    """Filter to successful, non-duplicate customer payments with a non-null ID."""
    return movements.filter(
        col("money_movement_id").isNotNull()
        & ~col("is_duplicate_money_movement")
        & col("is_successful_money_movement")
        & col("aggregation_type").isin(SAME_CURRENCY, CROSS_CURRENCY_ROUTE)
    )


def eligible_movements(movements: DataFrame) -> DataFrame:
    """Return one row per eligible customer payment, resolving conflicts with the maximum of each column."""
    columns = ("profile_id", *MOVEMENT_ATTRIBUTES, "aggregation_type")
    deduplicated = (
        filter_eligible_rows(movements)
        .groupBy("money_movement_id")
        .agg(*[F.max(name).alias(name) for name in columns])
    )
    return deduplicated.withColumn(
        "money_movement_id", col("money_movement_id").cast("string")
    )


def join_routes_to_payments(
    routes: DataFrame, movements: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each route to every distinct eligible version of its movement.

    Both sides are deduplicated before the join, so duplicates cannot cause fan-out. A left join
    also keeps unmatched routes, with a null ``is_eligible``.
    """
    versions = filter_eligible_rows(movements).select(
        "money_movement_id",
        col("profile_id").alias("transaction_profile_id"),
        *MOVEMENT_ATTRIBUTES
    )
    eligible = shuffle_if_large(
        versions.distinct().withColumn("is_eligible", lit(True))
    )
    joined = routes.join(eligible, "money_movement_id", how)
    return joined.withColumn(
        "money_movement_id", col("money_movement_id").cast("string")
    )
