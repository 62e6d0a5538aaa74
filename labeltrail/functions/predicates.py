"""Predicates on label events and the rows derived from them."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

from labeltrail.functions.times import open_end_timestamp
from labeltrail.vocabulary import SCOPE_COLUMNS, UNRESOLVED_STATUSES


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def is_event(event_type: str) -> Column:
    """Check whether the event has the given type. A null type yields false rather than null."""
    return col("event_type").eqNullSafe(event_type)


def has_complete_scope() -> Column:
    """Check whether all five scope columns are non-null."""
    return all_of(col(name).isNotNull() for name in SCOPE_COLUMNS)


def is_unresolved() -> Column:
    """Check whether the row's history is too ambiguous or incomplete to reconstruct."""
    return col("reconstruction_status").isin(*UNRESOLVED_STATUSES)


def is_open() -> Column:
    """Check whether the interval is open-ended."""
    return col("label_value_active_to") == open_end_timestamp()


def has_duration() -> Column:
    """Check whether the interval has non-null bounds and a positive duration."""
    return col("label_value_active_from") < col("label_value_active_to")


def is_active_at(timestamp: Column) -> Column:
    """Check whether the interval (start inclusive, end exclusive) contains ``timestamp``."""
    return (col("label_value_active_from") <= timestamp) & (
        timestamp < col("label_value_active_to")
    )
