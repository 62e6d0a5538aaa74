"""Deterministic keys that can be recomputed from a row's values in any SQL engine."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from labeltrail.vocabulary import SCOPE_COLUMNS

SEPARATOR = "|"


def scope_key(*suffix: Column | str) -> Column:
    """Return the hex MD5 of the pipe-delimited scope columns and ``suffix``, or null if any part is null.

    ``concat_ws`` is avoided because it skips nulls, which would cause key collisions between scopes.
    """
    separator = lit(SEPARATOR)
    first, *rest = [
        (col(part) if isinstance(part, str) else part)
        for part in (*SCOPE_COLUMNS, *suffix)
    ]
    return md5(
        concat(
            first, *[expr for part in rest for expr in (separator, part.cast("string"))]
        )
    )


def scope_bucket(num_buckets: int) -> Column:
    """Return the scope's sampling bucket: the first eight hex digits of its key, modulo ``num_buckets``."""
    return conv(substring(scope_key(), 1, 8), 16, 10).cast("bigint") % num_buckets
