"""Parsing of labels and transaction ids, both of which arrive as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split_part, substring_index, when

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_NUMERIC_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)


def typology_group(label: Column | str = "label") -> Column:
    """Extract the first dot-separated segment of the label."""
    return substring_index(label, ".", 1)


def typology(label: Column | str = "label") -> Column:
    """Extract the second dot-separated segment of the label, or an empty string if it has no dot."""
    return split_part(label, lit("."), lit(2))


def parse_rounded_long(text: Column) -> Column:
    """Parse a numeric string as a 64-bit integer, rounding ties away from zero; null if invalid or out of range.

    Surrounding whitespace, a sign, leading zeros, a fraction and an exponent are allowed. The
    magnitude is checked as a double first, so that an exponent such as ``1e-999999999`` never reaches
    exact decimal arithmetic.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.25, lit(0).cast("bigint")).when(
        magnitude < 1e19, text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMERIC_PATTERN), rounded
    )


def parse_canonical_long(text: Column) -> Column:
    """Parse an integer only if it round-trips to the same string: ``7`` yields 7 but ``007`` yields null."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)
