"""Exact sums and zero-safe ratios of GBP amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide

TOTAL_TYPE = "decimal(28,2)"


def sum_amount(amount: Column | str = "action_amount_gbp") -> Column:
    """Sum amounts as exact decimals, treating nulls and empty groups as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null when ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio as a percentage with ``places`` decimals (at most five), or null when ``denominator`` is 0.

    Ties round away from zero. Spark rounds high-precision decimal division to six places, and double
    rounding can put the last digit off by one, so the quotient is first truncated to ``places + 1`` decimals.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast(TOTAL_TYPE) * (100 * scale_factor)
    divisor = nullif(denominator.cast(TOTAL_TYPE), lit(0))
    return F.round((scaled - scaled % divisor) / divisor / scale_factor, places)
