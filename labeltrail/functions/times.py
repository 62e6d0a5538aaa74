"""Date and time arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
times that fall in a daylight-saving gap, so this module never applies them to a timestamp.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    length,
    lit,
    month,
    substr,
    to_date,
    trunc,
    year,
)

from labeltrail.vocabulary import OPEN_END_DATE

WHOLE_SECOND_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def open_end_timestamp() -> Column:
    """Return the sentinel end timestamp for open-ended intervals."""
    return timestamp_literal(OPEN_END_DATE)


def day_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the start of its day."""
    return to_date(day).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the day boundaries between two timestamps: 23:59 to 00:01 is one day."""
    return datediff(to_date(end), to_date(start))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two timestamps."""
    start_date = to_date(start)
    end_date = to_date(end)
    return (
        12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date)
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch. The result is monotonically non-decreasing in ``timestamp``."""
    return (timestamp - timestamp_literal("1970-01-01")).cast("bigint")


def in_time_range(timestamp: Column, start: date | None, end: date | None) -> Column:
    """Check whether ``timestamp`` is in ``[start, end)``. ``None`` leaves that side unbounded."""
    meets_lower_bound = (
        lit(True) if start is None else timestamp >= timestamp_literal(start)
    )
    return (
        meets_lower_bound
        if end is None
        else meets_lower_bound & (timestamp < timestamp_literal(end))
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, for clients that cannot represent the year 9999."""
    text = timestamp.cast("string")
    return concat(text, substr(lit(".000000"), length(text) - WHOLE_SECOND_LENGTH + 1))
