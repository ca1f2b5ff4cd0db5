"""Date arithmetic on ``timestamp_ntz`` values; results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, trunc, when

SECONDS_PER_DAY = 86_400


def moment(text: str) -> Column:
    """Convert an ISO date or datetime string to a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def days_since(start: Column, as_of: Column) -> Column:
    """Return the elapsed time in whole days, rounded down: noon to the following midnight is 0 days, not 1."""
    return floor((as_of - start).cast("decimal(20,6)") / SECONDS_PER_DAY).cast("bigint")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exactly ``YYYY-MM-DD`` format; return null for anything else."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
