"""Column expressions for calendar months, durations and load timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_FORMAT = "yyyy-MM"


def report_period(date_col: str | Column = "order_created_date") -> Column:
    """Format a date as a year-month string, such as ``2024-02``."""
    return F.date_format(date_col, PERIOD_FORMAT)


def month_number(date_col: str | Column = "order_created_date") -> Column:
    """Convert a date to a sequential month index for efficient grouping and month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_number(month_col: str = "month") -> Column:
    """Format a :func:`month_number` as a year-month string."""
    month = F.col(month_col)
    return report_period(
        F.make_date(F.floor(month / 12), F.pmod(month, 12) + 1, F.lit(1))
    )


def completion_days() -> Column:
    """Return days from order creation to completion. May be negative; null if either date is."""
    return F.datediff("order_completion_date", "order_created_date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of session and system time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
