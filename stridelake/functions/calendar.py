"""Dates and day keys that do not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def week_start(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def user_day_id() -> Column:
    """Build a key such as `4200000017-2025-03-04`, or null if the user or date is null."""
    return F.expr("concat(CAST(user_id AS STRING), '-', CAST(activity_date AS STRING))")


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Check that a date is non-null and within the inclusive range. None means unbounded."""
    condition = F.isnotnull(date_col)
    if start is not None:
        condition &= F.col(date_col) >= start
    if end is not None:
        condition &= F.col(date_col) <= end
    return condition
