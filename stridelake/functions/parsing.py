"""Lenient parsers for the values in tracker exports.

Each parser takes a column name, ignores surrounding spaces and returns null for invalid input
regardless of the session's ANSI mode, so a malformed field never fails a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.datasets import Dataset, Field

# Month/day/year; year 0000 is invalid.
DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"
# A space followed by a 12-hour time, such as " 9:48:07 pm".
TIME_PATTERN = r" (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"

INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def pushdown_barrier(expr: Column) -> Column:
    """Wrap a `select` expression to block predicate pushdown without changing its value.

    Catalyst inlines a column's expression into every filter pushed below the projection, which
    would parse the same text several times. It does not push such filters through an explode.
    """
    return F.explode(F.array(expr))


def parse_date(column: str, with_time: bool = False) -> Column:
    """Parse a date from `3/4/2025`, or from `03/04/2025 11:30:00 PM` if `with_time` is set."""
    pattern = DATE_PATTERN + (TIME_PATTERN if with_time else "")
    # Validate and reorder in one pass: non-matching text becomes "--", which casts to null.
    iso_text = F.regexp_replace(column, rf"(?s)\A(?: *{pattern} *\z|.*)", "$3-$1-$2")
    return iso_text.try_cast("date")


def parse_count(column: str, to_type: str) -> Column:
    """Parse an integer from text. Decimal values such as `8450.0` are rounded half to even."""
    # Rounding depends only on the first decimal digit and the next non-zero one, so drop the rest.
    truncated_sql = rf"regexp_replace({column}, r'(\.\d)0*([1-9]?)\d*', '$1$2')"
    # Nearly all counts are plain digits, which a round-trip cast validates faster than a regex.
    cast_sql = f"try_cast({column} AS {to_type})"
    return F.expr(f"""
        CASE WHEN CAST({cast_sql} AS STRING) = {column} THEN {cast_sql}
             WHEN {column} RLIKE r'{NUMBER_PATTERN}'
             THEN try_cast(bround(try_cast({truncated_sql} AS DECIMAL(24, 2))) AS {to_type})
        END""")


def parse_decimal(column: str, to_type: str) -> Column:
    """Parse a decimal from text, rounding half away from zero."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({column} AS {to_type}) END"
    )


def parse_field(dataset: Dataset, field: Field, is_text: bool = True) -> Column:
    """Convert a landing column, holding either CSV text or a number, to its staged type."""
    if field == dataset.date:
        return parse_date(field.landed, dataset.date_has_time)
    if field.type.startswith("decimal"):
        if is_text:
            return parse_decimal(field.landed, field.type)
        return F.expr(f"try_cast({field.landed} AS {field.type})")
    if is_text:
        return parse_count(field.landed, field.type)
    return F.expr(f"try_cast(bround({field.landed}) AS {field.type})")
