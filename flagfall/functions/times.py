"""Date and time expressions. ``timestamp_col`` is a column name, and ``date_expr`` is a SQL date expression.

Trip timestamps are in UTC, where every day has the same length. Dates and hours are therefore derived by division,
which avoids Spark's per-row lookup of time zone rules.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, trunc

from flagfall.functions.casts import anchor_pattern
from flagfall.months import MONTH_PATTERN

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_sql(timestamp_col: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"


def hour_sql(timestamp_col: str) -> str:
    return f"int(pmod(unix_seconds({timestamp_col}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"


def month_sql(date_expr: str) -> str:
    """Return SQL that concatenates a date's year and month as ``YYYY-MM``, which is cheap enough to run per trip."""
    return f"concat(lpad(string(year({date_expr})), 4, '0'), '-', lpad(string(month({date_expr})), 2, '0'))"


def date_id_sql(date_expr: str) -> str:
    """Return SQL that converts a date to the integer YYYYMMDD, the date dimension key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def seconds_sql(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds, truncating both timestamps to whole seconds first."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def date_of(timestamp_col: str) -> Column:
    return expr(date_sql(timestamp_col))


def hour_of(timestamp_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return expr(hour_sql(timestamp_col))


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month. Group by this and format the label per group, rather than per trip."""
    return trunc(date_of(timestamp_col), "month")


def is_on_weekend(timestamp_col: str) -> Column:
    return expr(f"weekday({date_sql(timestamp_col)}) >= 5")


def date_id(date_expr: str) -> Column:
    return expr(date_id_sql(date_expr))


def month_label(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_expr: str) -> Column:
    """Return the number of months since year 0, so that subtraction gives a difference in calendar months."""
    return expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def is_month(column: str) -> Column:
    """Check whether a string column exactly matches the ``YYYY-MM`` format."""
    return col(column).rlike(anchor_pattern(MONTH_PATTERN))


def within_month(timestamp_col: str, month_col: str) -> Column:
    """Check whether a timestamp falls within the month in the string column ``month_col``.

    Uses a half-open range on the raw column, so a constant month allows predicate pushdown against Parquet statistics.
    """
    first_day = f"try_cast({month_col} AS date)"
    start, end = (
        f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"
        for day in (first_day, f"add_months({first_day}, 1)")
    )
    return expr(f"{timestamp_col} >= {start} AND {timestamp_col} < {end}")
