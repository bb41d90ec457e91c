"""Exact money: amounts are ``decimal(10,2)`` and their sums ``decimal(20,2)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# A double converts to a positive amount if and only if it is in this half-open range.
MIN_POSITIVE_AMOUNT = 0.005
OVERFLOW_THRESHOLD = 99_999_999.995


def money_sql(column: str) -> str:
    """Return SQL that converts a double to an amount, rounding half cents away from zero. NaN or overflow gives null.

    Equivalent to ``try_cast(column AS decimal(10,2))``, whose string round trip made it the most expensive step in
    building fact rows. A double's string form reaches a half-cent boundary if and only if the value is at least the
    double nearest to that boundary, so rounding takes one comparison. The cents are then cast via an interval, the
    only cast to decimal that Spark performs with primitive longs.
    """
    whole_cents = f"floor(abs({column}) * 100)"
    cents = f"if({column} < 0, -1, 1) * ({whole_cents} + int(abs({column}) >= ({whole_cents} + 0.5D) / 100))"
    return f"if(abs({column}) < {OVERFLOW_THRESHOLD}D, cast({cents} * INTERVAL '0.01' SECOND AS decimal(10,2)), NULL)"


def to_money(column: str) -> Column:
    """Return :func:`money_sql` as a column expression."""
    return expr(money_sql(column))


def is_positive_money(column: str) -> Column:
    """Check whether ``to_money(column) > 0``, using simple comparisons that allow Parquet predicate pushdown."""
    return expr(
        f"{column} >= {MIN_POSITIVE_AMOUNT}D AND {column} < {OVERFLOW_THRESHOLD}D"
    )


def sum_money(amount: str) -> Column:
    """The sum of a ``decimal(10,2)`` SQL expression; null if all its values are.

    It adds whole cents as longs. That is as exact as Spark's decimal sum, which keeps big-number objects in its
    groups above 18 digits.
    """
    return expr(
        f"cast(sum(bigint(rint(double({amount}) * 100))) * 0.01BD AS decimal(20,2))"
    )


def coalesce_to_zero(total: Column | str) -> Column:
    """Cast a monetary total to ``decimal(20,2)``, replacing null with 0."""
    return coalesce(total, lit(0)).cast("decimal(20,2)")


def sum_subtotals(subtotal: str) -> Column:
    """Sum a column of monetary subtotals, keeping the column name."""
    return coalesce_to_zero(F.sum(subtotal)).alias(subtotal)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if ``denominator`` is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
