"""Safe casts: a value that doesn't fit its target type becomes null, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted string formats. Spark's own casts are more permissive ('1d', 'inf', a bare year, a time without a date)
# and would turn such malformed input into plausible values.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:[.][0-9]+)?)?"

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern for ``rlike``. Unlike ``$``, this rejects a trailing newline."""
    return rf"\A{pattern}\z"


def is_equivalent_type(left: DataType, right: DataType) -> bool:
    """Return whether two types represent the same values. In UTC, timestamps with and without a time zone do."""
    return left == right or (
        isinstance(left, _TIMESTAMP_TYPES) and isinstance(right, _TIMESTAMP_TYPES)
    )


def safe_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast column ``name`` from ``source_type`` to ``target_type``. Malformed or out-of-range values become null."""
    column = quote_identifier(name)
    sql_type = target_type.simpleString()
    if not _is_castable(source_type, target_type):
        return expr(f"cast(NULL AS {sql_type})")
    cast_sql = f"try_cast({column} AS {sql_type})"
    pattern = _get_validation_pattern(target_type)
    if not isinstance(source_type, StringType) or pattern is None:
        return expr(cast_sql)
    if isinstance(target_type, (DoubleType, FloatType)):
        # Strings that overflow parse as infinity, which requires an exponent or a very large number of digits.
        no_overflow = f"octet_length({column}) < 39 AND NOT contains({column}, 'e') AND NOT contains({column}, 'E')"
        cast_sql = f"if({no_overflow} OR abs({cast_sql}) < double('Infinity'), {cast_sql}, NULL)"
    return expr(
        f"if({column} RLIKE r'{anchor_pattern(f' *{pattern} *')}', {cast_sql}, NULL)"
    )


def _is_castable(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, NullType):
        return False
    if (
        source_type == target_type
        or isinstance(source_type, StringType)
        or isinstance(target_type, StringType)
    ):
        return True
    if isinstance(target_type, _TIMESTAMP_TYPES):
        return isinstance(source_type, (*_TIMESTAMP_TYPES, DateType, NumericType))
    return isinstance(source_type, (NumericType, BooleanType))


def _get_validation_pattern(target_type: DataType) -> str | None:
    if isinstance(target_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(target_type, NumericType):
        return _NUMBER_PATTERN
    return _TIMESTAMP_PATTERN if isinstance(target_type, _TIMESTAMP_TYPES) else None
