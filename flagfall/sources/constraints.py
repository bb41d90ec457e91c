"""Schema enforcement on write. Parquet itself enforces neither column types nor NOT NULL constraints."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flagfall.functions.casts import quote_identifier

_NOT_NULL_ERROR_MESSAGE = "null in required column"


class NotNullViolation(ValueError):
    """A write was rejected because a required column contained a null."""


class Constraints:
    """Enforces ``schema`` on writes to a table. Columns with a SQL expression in ``defaults`` may be omitted."""

    def __init__(self, table: str, schema: StructType, defaults: Mapping[str, str]):
        self.table = table
        self.schema = schema
        self.defaults = defaults

    def guard(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Select the schema columns in order, then ``also``. A null in a required column fails the job at runtime.

        The check runs as part of the write, so it needs no extra scan. Run that write inside :meth:`enforcing`.
        """
        input_types = {field.name: field.dataType for field in df.schema}
        null_check_columns = self._unproven(df)
        select_exprs = []
        for field in self.schema:
            expr = quote_identifier(field.name)
            if field.name not in input_types and field.name in self.defaults:
                expr = self.defaults[field.name]
            elif input_types.get(field.name) != field.dataType:
                raise TypeError(
                    f"{self.table} needs a column {field.name} of type {field.dataType.simpleString()}"
                )
            elif field.name in null_check_columns:
                expr = f"coalesce({expr}, raise_error('{_NOT_NULL_ERROR_MESSAGE} {field.name}.'))"
            select_exprs.append(f"{expr} AS {quote_identifier(field.name)}")
        return df.selectExpr(*select_exprs, *also)

    @contextmanager
    def enforcing(self) -> Iterator[None]:
        """Re-raise a failed null check from :meth:`guard` as :class:`NotNullViolation`."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            message = str(error)
            for name in self.schema.names:
                if (
                    f"[USER_RAISED_EXCEPTION] {_NOT_NULL_ERROR_MESSAGE} {name}."
                    in message
                ):
                    raise NotNullViolation(
                        f"{self.table}: {_NOT_NULL_ERROR_MESSAGE} {name}"
                    ) from error
            raise

    def _unproven(self, df: DataFrame) -> list[str]:
        """Return the required columns that are nullable in ``df`` and so need a runtime check."""
        nullable_columns = {field.name for field in df.schema if field.nullable}
        return [
            field.name
            for field in self.schema
            if not field.nullable and field.name in nullable_columns
        ]
