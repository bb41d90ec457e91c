"""Conform source rows of any schema to bronze: map columns, cast types, filter by month and add ingestion metadata."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import NullType, StructField, StructType

from flagfall.functions.casts import safe_cast
from flagfall.functions.times import within_month
from flagfall.operators.rowsets import union_all
from flagfall.schemas import PICKUP, TRIP
from flagfall.sources.deliveries import FILE_COLUMNS, Delivery


@dataclass(frozen=True)
class ColumnMatch:
    """Mapping of target columns to source fields, plus the missing target columns and dropped source columns."""

    sources: dict[str, StructField]
    missing: list[str]
    dropped: list[str]

    def converted(self, target: StructField) -> Column:
        source = self.sources.get(target.name, StructField(target.name, NullType()))
        return safe_cast(source.name, source.dataType, target.dataType)


def match_columns(source: StructType, target: StructType = TRIP) -> ColumnMatch:
    """Match columns by exact name, then case-insensitively, since publishers have changed column casing before."""
    source_fields = {}
    for name in target.names:
        case_insensitive_matches = [
            field for field in source if field.name.lower() == name.lower()
        ]
        candidates = [
            field for field in case_insensitive_matches if field.name == name
        ] or case_insensitive_matches
        if len(candidates) > 1:
            raise ValueError(
                f"{name} could be any of {[field.name for field in candidates]}"
            )
        if candidates:
            source_fields[name] = candidates[0]
    matched_names = {field.name for field in source_fields.values()}
    return ColumnMatch(
        source_fields,
        missing=[name for name in target.names if name not in source_fields],
        dropped=[name for name in source.names if name not in matched_names],
    )


def conform_to_schema(
    deliveries: Iterable[Delivery], target: StructType = TRIP
) -> DataFrame:
    """Cast all deliveries to the target schema and union them, keeping ``file_name`` and ``file_month``."""

    def conform_delivery(delivery: Delivery) -> DataFrame:
        match = match_columns(delivery.published, target)
        return delivery.rows.select(*map(match.converted, target), *FILE_COLUMNS).toDF(
            *target.names, *FILE_COLUMNS
        )

    return union_all(map(conform_delivery, deliveries))


def get_non_empty_months(deliveries: Iterable[Delivery]) -> list[str]:
    """Return the sorted months whose source file has at least one row."""
    file_months = union_all(
        delivery.rows.select("file_month") for delivery in deliveries
    ).distinct()
    return sorted(row.file_month for row in file_months.collect())


def is_in_file_month() -> Column:
    """Check whether a conformed row's pickup falls in its file's month. Null if the pickup is null."""
    return within_month(PICKUP, "file_month")


def strays(conformed: DataFrame) -> DataFrame:
    """Return the rows that :func:`to_bronze` drops because the pickup is null or outside the file's month."""
    return conformed.filter(~coalesce(is_in_file_month(), lit(False)))


def to_bronze(conformed: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Filter conformed rows to their file's month and add ingestion metadata. Duplicates are preserved."""
    return stamp(conformed.filter(is_in_file_month()), run_time)


def load_time(run_time: datetime | None = None) -> Column:
    """Return the ingestion timestamp as a literal. Defaults to the current second; naive datetimes are read as UTC."""
    run_time = run_time or datetime.now(UTC).replace(microsecond=0)
    return lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))


def stamp(conformed: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Replace the file columns with the bronze ingestion metadata columns."""
    return conformed.withColumns(
        {
            "ingestion_timestamp": load_time(run_time),
            "source_file": col("file_name"),
            "ingestion_month": col("file_month"),
        }
    ).drop(*FILE_COLUMNS)
