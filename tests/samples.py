"""Helpers for building small synthetic trips, landing files and lookup tables for tests."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.operators.facts import to_facts
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE, Landing
from flagfall.sources.tables import Table

Row = dict[str, Any]

LOADED_AT = datetime(2025, 6, 1)


def trip(
    pickup: str | datetime = "2025-01-15 08:00:00", seconds: float = 600, **changes: Any
) -> Row:
    """Build a valid bronze row whose ingestion month matches its pickup month, then apply any overrides."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "VendorID": 2,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 8.0,
        "extra": 0.0,
        "mta_tax": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": 10.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "ingestion_timestamp": LOADED_AT,
        "source_file": FILE_NAME_TEMPLATE.format(month=f"{pickup_time:%Y-%m}"),
        "ingestion_month": f"{pickup_time:%Y-%m}",
    } | changes


def dollars(amount: int) -> Decimal:
    return Decimal(f"{amount}.00")


def arrow_table(rows: Iterable[Mapping[str, Any]], schema: StructType) -> pa.Table:
    """Build an Arrow table with the schema's columns, using timezone-naive timestamps to match the source files."""
    fields = to_arrow_schema(schema.toNullable())
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in fields
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(naive_fields))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    schema: StructType = schemas.BRONZE,
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema.toNullable())


def facts(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return to_facts(make_df(spark, rows))


def make_df_from_tuples(
    spark: SparkSession, schema: StructType, *rows: tuple
) -> DataFrame:
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def zones(spark: SparkSession, *extra_zones: tuple) -> DataFrame:
    default_zones = [
        (1, "Harbour", "Quay", "Core"),
        (2, "Hills", "Airfield", "Airport"),
    ]
    return make_df_from_tuples(spark, schemas.ZONE_LOOKUP, *default_zones, *extra_zones)


def make_reject_thresholds(spark: SparkSession, max_reject_rate: float) -> DataFrame:
    """Build quality thresholds that treat a reject rate above `max_reject_rate` as an error."""
    return make_df_from_tuples(
        spark,
        schemas.QUALITY_THRESHOLDS,
        (1, "reject_rate", None, max_reject_rate, "error"),
    )


def write_landing_file(
    landing: Landing,
    month: str,
    rows: Iterable[Row] | pa.Table,
    schema: StructType = schemas.TRIP,
) -> None:
    """Write a monthly Parquet file to the landing directory."""
    table = rows if isinstance(rows, pa.Table) else arrow_table(rows, schema)
    pq.write_table(
        table, Path(landing.location.path, FILE_NAME_TEMPLATE.format(month=month))
    )


def list_data_files(table: Table) -> set[str]:
    """Return the table's Parquet file paths, relative to its root. Spark never reuses a file name."""
    root = Path(table.location.path)
    return {str(file.relative_to(root)) for file in root.rglob("*.parquet")}


def values(df: DataFrame, column: str) -> Counter:
    """Count the occurrences of each value in a column."""
    return Counter(row[0] for row in df.select(column).collect())


def months_in(table: Table) -> Counter:
    return values(table.read(), "ingestion_month")
