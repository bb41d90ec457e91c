"""Storage layers: the bronze table and the six tables of the gold star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from flagfall import schemas
from flagfall.codes import CODE_SETS
from flagfall.months import validate_months
from flagfall.sources.layouts import (
    Layout,
    by_year_and_month,
    timestamp_month_sql,
    parse_month_sql,
)
from flagfall.sources.storage import Location, PathLike
from flagfall.sources.tables import Table


class Bronze(Table):
    """Conformed trips, partitioned by ingestion month as ``year=YYYY/month=MM``.

    A single copy serves both as a data lake of self-contained Parquet files and as a partitioned table.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        schema_versions = (Location(spark, path) / "_schema").children()
        schema = (
            StructType.fromJson(schema_versions[-1].read_json())
            if schema_versions
            else schemas.BRONZE
        )
        super().__init__(
            spark, path, schema, by_year_and_month(parse_month_sql("ingestion_month"))
        )

    @property
    def trip_schema(self) -> StructType:
        """The columns ingested from source files, excluding ingestion metadata."""
        return StructType(
            [field for field in self.schema if field.name not in schemas.LOAD_COLUMNS]
        )

    def add_column(self, name: str, dtype: DataType) -> None:
        """Add a source column to the schema for future loads. Existing files aren't rewritten and read it as null."""
        if name in self.schema.names and self.schema[name].dataType == dtype:
            return
        if name.lower() in {
            column.lower() for column in [*self.schema.names, *self.layout.folders]
        }:
            raise ValueError(
                f"{self.location} already has a column {name} with another type or spelling"
            )
        self.recover()
        self.schema = StructType([*self.schema]).add(name, dtype)
        (self.location / "_schema" / f"{len(self.schema):04d}.json").write_json(
            self.schema.jsonValue()
        )


class FactTable(Table):
    """Trip facts partitioned by pickup month, for partition pruning, then by ingestion month, which loads overwrite.

    The two months are nearly always equal, so the second level adds no files. Every file is sorted by route and
    vendor, so lookups skip the Parquet pages of other routes; :func:`~flagfall.jobs.upkeep.recluster` enables
    file-level skipping as well. Loads from bronze write through :meth:`unshuffled`.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        layout = Layout(
            folders={
                "pickup_month": timestamp_month_sql("pickup_timestamp"),
                "load_month": parse_month_sql("ingestion_month"),
            },
            month=["load_month"],
            cluster_by=["pickup_location_id", "dropoff_location_id", "vendor_id"],
            gather_into=1,
            defaults={"trip_id": "uuid()"},
            nearly_unique=["trip_id", "pickup_timestamp", "dropoff_timestamp"],
        )
        super().__init__(spark, path, schemas.FACT, layout)

    def picked_up_in(self, months: Sequence[str]) -> DataFrame:
        """Return the facts with a pickup in the given months, regardless of ingestion month."""
        months = validate_months(months)
        paths = [
            partition.location
            for partition in self.month_folders()
            if partition.values["pickup_month"] in months
        ]
        return (
            self.scan(paths)
            .filter(col("pickup_month").isin(months))
            .drop(*self.layout.folders)
        )


class Gold:
    """The star schema, stored as one directory per table under ``root``."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = Location(spark, root)
        self.code_dims = {
            codes.name: Table(spark, self.root / codes.table, codes.schema)
            for codes in CODE_SETS
        }
        self.dim_location = Table(
            spark, self.root / "dim_location", schemas.DIM_LOCATION
        )
        self.dim_date = Table(spark, self.root / "dim_date", schemas.DIM_DATE)
        self.fact_trips = FactTable(spark, self.root / "fact_trips")
        # Not part of the star schema: the thresholds of the latest quality-gated publish, which repairs must respect.
        self.gate_limits = Table(
            spark, self.root / "gate_limits", schemas.QUALITY_THRESHOLDS
        )

    @property
    def tables(self) -> dict[str, Table]:
        tables = [
            *self.code_dims.values(),
            self.dim_location,
            self.dim_date,
            self.fact_trips,
        ]
        return {table.location.name: table for table in tables}

    def read(self) -> dict[str, DataFrame]:
        """Read all six tables, keyed by name."""
        return {name: table.read() for name, table in self.tables.items()}
