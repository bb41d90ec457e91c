"""Registration of stored tables in the session catalog, for SQL users and reporting tools."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from flagfall.functions.casts import quote_identifier
from flagfall.sources.tables import Table


def register_tables(tables: Iterable[Table], database: str) -> None:
    """Register each table in ``database`` as an external table named after its directory.

    The catalog stores partition and column metadata, so register again after a load or after adding a column.
    """
    for table in tables:
        spark = table.spark
        table_name = (
            f"{quote_identifier(database)}.{quote_identifier(table.location.name)}"
        )
        schema, partition_columns = table.scan().schema.toNullable(), ", ".join(
            table.layout.folders
        )
        table.location.make_folder()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet LOCATION :path"
            + (f" PARTITIONED BY ({partition_columns})" if partition_columns else ""),
            args={"path": str(table.location.qualified())},
        )
        catalog_columns = spark.table(table_name).columns
        if new_fields := [
            field for field in schema if field.name not in catalog_columns
        ]:
            spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        if partition_columns:
            spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)
