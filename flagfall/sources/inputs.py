"""Reference data and control inputs: zone lookup, effective-dated code labels, quality thresholds and load requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.operators.conform import match_columns
from flagfall.session import configure_session

CATALOG_PREFIX = "table:"


def read_input(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a catalog table (``table:db.name``), a CSV file with a header, or Parquet, and conform it to ``schema``.

    Columns are matched and cast in the same way as for trip files. A missing column is an error here, since it would
    silently set every label or threshold to null.
    """
    configure_session(spark)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif source.lower().endswith(".csv"):
        df = spark.read.csv(source, header=True, escape='"', multiLine=True)
    else:
        df = spark.read.parquet(source)
    column_match = match_columns(df.schema, schema)
    if column_match.missing:
        raise ValueError(f"{source} lacks the columns {column_match.missing}")
    return df.select(*map(column_match.converted, schema)).toDF(*schema.names)
