"""Build the five dimension tables and resolve code labels from effective-dated mappings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lead, lit, max_by, when

from flagfall.codes import CODE_SETS, CodeSet
from flagfall.functions.times import date_id, date_sql
from flagfall.schemas import DIM_LOCATION, DROPOFF, PICKUP


def build_code_dimension(spark: SparkSession, code_set: CodeSet) -> DataFrame:
    """Build a code dimension as an inline table, so the planner knows its exact size."""
    values_sql = ", ".join(
        f"({code}, '{label}')" for code, label in code_set.members.items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS codes({code_set.key}, {code_set.label})"
    )


def locations(zones: DataFrame) -> DataFrame:
    """Build the location dimension from the zone lookup without cleaning rows or deduplicating ids."""
    return zones.selectExpr(
        "try_cast(LocationID AS int)", "Borough", "Zone", "service_zone"
    ).toDF(*DIM_LOCATION.names)


def with_trip_dates(bronze: DataFrame) -> DataFrame:
    """Add the ``pickup_date`` and ``dropoff_date`` of each bronze row."""
    return bronze.selectExpr(
        "*",
        f"{date_sql(PICKUP)} AS pickup_date",
        f"{date_sql(DROPOFF)} AS dropoff_date",
    )


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct ``pickup_date`` and ``dropoff_date`` values as ``full_date``, using a single scan."""
    return (
        df.selectExpr("explode(array(pickup_date, dropoff_date)) AS full_date")
        .dropna()
        .distinct()
    )


def get_trip_dates(bronze: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff dates of all bronze rows, including invalid rows."""
    return distinct_dates(with_trip_dates(bronze))


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build the date dimension from a ``full_date`` column. Weeks are ISO weeks, and day 1 is Sunday."""
    return dates.select(
        date_id("full_date").alias("date_id"),
        "full_date",
        expr("year(full_date) AS year"),
        expr("month(full_date) AS month"),
        expr("date_format(full_date, 'MMMM') AS month_name"),
        expr("day(full_date) AS day"),
        expr("dayofweek(full_date) AS day_of_week"),
        expr("date_format(full_date, 'EEEE') AS day_name"),
        expr("weekofyear(full_date) AS week_of_year"),
        expr("quarter(full_date) AS quarter"),
        expr("weekday(full_date) >= 5 AS is_weekend"),
    )


def code_usage(facts: DataFrame) -> DataFrame:
    """Count ``fact_rows`` per ``code_set`` and ``code`` for all three code sets in one pass."""
    combination_counts = facts.groupBy(
        *(col(code_set.key).alias(code_set.name) for code_set in CODE_SETS)
    ).count()
    unpivoted = combination_counts.unpivot(
        "count", [code_set.name for code_set in CODE_SETS], "code_set", "code"
    )
    return unpivoted.groupBy("code_set", "code").agg(F.sum("count").alias("fact_rows"))


def _mapping_reject_reason() -> Column:
    is_known_code_set = coalesce(
        col("code_set").isin([code_set.name for code_set in CODE_SETS]), lit(False)
    )
    return (
        when(~is_known_code_set, "unknown_code_set")
        .when(isnull("code"), "null_code")
        .when(isnull("valid_from"), "null_valid_from")
    )


def unusable_mappings(mappings: DataFrame) -> DataFrame:
    """Return the invalid label mappings, with the first failed check as ``reason``."""
    return mappings.withColumn("reason", _mapping_reject_reason()).dropna(
        subset="reason"
    )


def build_label_history(mappings: DataFrame) -> DataFrame:
    """Build each code's SCD Type 2 label history, from ``valid_from`` to ``valid_until`` (exclusive; null if open).

    Entries with the same effective date are deduplicated by highest ``entry_id``, so a code's intervals never overlap.
    """
    versions = (
        mappings.filter(_mapping_reject_reason().isNull())
        .groupBy("code_set", "code", "valid_from")
        .agg(max_by("label", "entry_id").alias("label"))
    )
    code_window = Window.partitionBy("code_set", "code").orderBy("valid_from")
    return versions.withColumn("valid_until", lead("valid_from").over(code_window))


def is_valid_on(as_of_date: Column) -> Column:
    """Check whether a row from :func:`build_label_history` is in effect on ``as_of_date``."""
    return (col("valid_from") <= as_of_date) & (
        isnull("valid_until") | (as_of_date < col("valid_until"))
    )


def labels_as_of(mappings: DataFrame, as_of_date: date) -> DataFrame:
    """Return the labels in effect on ``as_of_date``, one row per code set and code."""
    return (
        build_label_history(mappings)
        .filter(is_valid_on(lit(as_of_date)))
        .select("code_set", "code", "label", "valid_from")
    )
