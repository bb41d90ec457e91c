"""Primary and foreign key checks for a stored star schema, since Parquet does not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from flagfall.codes import CODE_SETS
from flagfall.functions.measures import rows
from flagfall.functions.money import coalesce_to_zero
from flagfall.operators.rowsets import union_all

# Maps each fact table foreign key to the dimension whose first column it references.
FOREIGN_KEYS = {codes.key: codes.table for codes in CODE_SETS} | {
    "pickup_location_id": "dim_location",
    "dropoff_location_id": "dim_location",
    "pickup_date_id": "dim_date",
    "dropoff_date_id": "dim_date",
}


def key_counts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and null keys per table, including empty tables. The key is the first column.

    The same scan computes ``revenue`` for the fact table; it is null for the other tables.
    """
    keys = union_all(
        table.selectExpr(
            f"'{name}' AS table_name",
            f"string({table.columns[0]}) AS key",
            f"{'bigint(total_amount * 100)' if name == 'fact_trips' else '0L'} AS cents",
        )
        for name, table in star.items()
    )
    per_key = keys.groupBy("table_name", "key").agg(
        rows("copies"), F.sum("cents").alias("cents")
    )
    counts = per_key.groupBy("table_name").agg(
        F.sum("copies").alias("row_count"),
        count("key").alias("distinct_keys"),
        expr("sum(if(key IS NULL, copies, 0)) AS null_keys"),
        F.sum("cents").alias("cents"),
    )
    table_names = keys.sparkSession.tvf.explode(lit(list(star))).toDF("table_name")
    fact_revenue = when(
        col("table_name") == "fact_trips", coalesce_to_zero(expr("cents * 0.01BD"))
    )
    return (
        table_names.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("revenue", fact_revenue)
        .drop("cents")
    )


def check_star(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint with its ``checked_rows`` and ``violations`` counts.

    Every table gets a ``null_key`` and a ``repeated_key`` check, and the fact table gets an ``unknown_<column>``
    check for each foreign key. Null foreign keys are allowed and are not checked.
    """
    primary_key_checks = key_counts(star).selectExpr(
        "table_name",
        """stack(2, 'null_key', row_count, null_keys, 'repeated_key', row_count, row_count - null_keys - distinct_keys)
           AS (check_name, checked_rows, violations)""",
    )
    return primary_key_checks.union(_count_foreign_key_violations(star))


def key_usage(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fact ``count`` per foreign key ``column`` and ``value``; ``is_member`` flags dimension matches.

    Facts are aggregated by value in a single scan, and only those counts are joined to the dimensions.
    """
    values = (
        star["fact_trips"].unpivot([], list(FOREIGN_KEYS), "column", "value").dropna()
    )
    members = union_all(
        star[table].selectExpr(
            f"'{column}' AS column",
            f"{star[table].columns[0]} AS value",
            "true AS is_member",
        )
        for column, table in FOREIGN_KEYS.items()
    )
    value_counts = values.groupBy("column", "value").count()
    return value_counts.join(members.distinct(), ["column", "value"], "left").fillna(
        False, "is_member"
    )


def _count_foreign_key_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    columns = (
        star["fact_trips"]
        .sparkSession.tvf.explode(lit(list(FOREIGN_KEYS)))
        .toDF("column")
    )
    usage = columns.join(key_usage(star), "column", "left").fillna(0)
    totals = usage.groupBy("column").agg(
        F.sum("count").alias("checked_rows"),
        expr("sum(if(is_member, 0, count)) AS violations"),
    )
    return totals.selectExpr(
        "'fact_trips'", "concat('unknown_', column)", "checked_rows", "violations"
    )
