"""Column-level profiling of bronze: null rates, invalid rates and numeric statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from flagfall.codes import PAYMENT_TYPES, RATE_CODES, VENDORS, CodeSet
from flagfall.functions.measures import rows
from flagfall.operators.rowsets import null_safe_join
from flagfall.schemas import DOUBLE, DROPOFF, PICKUP, TRIP
from flagfall.sources.layouts import timestamp_month_sql

_LOCATIONS = ("PULocationID", "DOLocationID")
_INFINITY_SQL = "double('Infinity')"


def _validity_rules() -> dict[str, str]:
    """Return a SQL predicate per trip column that is false for invalid values; missing values are not invalid."""

    def in_code_set(column: str, codes: CodeSet) -> str:
        return f"{column} IN {tuple(codes.members)}"

    # NaN sorts above infinity, so the upper bound excludes both.
    measures = [field.name for field in TRIP if field.dataType == DOUBLE]
    rules = {name: f"{name} >= 0 AND {name} < {_INFINITY_SQL}" for name in measures}
    rules |= {
        name: f"{name} > 0 AND {name} < {_INFINITY_SQL}"
        for name in ("trip_distance", "total_amount")
    }
    rules |= {name: f"{name} <=> known_{name}" for name in _LOCATIONS}
    return rules | {
        "VendorID": in_code_set("VendorID", VENDORS),
        "payment_type": in_code_set("payment_type", PAYMENT_TYPES),
        "RatecodeID": in_code_set("RatecodeID", RATE_CODES),
        "store_and_fwd_flag": "store_and_fwd_flag IN ('Y', 'N')",
        PICKUP: f"{timestamp_month_sql(PICKUP)} = ingestion_month",
        DROPOFF: f"unix_seconds({DROPOFF}) > unix_seconds({PICKUP})",
    }


def null_invalid_rates(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute row, null and invalid counts and rates per ingestion month and trip column in a single scan."""
    location_ids = zones.select("LocationID").distinct()
    for name in _LOCATIONS:
        bronze = bronze.join(
            location_ids.toDF(f"known_{name}"), expr(f"{name} = known_{name}"), "left"
        )
    counters = ", ".join(
        f"struct('{name}' AS column_name, count_if({name} IS NULL) AS null_rows, "
        f"count_if(NOT ({rule})) AS invalid_rows)"
        for name, rule in _validity_rules().items()
    )
    per_month = bronze.groupBy("ingestion_month").agg(
        rows("row_count"), expr(f"array({counters}) AS counters")
    )
    return per_month.selectExpr(
        "ingestion_month", "row_count", "inline(counters)"
    ).selectExpr(
        "ingestion_month",
        "column_name",
        "row_count",
        "null_rows",
        "invalid_rows",
        "null_rows / row_count AS null_rate",
        "invalid_rows / row_count AS invalid_rate",
    )


def numeric_profile(bronze: DataFrame) -> DataFrame:
    """Profile each numeric trip column: row counts, plus the exact distinct count and statistics of finite values.

    A single scan builds a histogram per column, and all statistics are weighted aggregates over it. Variance uses
    deviations from the mean rather than raw squares, so it is numerically stable for near-constant columns.
    """
    names = [field.name for field in TRIP if isinstance(field.dataType, NumericType)]
    values = bronze.selectExpr(
        f"posexplode(array({', '.join(names)})) AS (position, value)"
    )
    histogram = values.groupBy("position", "value").agg(rows("copies"))
    histogram = histogram.withColumn(
        "finite", expr(f"if(abs(value) < {_INFINITY_SQL}, value, NULL)")
    )

    def count_rows_sql(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    means = histogram.groupBy("position").agg(
        expr(
            f"try_divide(sum(finite * copies), {count_rows_sql('finite IS NOT NULL')}) AS mean"
        )
    )
    finite_rows = count_rows_sql("finite IS NOT NULL")
    counts = {
        "null_rows": count_rows_sql("value IS NULL"),
        "nonfinite_rows": count_rows_sql("value IS NOT NULL AND finite IS NULL"),
        "finite_rows": finite_rows,
        "zero_rows": count_rows_sql("finite = 0"),
        "negative_rows": count_rows_sql("finite < 0"),
        "distinct_values": "count(finite)",
    }
    statistics = {
        "min_value": "min(finite)",
        "max_value": "max(finite)",
        "mean_value": "max(mean)",
        "stddev_value": f"sqrt(try_divide(sum(copies * pow(finite - mean, 2)), {finite_rows} - 1))",
    }
    profile = (
        null_safe_join(histogram, means, ["position"])
        .groupBy("position")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in (counts | statistics).items()))
    )
    columns = bronze.sparkSession.tvf.posexplode(lit(names)).toDF(
        "position", "column_name"
    )
    return (
        null_safe_join(columns, profile, ["position"], "left")
        .drop("position")
        .fillna(0, list(counts))
    )
