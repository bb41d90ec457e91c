"""Approximate quantiles and distinct counts from mergeable sketches whose size doesn't depend on the trip count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BinaryType

from flagfall.functions.digests import row_hash
from flagfall.functions.measures import rows, trips
from flagfall.functions.times import month_label, month_sql, month_start
from flagfall.reports.routes import filter_routed_trips
from flagfall.schemas import BIGINT, DATE, ROUTE, TRIP_IDENTITY, schema
from flagfall.sources.layouts import by_month
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Table

MEASURES = ("total_amount", "trip_distance", "trip_duration_minutes")
DISTINCT_SKETCHES = schema(
    month=DATE, fact_rows=BIGINT, routes=BinaryType(), distinct_trips=BinaryType()
)

# KLL with this k has a rank error under 0.07% at 99% confidence. HLL with 2^15 registers has an error of about 0.6%.
_KLL_K = 4_096
_HLL_LOG_REGISTERS = 15
_MERGE_GROUPS = 64

# Sketches ignore NaN, which should sort highest. These sentinels exceed any finite 32-bit float or amount.
_INFINITY_SENTINEL = 1e300
_NAN_SENTINEL = 1e301


def _encode_sentinels(measure: str) -> Column:
    value = col(measure).cast("double")
    return when(isnan(value), _NAN_SENTINEL).otherwise(
        least(value, lit(_INFINITY_SENTINEL))
    )


def _group_by_month_and_salt(facts: DataFrame) -> GroupedData:
    """Group by month and a salt, so that no single reducer has to merge every scan task's sketch for a month."""
    salt = (spark_partition_id() % _MERGE_GROUPS).alias("share")
    return facts.select(
        "*", month_start("pickup_timestamp").alias("month"), salt
    ).groupBy("month", "share")


def monthly_quantiles(
    facts: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate price, distance and duration quantiles per month and for ``all``. Each estimate is an observed value."""
    partial_sketches = _group_by_month_and_salt(facts).agg(
        trips(),
        *(
            kll_sketch_agg_double(_encode_sentinels(name), _KLL_K).alias(name)
            for name in MEASURES
        ),
    )
    periods = partial_sketches.withColumn(
        "period", explode(array(month_label("month"), lit("all")))
    )
    merged = periods.groupBy("period").agg(
        F.sum("trips").alias("trips"),
        *(kll_merge_agg_double(name, _KLL_K).alias(name) for name in MEASURES),
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percent / 100 for percent in percents])
    )
    estimates = merged.unpivot(
        ["period", "trips"], MEASURES, "measure", "sketch"
    ).select(
        "period",
        "measure",
        "trips",
        explode(map_from_arrays(lit(list(percents)), quantiles)),
    )
    decoded = estimates.replace(
        {_INFINITY_SENTINEL: math.inf, _NAN_SENTINEL: math.nan}, subset="value"
    )
    return decoded.selectExpr(
        "period", "measure", "key AS percent", "trips", "value AS estimate"
    )


def sketch_table(spark: SparkSession, path: PathLike) -> Table:
    """Return the table for :func:`distinct_sketches`, partitioned by month so a reload replaces only its own row."""
    return Table(
        spark, path, DISTINCT_SKETCHES, by_month(month_sql("month"), gather_into=0)
    )


def distinct_sketches(facts: DataFrame) -> DataFrame:
    """Build a row count and HLL sketches of routes and trips per pickup month, from facts with both zones."""
    sketch_keys = {"routes": ROUTE, "distinct_trips": TRIP_IDENTITY}
    partial_sketches = _group_by_month_and_salt(filter_routed_trips(facts)).agg(
        rows("fact_rows"),
        *(
            hll_sketch_agg(row_hash(sketch_keys[name]), _HLL_LOG_REGISTERS).alias(name)
            for name in sketch_keys
        ),
    )
    union_aggs = [hll_union_agg(name).alias(name) for name in sketch_keys]
    return partial_sketches.groupBy("month").agg(
        F.sum("fact_rows").alias("fact_rows"), *union_aggs
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and trips per month, per quarter and for ``all``, using only the monthly sketches."""
    quarter_label = expr("format_string('%04d-Q%d', year(month), quarter(month))")
    periods = sketches.withColumn(
        "period", explode(array(month_label("month"), quarter_label, lit("all")))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("routes", "distinct_trips")
    ]
    return periods.groupBy("period").agg(
        F.sum("fact_rows").alias("fact_rows"), *estimates
    )
