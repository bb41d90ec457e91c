"""Audits of the bronze-to-gold transformation and the resulting facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from flagfall.codes import CODE_SETS
from flagfall.functions.digests import checksum, row_hash
from flagfall.functions.measures import revenue, rows, trips, unexplained_amount
from flagfall.functions.money import coalesce_to_zero, sum_money
from flagfall.functions.times import month_label, month_start
from flagfall.operators.dimensions import build_code_dimension
from flagfall.operators.facts import rule_violations, is_rejected
from flagfall.operators.ranking import exact_percentiles, linear_blocks
from flagfall.operators.rowsets import null_safe_join, union_all
from flagfall.schemas import FACT_VALUES, ROUTE
from flagfall.sources.scratch import materialize


def reject_counts(bronze: DataFrame) -> DataFrame:
    """Count violations of each rule and total rejected rows per month and vendor. A row can violate several rules."""
    return bronze.groupBy("ingestion_month", col("VendorID").alias("vendor_id")).agg(
        rows("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in rule_violations().items()
        ),
        count_if(is_rejected()).alias("rejected_rows"),
    )


def orphan_keys(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return code and location foreign keys with no matching dimension row. Facts are aggregated before the join."""
    members = [
        build_code_dimension(facts.sparkSession, codes).select(
            lit(codes.key), codes.key
        )
        for codes in CODE_SETS
    ]
    members += [
        dim_location.select(lit(fk_column), "location_id") for fk_column in ROUTE
    ]
    dimension_keys = union_all(df.toDF("fk_column", "key_value") for df in members)
    keys = ", ".join(
        f"'{name}', {name}" for name in [*(codes.key for codes in CODE_SETS), *ROUTE]
    )
    fact_keys = (
        facts.selectExpr(
            "total_amount",
            "pickup_timestamp",
            f"stack({len(members)}, {keys}) AS (fk_column, key_value)",
        )
        .dropna(subset="key_value")
        .groupBy("fk_column", "key_value")
        .agg(
            rows("fact_rows"),
            revenue(),
            F.min("pickup_timestamp").alias("first_pickup"),
            F.max("pickup_timestamp").alias("last_pickup"),
        )
    )
    return fact_keys.join(dimension_keys, ["fk_column", "key_value"], "left_anti")


def reconcile(gold: DataFrame, expected: DataFrame) -> DataFrame:
    """Classify each ingestion month of gold facts as ``ok``, ``stale``, ``missing`` or ``orphaned``.

    A row-level comparison would shuffle both tables in full. Instead, each side is aggregated map-side into a
    checksum of 64-bit hashes over all its values.
    """

    def summarize_by_month(facts: DataFrame, is_gold: bool) -> DataFrame:
        hashed = facts.select(
            "ingestion_month", "total_amount", row_hash(FACT_VALUES).alias("hash")
        )
        summary = hashed.groupBy("ingestion_month").agg(
            rows("facts"), revenue(), checksum("hash").alias("checksum")
        )
        return summary.withColumn("is_gold", lit(is_gold))

    summaries = summarize_by_month(gold, True).union(
        summarize_by_month(expected, False)
    )
    metrics = "struct(facts, revenue, checksum)"
    return summaries.groupBy("ingestion_month").agg(
        expr("sum(if(is_gold, facts, 0)) AS gold_rows"),
        expr("sum(if(is_gold, 0, facts)) AS expected_rows"),
        coalesce_to_zero(expr("sum(if(is_gold, revenue, 0))")).alias("gold_revenue"),
        coalesce_to_zero(expr("sum(if(is_gold, 0, revenue))")).alias(
            "expected_revenue"
        ),
        expr(
            f"""CASE WHEN NOT bool_or(is_gold) THEN 'missing' WHEN bool_and(is_gold) THEN 'orphaned'
                     WHEN min({metrics}) = max({metrics}) THEN 'ok' ELSE 'stale' END AS status"""
        ),
    )


def component_gaps(facts: DataFrame) -> DataFrame:
    """Summarize discrepancies between trip totals and the sum of their charges, per pickup month and vendor."""
    gaps = facts.withColumn("gap", unexplained_amount())
    totals = gaps.groupBy(
        month_start("pickup_timestamp").alias("pickup_month"), "vendor_id"
    ).agg(
        trips(),
        expr("count_if(gap > 0) AS over_trips"),
        expr("count_if(gap < 0) AS under_trips"),
        sum_money("gap").alias("net_gap"),
        coalesce_to_zero(expr("max(abs(gap))")).alias("max_abs_gap"),
    )
    return totals.withColumn("pickup_month", month_label("pickup_month"))


def fare_outliers(facts: DataFrame, min_trips: int = 5, fence: int = 3) -> DataFrame:
    """Return facts whose fare exceeds ``Q3 + fence * IQR`` for their route and rate code."""
    keys = [*ROUTE, "rate_code_id"]
    fares = facts.dropna(subset=[*ROUTE, "fare_amount"]).select(
        *keys, "vendor_id", "pickup_timestamp", "fare_amount"
    )
    quartiles = exact_percentiles(
        fares,
        keys,
        "fare_amount",
        linear_blocks("fare_amount", 0.01),
        {"q1_fare": 25, "q3_fare": 75, "dearest": 100},
    )
    threshold = f"q3_fare + {fence} * (q3_fare - q1_fare)"
    # Join back only groups with an outlier. Materializing them lets Spark see if they are small enough to broadcast.
    outlier_groups = materialize(
        quartiles.filter(f"total >= {min_trips} AND dearest > {threshold}").drop(
            "total", "dearest"
        )
    )
    return null_safe_join(fares, outlier_groups, keys).filter(
        f"fare_amount > {threshold}"
    )
