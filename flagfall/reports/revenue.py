"""Revenue reports by month, location, code, tip and price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    expr,
    inline,
    lit,
    quarter,
    struct,
    year,
)

from flagfall.codes import CARD_PAYMENT, CODE_SETS, PAYMENT_TYPES
from flagfall.functions.measures import revenue, rows, total_tips, trips
from flagfall.functions.money import sum_subtotals, coalesce_to_zero, ratio, sum_money
from flagfall.functions.times import date_of, hour_of, month_label, month_start
from flagfall.operators.dimensions import (
    build_code_dimension,
    is_valid_on,
    build_label_history,
)
from flagfall.operators.ranking import (
    compute_distribution,
    linear_blocks,
    log_blocks,
    with_running_count,
    value_at,
)
from flagfall.operators.star import with_borough
from flagfall.schemas import CHARGES

SURCHARGES = [
    charge for charge in CHARGES if charge not in ("fare_amount", "tip_amount")
]


def filter_card_trips(facts: DataFrame) -> DataFrame:
    """Keep card trips with a positive fare and a non-negative tip. Meters record tips for card payments only."""
    return facts.filter(
        f"payment_type_id = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount >= 0"
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue, with month-over-month and year-over-year growth."""
    monthly = facts.groupBy(month_start("pickup_timestamp").alias("month")).agg(
        trips(), revenue()
    )
    # Replicate each month to the two later months that use it as a baseline. A missing month leaves that baseline null.
    exploded = monthly.withColumn("lag", expr("explode(array(0, 1, 12))"))
    with_baselines = exploded.groupBy(add_months("month", "lag").alias("month")).agg(
        expr("max(if(lag = 0, trips, NULL)) AS trips"),
        expr("max(if(lag = 0, revenue, NULL)) AS revenue"),
        expr("max(if(lag = 1, revenue, NULL)) AS month_before"),
        expr("max(if(lag = 12, revenue, NULL)) AS year_before"),
    )
    ytd_window = Window.partitionBy(year("month")).orderBy("month")
    return with_baselines.dropna(subset="trips").select(
        month_label("month").alias("pickup_month"),
        "trips",
        "revenue",
        ratio("revenue", "trips").alias("avg_total"),
        coalesce_to_zero(F.sum("revenue").over(ytd_window)).alias("ytd_revenue"),
        ratio("revenue - month_before", "month_before").alias("mom_growth"),
        ratio("revenue - year_before", "year_before").alias("yoy_growth"),
    )


def rolling_totals(facts: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Compute daily trips and revenue per zone, with trailing totals over each number of calendar days in ``spans``."""
    grouped = facts.groupBy(
        "pickup_location_id", date_of("pickup_timestamp").alias("pickup_date")
    )
    zone_window = Window.partitionBy("pickup_location_id").orderBy("day_number")
    rolling_cols = {}
    for days in spans:
        rolling_window = zone_window.rangeBetween(1 - days, 0)
        rolling_cols[f"trips_{days}d"] = F.sum("trips").over(rolling_window)
        rolling_cols[f"revenue_{days}d"] = coalesce_to_zero(
            F.sum("cents").over(rolling_window) * expr("0.01BD")
        )
    daily = grouped.agg(trips(), revenue()).selectExpr(
        "*", "unix_date(pickup_date) AS day_number", "bigint(revenue * 100) AS cents"
    )
    return daily.withColumns(rolling_cols).drop("day_number", "cents")


def geographic_rollup(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Roll up quarterly revenue to ``zone``, ``borough`` and ``total`` levels, with each row's share of its parent."""
    pickup_date = date_of("pickup_timestamp")
    quarter_cols = [
        year(pickup_date).alias("year"),
        quarter(pickup_date).alias("quarter"),
    ]
    zone_totals = with_borough(
        facts.groupBy(*quarter_cols, "pickup_location_id").agg(trips(), revenue()),
        dim_location,
    )
    hierarchy = ["year", "quarter", "borough", "pickup_location_id"]
    rollup = zone_totals.groupingSets(
        [hierarchy, hierarchy[:3], hierarchy[:2]], *hierarchy
    ).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level"
        ),
        F.sum("trips").alias("trips"),
        sum_subtotals("revenue"),
    )
    parent_window = Window.partitionBy(
        "year", "quarter", "level", expr("if(level = 'zone', borough, NULL)")
    )
    return rollup.withColumn("parent", F.sum("revenue").over(parent_window)).select(
        *hierarchy[:2],
        "level",
        *hierarchy[2:],
        "trips",
        "revenue",
        ratio("revenue", "parent").alias("share_of_parent"),
    )


def code_cube(facts: DataFrame) -> DataFrame:
    """Compute totals for every combination of vendor, payment and rate labels, with ``(all)`` marking the subtotals.

    The cube expands its input eightfold, so the facts are pre-aggregated by code combination.
    """
    code_totals = facts.groupBy(*(code_set.key for code_set in CODE_SETS)).agg(
        trips(), revenue(), total_tips(), F.sum("passenger_count").alias("passengers")
    )
    for code_set in CODE_SETS:
        code_totals = code_totals.join(
            build_code_dimension(facts.sparkSession, code_set), code_set.key, "left"
        )
    label_cols = [code_set.label for code_set in CODE_SETS]
    passengers = expr("coalesce(sum(passengers), 0) AS passengers")
    return (
        code_totals.fillna("(unmapped)", label_cols)
        .cube(*label_cols)
        .agg(
            F.sum("trips").alias("trips"),
            sum_subtotals("revenue"),
            sum_subtotals("tips"),
            passengers,
        )
        .fillna("(all)", label_cols)
    )


def payment_mix(facts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute the monthly payment mix using point-in-time labels, joined to daily totals rather than to single trips."""
    daily = facts.groupBy(
        date_of("pickup_timestamp").alias("day"), "payment_type_id"
    ).agg(trips(), revenue())
    labels = build_label_history(mappings).filter(col("code_set") == PAYMENT_TYPES.name)
    labelled = daily.join(
        labels, expr("payment_type_id = code") & is_valid_on(col("day")), "left"
    )
    mix = labelled.groupBy(
        month_label("day").alias("pickup_month"), "payment_type_id", "label"
    ).agg(F.sum("trips").alias("trips"), sum_subtotals("revenue"))
    return mix.withColumn(
        "trip_share",
        col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month")),
    )


def tip_rates(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Compute the overall tip rate and the exact median per-trip rate for card trips, by pickup borough and hour."""
    group_cols = ["borough", "pickup_hour"]
    card_trips = with_borough(filter_card_trips(facts), dim_location).withColumn(
        "pickup_hour", hour_of("pickup_timestamp")
    )
    amount_counts = card_trips.groupBy(*group_cols, "tip_amount", "fare_amount").agg(
        rows("copies")
    )
    with_rate = amount_counts.withColumn("rate", ratio("tip_amount", "fare_amount"))
    distribution = with_running_count(
        with_rate, group_cols, log_blocks("rate"), "rate", "copies"
    )
    return distribution.groupBy(*group_cols).agg(
        F.sum("copies").alias("trips"),
        expr("sum(if(rate > 0, copies, 0)) AS tipped_trips"),
        ratio("sum(tip_amount * copies)", "sum(fare_amount * copies)").alias(
            "tip_rate"
        ),
        (
            (
                value_at("rate", "(total + 1) div 2")
                + value_at("rate", "total div 2 + 1")
            )
            / 2
        ).alias("median_tip_rate"),
    )


def surcharge_totals(facts: DataFrame) -> DataFrame:
    """Sum each tax, toll and surcharge by month and vendor."""
    charge_structs = [
        struct(
            lit(charge).alias("charge"),
            expr(f"count_if({charge} > 0) AS charged_trips"),
            expr(f"count_if({charge} IS NULL) AS unknown_trips"),
            coalesce_to_zero(sum_money(charge)).alias("amount"),
        )
        for charge in SURCHARGES
    ]
    monthly = facts.groupBy(
        month_start("pickup_timestamp").alias("month"), "vendor_id"
    ).agg(array(charge_structs).alias("all"))
    return monthly.select(
        month_label("month").alias("pickup_month"), "vendor_id", inline("all")
    )


def revenue_deciles(facts: DataFrame) -> DataFrame:
    """Compute revenue by exact decile of trip total, cheapest first, without sorting individual trips.

    Each distinct total covers a known range of ranks, which is then split at the decile boundaries.
    """
    distribution = compute_distribution(
        facts, [], "total_amount", linear_blocks("total_amount", 0.01)
    )
    explode_deciles_sql = (
        "explode(sequence(10 * before div total, 10 * (before + copies - 1) div total))"
    )
    overlap_sql = "least(before + copies, ((tenth + 1) * total + 9) div 10) - greatest(before, (tenth * total + 9) div 10)"
    allocations = distribution.withColumn(
        "tenth", expr(explode_deciles_sql)
    ).withColumn("trips", expr(overlap_sql))
    deciles = allocations.groupBy(expr("int(tenth + 1) AS decile")).agg(
        F.sum("trips").alias("trips"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
        coalesce_to_zero(expr("sum(total_amount * trips)")).alias("revenue"),
    )
    # These two unpartitioned windows process at most ten rows.
    return deciles.withColumn(
        "cumulative_share",
        ratio("sum(revenue) OVER (ORDER BY decile)", "sum(revenue) OVER ()"),
    )
