"""Time-series monitors for feed gaps, load delays, volume anomalies and distribution drift.

Each monitor first aggregates trips into time buckets, so the input to its window functions grows with the
length of the history and not with the number of trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    datediff,
    lag,
    lead,
    to_date,
    weekday,
    when,
)

from flagfall.functions.measures import rows, trips
from flagfall.functions.times import (
    SECONDS_PER_HOUR,
    date_of,
    is_month,
    month_label,
    month_start,
)
from flagfall.months import PUBLICATION_LAG
from flagfall.operators.rowsets import null_safe_join
from flagfall.schemas import PICKUP

# SQL for the features monitored for drift. Distances are binned by whole mile, with one bin for 30 and above (and NaN).
_DRIFT_FEATURES = {
    "vendor_id": "vendor_id",
    "payment_type_id": "payment_type_id",
    "pickup_location_id": "pickup_location_id",
    "passenger_count": "passenger_count",
    "trip_distance": "int(least(trip_distance, 30.0F))",
}


def feed_gaps(bronze: DataFrame, longer_than: int = 6 * SECONDS_PER_HOUR) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds between a vendor's consecutive pickups.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last pickup are needed.
    """
    pickups = bronze.selectExpr(
        "VendorID AS vendor_id", f"unix_seconds({PICKUP}) AS second"
    ).dropna()
    buckets = pickups.groupBy(
        "vendor_id", F.expr(f"floor(second / {longer_than}) AS slot")
    ).agg(F.min("second").alias("resumed"), F.max("second").alias("last_seen"))
    gaps = buckets.withColumn(
        "stopped",
        lag("last_seen").over(Window.partitionBy("vendor_id").orderBy("slot")),
    )
    return gaps.filter(f"resumed - stopped > {longer_than}").selectExpr(
        "vendor_id",
        "timestamp_seconds(stopped) AS gap_start",
        "timestamp_seconds(resumed) AS gap_end",
        "resumed - stopped AS gap_seconds",
    )


def load_delays(bronze: DataFrame) -> DataFrame:
    """Return the due date, first load time and delay for every month in bronze's range, including missing months.

    A month is due on the first day of the month in which its file is normally published.
    """
    loads = bronze.groupBy("ingestion_month", "ingestion_timestamp").count()
    loaded_months = (
        loads.filter(is_month("ingestion_month"))
        .groupBy(to_date("ingestion_month").alias("month"))
        .agg(rows("loads"), F.min("ingestion_timestamp").alias("first_loaded_at"))
    )
    # The window sees one row per month. Each row is exploded to fill in missing months before the next loaded one.
    fill_until = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), "month"
    )
    all_months = loaded_months.withColumn("until", fill_until).selectExpr(
        "*", "posexplode(sequence(month, until, INTERVAL 1 MONTH)) AS (gap, first_day)"
    )
    schedule = all_months.select(
        month_label("first_day").alias("ingestion_month"),
        add_months("first_day", PUBLICATION_LAG).alias("due_on"),
        F.expr("if(gap = 0, loads, 0) AS loads"),
        F.expr("if(gap = 0, first_loaded_at, NULL) AS first_loaded_at"),
    )
    status_sql = "CASE WHEN loads = 0 THEN 'missing' WHEN days_late > 0 THEN 'late' ELSE 'on_time' END"
    return schedule.withColumn(
        "days_late", datediff("first_loaded_at", "due_on")
    ).withColumn("status", F.expr(status_sql))


def volume_anomalies(
    facts: DataFrame, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare daily trip counts, including zeros, with the median for the same weekday over the previous four weeks."""
    daily = facts.groupBy(date_of("pickup_timestamp").alias("pickup_date")).agg(trips())
    # Deriving the date range from the counts, rather than from the dates alone, lets both branches share one scan.
    active_date_sql = "if(trips > 0, pickup_date, NULL)"
    date_range = daily.agg(
        F.expr(f"sequence(min({active_date_sql}), max({active_date_sql})) AS days")
    )
    all_days = date_range.selectExpr(
        "explode(days) AS pickup_date", "0L AS trips"
    ).union(daily)
    counts = all_days.groupBy("pickup_date").agg(F.sum("trips").alias("trips"))

    baseline_window = (
        Window.partitionBy(weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-4, -1)
    )
    trimmed_sum = (
        F.sum("trips").over(baseline_window)
        - F.min("trips").over(baseline_window)
        - F.max("trips").over(baseline_window)
    )
    status_sql = f"""CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline' WHEN trips < baseline * {low} THEN 'low'
                      WHEN trips > baseline * {high} THEN 'high' ELSE 'normal' END"""
    with_baseline = counts.withColumn(
        "baseline", when(count("trips").over(baseline_window) == 4, trimmed_sum / 2)
    )
    return with_baseline.withColumn("status", F.expr(status_sql))


def distribution_drift(facts: DataFrame) -> DataFrame:
    """Compute the total variation distance per feature and month from the latest earlier month that has facts."""
    features_sql = ", ".join(
        f"'{name}', {expr}" for name, expr in _DRIFT_FEATURES.items()
    )
    with_month = facts.withColumn("month", month_start("pickup_timestamp"))
    unpivoted = with_month.selectExpr(
        "month", f"stack({len(_DRIFT_FEATURES)}, {features_sql}) AS (feature, value)"
    )
    counts = unpivoted.groupBy("feature", "month", "value").agg(trips())
    monthly_totals = (
        counts.groupBy("feature", "month")
        .agg(F.sum("trips").alias("total"))
        .withColumn(
            "next_month",
            lead("month").over(Window.partitionBy("feature").orderBy("month")),
        )
    )

    # Emit each share for its own month and negated for the next, so that summing per value gives the difference.
    signed_shares = null_safe_join(
        counts, monthly_totals, ["feature", "month"]
    ).selectExpr(
        "feature",
        "value",
        "stack(2, month, date(NULL), trips / total, next_month, month, -trips / total) AS (month, previous, share)",
    )
    share_deltas = signed_shares.groupBy("feature", "month", "value").agg(
        F.sum("share").alias("shift"), F.max("previous").alias("previous")
    )
    drift = share_deltas.groupBy(
        "feature", month_label("month").alias("pickup_month")
    ).agg(
        month_label(F.max("previous")).alias("previous_month"),
        F.expr("least(sum(abs(shift)) / 2, 1D) AS drift"),
        F.expr("count_if(previous IS NULL) AS new_values"),
    )
    return drift.filter("concat(pickup_month, previous_month) IS NOT NULL")
