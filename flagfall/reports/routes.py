"""Reports per route, an ordered pair of zones. Facts with a null pickup or dropoff zone are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, greatest, least, row_number

from flagfall.functions.measures import duration_seconds, revenue, trips
from flagfall.functions.times import month_label, month_start, is_on_weekend
from flagfall.operators.ranking import exact_percentiles, linear_blocks
from flagfall.operators.star import with_borough
from flagfall.schemas import ROUTE


def filter_routed_trips(facts: DataFrame) -> DataFrame:
    """Keep facts with non-null pickup and dropoff zones."""
    return facts.filter(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )


def route_matrix(facts: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean distance and mean duration per route, with the reverse route's trip count."""
    means = [
        avg("trip_distance").alias("avg_distance"),
        avg("trip_duration_minutes").alias("avg_minutes"),
    ]
    matrix = filter_routed_trips(facts).groupBy(*ROUTE).agg(trips(), revenue(), *means)
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(least(*ROUTE), greatest(*ROUTE))
    )
    outbound_trips = expr("if(pickup_location_id = dropoff_location_id, 0, trips)")
    return matrix.withColumn("return_trips", bidirectional_trips - outbound_trips)


def top_routes(facts: DataFrame, dim_location: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` busiest routes per pickup borough and month, breaking ties by revenue, then by zone ids."""
    monthly = (
        filter_routed_trips(facts)
        .groupBy(month_start("pickup_timestamp").alias("month"), *ROUTE)
        .agg(trips(), revenue())
    )
    rank_window = Window.partitionBy("month", "borough").orderBy(
        desc("trips"), desc("revenue"), *ROUTE
    )
    ranked = with_borough(monthly, dim_location).withColumn(
        "route_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("route_rank") <= count).select(
        month_label("month").alias("pickup_month"),
        "borough",
        "route_rank",
        *ROUTE,
        "trips",
        "revenue",
    )


def heavy_routes(facts: DataFrame, share: float = 0.0015) -> DataFrame:
    """Return the heavy hitters: routes that account for at least ``share`` of all trips.

    The counts are exact. A task's partial counts are bounded by the number of zone pairs, which makes them as
    small as a frequency sketch, and unlike sketches they are merged in parallel.
    """
    counts = (
        filter_routed_trips(facts)
        .groupBy(*ROUTE)
        .agg(expr("count(*) AS estimated_trips"))
    )
    return counts.filter(
        col("estimated_trips") >= counts.agg(F.sum("estimated_trips") * share).scalar()
    )


def duration_percentiles(
    facts: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of trip duration in whole seconds per route, separately for weekdays and weekends."""
    durations = filter_routed_trips(facts).select(
        *ROUTE,
        is_on_weekend("pickup_timestamp").alias("is_weekend"),
        duration_seconds().alias("seconds"),
    )
    percent_by_column = {f"p{percent}_seconds": percent for percent in percents}
    percentiles = exact_percentiles(
        durations,
        [*ROUTE, "is_weekend"],
        "seconds",
        linear_blocks("seconds"),
        percent_by_column,
    )
    return percentiles.withColumnRenamed("total", "trips")
