"""Reports on trip demand by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, dense_rank, expr

from flagfall.functions.measures import is_plausible_ride, revenue, trips
from flagfall.functions.money import coalesce_to_zero, ratio, sum_money
from flagfall.functions.times import (
    SECONDS_PER_HOUR,
    date_of,
    date_sql,
    hour_of,
    is_on_weekend,
)
from flagfall.operators.star import deduplicate_locations, with_borough


def weekly_pattern(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Count trips by borough, weekday and hour, with a daily average over that weekday's dates with any trip citywide."""
    time_cols = [
        date_of("pickup_timestamp").alias("day"),
        hour_of("pickup_timestamp").alias("pickup_hour"),
    ]
    hourly = (
        with_borough(facts, dim_location)
        .groupBy("borough", *time_cols)
        .agg(
            trips(),
            F.sum("passenger_count").alias("riders"),
            count("passenger_count").alias("counted"),
        )
        .withColumn("day_of_week", dayofweek("day"))
    )
    weekday_window = Window.partitionBy("day_of_week")
    ranked = hourly.withColumn(
        "nth_day", dense_rank().over(weekday_window.orderBy("day"))
    )
    return (
        ranked.withColumn("days", F.max("nth_day").over(weekday_window))
        .groupBy("borough", "day_of_week", "pickup_hour")
        .agg(
            F.sum("trips").alias("trips"),
            ratio("sum(trips)", "max(days)").alias("trips_per_day"),
            ratio("sum(riders)", "sum(counted)").alias("avg_passengers"),
        )
    )


def hourly_speed(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Compute average speed of plausible rides by pickup borough and hour, also relative to the borough's fastest hour."""
    time_cols = [
        is_on_weekend("pickup_timestamp").alias("is_weekend"),
        hour_of("pickup_timestamp").alias("pickup_hour"),
    ]
    zone_totals = (
        facts.filter(is_plausible_ride())
        .groupBy("pickup_location_id", *time_cols)
        .agg(
            trips(),
            F.sum("trip_distance").alias("miles"),
            F.sum("trip_duration_minutes").alias("minutes"),
        )
    )
    speeds = (
        with_borough(zone_totals, dim_location)
        .groupBy("borough", "is_weekend", "pickup_hour")
        .agg(
            F.sum("trips").alias("trips"),
            ratio("sum(miles)", "sum(minutes) / 60").alias("mph"),
        )
    )
    max_mph = F.max("mph").over(Window.partitionBy("borough", "is_weekend"))
    return speeds.withColumn("share_of_best", col("mph") / max_mph)


def airport_trips(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Count weekly trips ``from`` and ``to`` each airport by the other end's borough. Airport to airport counts twice."""
    locations = deduplicate_locations(dim_location)
    for endpoint in ("pickup", "dropoff"):
        lookup = locations.selectExpr(
            *(
                f"{name} {endpoint}_{name}"
                for name in ("location_id", "borough", "is_airport")
            )
        )
        facts = facts.join(lookup, f"{endpoint}_location_id", "left")
    endpoints = facts.filter("pickup_is_airport OR dropoff_is_airport").selectExpr(
        """stack(2, pickup_is_airport, pickup_location_id, 'from', dropoff_borough,
                    dropoff_is_airport, dropoff_location_id, 'to', pickup_borough)
           AS (is_airport, airport_location_id, direction, other_borough)""",
        f"trunc({date_sql('pickup_timestamp')}, 'week') AS week_start",
        "total_amount",
        "airport_fee",
    )
    return (
        endpoints.filter("is_airport")
        .groupBy("airport_location_id", "direction", "week_start", "other_borough")
        .agg(
            trips(),
            revenue(),
            coalesce_to_zero(sum_money("airport_fee")).alias("airport_fees"),
        )
    )


def net_flow(facts: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and clock hour, with a running total since midnight."""
    events = facts.selectExpr(
        """stack(2, pickup_location_id, pickup_timestamp, false, dropoff_location_id, dropoff_timestamp, true)
           AS (location_id, time, arrives)"""
    ).dropna(subset="location_id")
    hour_start = expr(
        f"timestamp_seconds(floor(unix_seconds(time) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR}) AS hour_start"
    )
    hourly = (
        events.groupBy("location_id", hour_start)
        .agg(
            expr("count_if(NOT arrives) AS departures"),
            expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_arrivals", expr("arrivals - departures"))
    )
    day_window = Window.partitionBy("location_id", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return hourly.withColumn("day_balance", F.sum("net_arrivals").over(day_window))
