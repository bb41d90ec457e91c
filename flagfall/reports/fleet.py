"""Fleet reports: peak concurrency, pooling potential and wait times between fares.

These reports avoid self-joining trips. They count events per second and run a sweep line over one day at a time, so
a window partition never holds much more than 86,400 rows, however busy its zone or route is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, lit

from flagfall.functions.measures import trips
from flagfall.functions.money import ratio
from flagfall.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, month_label
from flagfall.reports.routes import filter_routed_trips
from flagfall.schemas import ROUTE, TRIP_IDENTITY

_PICKUP_SECONDS = "unix_seconds(pickup_timestamp)"
_DROPOFF_SECONDS = "unix_seconds(dropoff_timestamp)"


def _epoch_day_sql(seconds_sql: str) -> str:
    return f"floor(({seconds_sql}) / {SECONDS_PER_DAY})"


def _explode_days_sql(start_sql: str, end_sql: str) -> str:
    """Build SQL that replicates a row to each day overlapping a range of epoch seconds, so sweeps can cross midnight."""
    return f"explode(sequence({_epoch_day_sql(start_sql)}, {_epoch_day_sql(end_sql)})) AS day"


def daily_peaks(facts: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent trips and the first second at which it is reached."""
    events = facts.selectExpr(
        f"stack(2, {_PICKUP_SECONDS}, 1, {_DROPOFF_SECONDS}, -1) AS (second, change)"
    )
    per_second = (
        events.groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", expr(_epoch_day_sql("second")))
    )
    running_totals = per_second.withColumn(
        "rise", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    )
    daily = running_totals.groupBy("day").agg(
        F.sum("change").alias("net"),
        F.max("rise").alias("rise"),
        expr(
            f"max_by(second, rise * {SECONDS_PER_DAY} - pmod(second, {SECONDS_PER_DAY})) AS risen_at"
        ),
        expr(f"min(second) = day * {SECONDS_PER_DAY} AS changes_at_midnight"),
    )

    # Carry the count forward across days. This is the only single-partition step, and it sees one row per day.
    global_window = Window.orderBy("day")
    with_closing = daily.withColumns(
        {
            "closing": F.sum("net").over(global_window),
            "next_day": lead("day").over(global_window),
        }
    )
    # Forward-fill days without events with the number of trips still in progress at the end of the previous day.
    filled = with_closing.selectExpr(
        "*", "explode(sequence(day, if(closing > 0, next_day - 1, day))) AS date"
    )
    peak_at_event_sql = "date = day AND (rise > 0 OR changes_at_midnight)"
    return filled.selectExpr(
        "date_from_unix_date(int(date)) AS trip_date",
        f"closing - if(date = day, net, 0) + if({peak_at_event_sql}, rise, 0) AS peak_trips",
        f"timestamp_seconds(if({peak_at_event_sql}, risen_at, date * {SECONDS_PER_DAY})) AS peak_at",
    ).filter("peak_trips > 0")


def pooling_potential(facts: DataFrame, within: int = 300) -> DataFrame:
    """Count distinct trips per month and zone that start at most ``within`` seconds from another on the same route."""
    pickups = (
        filter_routed_trips(facts)
        .select(*TRIP_IDENTITY)
        .distinct()
        .selectExpr(*ROUTE, f"{_PICKUP_SECONDS} AS second")
    )
    per_second = pickups.groupBy(*ROUTE, "second").agg(trips())
    exploded = per_second.selectExpr(
        "*", _explode_days_sql(f"second - {within}", f"second + {within}")
    )

    # Count trips in range as the difference of two running sums, so the cost doesn't depend on how many there are.
    route_window = Window.partitionBy(*ROUTE, "day").orderBy("second")
    trips_through_end = F.sum("trips").over(
        route_window.rangeBetween(Window.unboundedPreceding, within)
    )
    trips_before_start = F.sum("trips").over(
        route_window.rangeBetween(Window.unboundedPreceding, -within - 1)
    )
    with_partners = exploded.withColumn(
        "partners", trips_through_end - coalesce(trips_before_start, lit(0)) - 1
    )
    month = expr("trunc(date_from_unix_date(int(day)), 'month') AS pickup_month")
    totals = (
        with_partners.filter(f"day = {_epoch_day_sql('second')}")
        .groupBy(month, "pickup_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            expr("sum(if(partners > 0, trips, 0)) AS shareable_trips"),
            expr("sum(trips * partners) AS partner_links"),
        )
    )
    return totals.withColumn("pickup_month", month_label("pickup_month"))


def waits_for_next_fare(
    facts: DataFrame, patience: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count dropoffs per zone and hour followed by a pickup there within ``patience`` seconds, with the mean wait."""
    endpoints_sql = f"pickup_location_id, {_PICKUP_SECONDS}, true, dropoff_location_id, {_DROPOFF_SECONDS}, false"
    events = facts.selectExpr(
        f"stack(2, {endpoints_sql}) AS (zone, second, hails)"
    ).dropna(subset="zone")
    per_second = events.groupBy("zone", "second").agg(
        expr("count_if(NOT hails) AS dropoffs"),
        expr("max(if(hails, second, NULL)) AS pickup"),
    )
    exploded = per_second.selectExpr(
        "*", _explode_days_sql(f"coalesce(pickup - {patience}, second)", "second")
    )

    # Sorting descending makes the frame grow by one row at a time; a shrinking frame would be rescanned for each row.
    lookahead_window = (
        Window.partitionBy("zone", "day")
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    waits = exploded.withColumn(
        "wait", F.min("pickup").over(lookahead_window) - col("second")
    )
    return (
        waits.filter(f"dropoffs > 0 AND day = {_epoch_day_sql('second')}")
        .withColumn("served", expr(f"if(wait <= {patience}, dropoffs, 0)"))
        .groupBy(
            expr("zone AS dropoff_location_id"),
            expr(
                f"int(pmod(second, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR}) AS dropoff_hour"
            ),
        )
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum("served").alias("served"),
            ratio("sum(served * wait)", "sum(served)").alias("avg_wait_seconds"),
        )
    )
