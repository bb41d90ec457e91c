"""Forecast daily pickups per zone for an upcoming month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flagfall.functions.measures import trips
from flagfall.functions.times import date_of
from flagfall.months import validate_months
from flagfall.sources.scratch import materialize

_ZONE_COLUMN = "pickup_location_id"
_RECENT_DAYS = 28

# Priors, in trips: a zone's level shrinks toward its long-run mean, and its weekly seasonality toward the city's.
_LEVEL_PRIOR = 2
_PATTERN_PRIOR = 200


def forecast_month(facts: DataFrame, month: str) -> DataFrame:
    """Return daily forecast, baseline and actual trips in ``month`` for each zone with earlier pickups.

    The baseline is the mean of the same weekday in the last four weeks. The forecast estimates the zone's level from
    all 28 of those days and its weekly seasonality from the full history, which is far less noisy.
    """
    start_sql = f"DATE '{validate_months([month])[0]}-01'"
    by_zone_day = facts.dropna(subset=_ZONE_COLUMN).groupBy(
        _ZONE_COLUMN, date_of("pickup_timestamp").alias("day")
    )
    daily_trips = materialize(by_zone_day.agg(trips()))
    weekday_history = _aggregate_weekday_history(
        daily_trips.withColumn("age", expr(f"datediff({start_sql}, day)")).filter(
            "age > 0"
        )
    )

    zone_window = Window.partitionBy(_ZONE_COLUMN)
    weekday_window = Window.partitionBy("weekday")
    with_city_totals = weekday_history.withColumn(
        "city", F.sum("usual").over(weekday_window) + 1
    )
    with_zone_totals = with_city_totals.withColumns(
        {
            f"all_{name}": F.sum(name).over(zone_window)
            for name in ("recent", "usual", "city")
        }
        | {"history_days": F.max("oldest").over(zone_window)}
    )
    level_sql = f"(all_recent + {_LEVEL_PRIOR}) / ({_RECENT_DAYS} + {_LEVEL_PRIOR} * history_days / all_usual)"
    share_sql = (
        f"(usual + {_PATTERN_PRIOR} * city / all_city) / (all_usual + {_PATTERN_PRIOR})"
    )
    forecast = with_zone_totals.selectExpr(
        _ZONE_COLUMN,
        f"explode(filter(sequence({start_sql}, last_day({start_sql})), day -> weekday(day) = weekday)) AS day",
        f"recent / {_RECENT_DAYS // 7} AS baseline_trips",
        f"7 * ({level_sql}) * ({share_sql}) AS forecast_trips",
    )
    return forecast.join(daily_trips, [_ZONE_COLUMN, "day"], "left").selectExpr(
        _ZONE_COLUMN,
        "day AS forecast_date",
        "coalesce(trips, 0) AS actual_trips",
        "baseline_trips",
        "forecast_trips",
    )


def _aggregate_weekday_history(history: DataFrame) -> DataFrame:
    """Return ``recent`` and full-history (``usual``) trip counts by weekday, with seven rows per zone."""
    return (
        history.withColumn("weekday", expr("explode(sequence(0, 6))"))
        .groupBy(_ZONE_COLUMN, "weekday")
        .agg(
            expr(
                f"sum(if(weekday(day) = weekday AND age <= {_RECENT_DAYS}, trips, 0)) AS recent"
            ),
            expr("sum(if(weekday(day) = weekday, trips, 0)) AS usual"),
            F.max("age").alias("oldest"),
        )
    )
