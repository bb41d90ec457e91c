"""Estimate the effective meter tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, covar_pop, expr

from flagfall.codes import STANDARD_RATE
from flagfall.functions.measures import is_plausible_ride, trips
from flagfall.functions.times import month_label, month_start

# Treat distance and time as collinear when their 1 - r^2 is below this threshold, i.e. within floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def monthly_tariffs(
    facts: DataFrame, min_trips: int = 30, max_fare: int = 500
) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes for each month's plausible standard-rate rides.

    With two regressors the normal equations have a closed-form solution in means and covariances, so all months are
    fitted in one aggregation. Months with too few trips or no unique solution are excluded.
    """
    metered_trips = facts.filter(is_plausible_ride()).filter(
        f"rate_code_id = {STANDARD_RATE} AND fare_amount > 0 AND fare_amount <= {max_fare}"
    )
    # x is miles, t is minutes and y is the fare; two-letter columns hold their covariances.
    observations = metered_trips.withColumn(
        "month", month_start("pickup_timestamp")
    ).selectExpr(
        "month",
        "double(trip_distance) AS x",
        "double(trip_duration_minutes) AS t",
        "double(fare_amount) AS y",
    )
    moments = observations.groupBy("month").agg(
        trips(),
        *(avg(name).alias(name) for name in "xty"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("xx", "tt", "yy", "xt", "xy", "ty")
        ),
    )
    solvable_months = moments.withColumn("det", expr("xx * tt - xt * xt")).filter(
        f"trips >= {min_trips} AND det > {_COLLINEARITY_TOLERANCE} * xx * tt"
    )
    slopes = solvable_months.withColumns(
        {
            "per_mile": expr("(xy * tt - ty * xt) / det"),
            "per_minute": expr("(ty * xx - xy * xt) / det"),
        }
    )
    return slopes.select(
        month_label("month").alias("pickup_month"),
        "trips",
        expr("y - per_mile * x - per_minute * t AS base_fare"),
        "per_mile",
        "per_minute",
        expr("sqrt(greatest(yy - per_mile * xy - per_minute * ty, 0D)) AS rmse"),
    )
