"""Fact-to-dimension joins that preserve one row per fact, even with duplicate or missing dimension keys.

No broadcast hints are used. Spark broadcasts a dimension while its files are below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagfall.codes import CODE_SETS


def deduplicate_locations(dim_location: DataFrame) -> DataFrame:
    """Return ``borough``, ``zone`` and ``is_airport`` per location, using the names that sort first (nulls last)."""
    min_names_sql = "min(struct(isnull(borough) AS no_borough, borough, isnull(zone) AS no_zone, zone)) AS names"
    is_airport_sql = "bool_or(service_zone <=> 'Airport') AS is_airport"
    deduplicated_df = dim_location.groupBy("location_id").agg(
        expr(min_names_sql), expr(is_airport_sql)
    )
    return deduplicated_df.select(
        "location_id", "names.borough", "names.zone", "is_airport"
    )


def with_borough(
    df: DataFrame, dim_location: DataFrame, location_col: str = "pickup_location_id"
) -> DataFrame:
    """Add the ``borough`` of a location column; null for a null or unknown location."""
    boroughs_df = dim_location.groupBy(col("location_id").alias(location_col)).agg(
        F.min("borough").alias("borough")
    )
    return df.join(boroughs_df, location_col, "left")


def labelled_trips(star: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize each fact with labels from all five dimensions. ``star`` holds the six tables by name."""
    trips_df = star["fact_trips"]
    for code_set in CODE_SETS:
        trips_df = trips_df.join(star[code_set.table], code_set.key, "left")
    locations_df = deduplicate_locations(star["dim_location"])
    for role in ("pickup", "dropoff"):
        role_locations_df = locations_df.selectExpr(
            f"location_id {role}_location_id",
            f"borough {role}_borough",
            f"zone {role}_zone",
        )
        role_dates_df = star["dim_date"].selectExpr(
            *(f"{name} {role}_{name}" for name in ("date_id", "day_name", "is_weekend"))
        )
        trips_df = trips_df.join(role_locations_df, f"{role}_location_id", "left").join(
            role_dates_df, f"{role}_date_id", "left"
        )
    return trips_df.select(
        "pickup_timestamp",
        "dropoff_timestamp",
        *(code_set.label for code_set in CODE_SETS),
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "pickup_day_name",
        "pickup_is_weekend",
        "dropoff_day_name",
        "passenger_count",
        "trip_distance",
        "total_amount",
    )
