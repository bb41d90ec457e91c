"""K-means clustering of zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagfall.functions.times import hour_of
from flagfall.sources.scratch import materialize

_ZONE_COLUMN = "pickup_location_id"
_HOURS = range(24)
_SEEDS = range(20)


def zones_by_rhythm(facts: DataFrame) -> DataFrame:
    """Group zones with enough trips into four clusters, such as commuter, office and nightlife zones."""
    return cluster_zones(build_hourly_profiles(facts))


def build_hourly_profiles(facts: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``peak_hour`` and ``profile`` (24 hourly pickup shares) per zone with at least ``min_trips`` trips."""
    hourly_counts = (
        facts.dropna(subset=_ZONE_COLUMN)
        .groupBy(_ZONE_COLUMN, hour_of("pickup_timestamp").alias("hour"))
        .count()
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    profiles = hourly_counts.groupBy(_ZONE_COLUMN).agg(
        F.sum("count").alias("trips"),
        expr("max_by(hour, count * 24 - hour) AS peak_hour"),
        expr(f"array({shares_sql}) AS profile"),
    )
    return profiles.filter(col("trips") >= min_trips)


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the output of :func:`build_hourly_profiles` with k-means.

    Each cluster is non-empty and is identified by its lowest zone ID.
    """
    assignments = _assign_clusters(materialize(profiles), num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min(_ZONE_COLUMN).alias("cluster_id"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
        ),
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap))"
    return assignments.join(centroids, "cluster").selectExpr(
        _ZONE_COLUMN,
        "trips",
        "peak_hour",
        "cluster_id",
        f"{distance_sql} AS centre_distance",
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # The tolerance only covers rounding error, so k-means runs until assignments stop changing.
    # It can converge with an empty cluster, in which case the next seed is tried.
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-12, maxIter=1_000, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise RuntimeError(f"no split into {num_clusters} non-empty clusters was found")
