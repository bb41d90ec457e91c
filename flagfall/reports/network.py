"""Graph reports with zones as nodes and observed routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from flagfall.functions.measures import duration_seconds, rows
from flagfall.operators.graphs import connected_components, page_rank, shortest_paths
from flagfall.operators.ranking import exact_percentiles, linear_blocks
from flagfall.reports.routes import filter_routed_trips
from flagfall.schemas import ROUTE
from flagfall.sources.scratch import materialize

_IS_INTERZONE_TRIP = "pickup_location_id != dropoff_location_id"


def _materialize_flow_edges(facts: DataFrame) -> DataFrame:
    """Materialize edges weighted by trip count, so that the facts are scanned only once."""
    return materialize(
        filter_routed_trips(facts).groupBy(*ROUTE).count().toDF("src", "dst", "weight")
    )


def flow_rank(facts: DataFrame) -> DataFrame:
    """Compute each zone's weighted PageRank: its long-run share of visits in a random walk over the observed flows."""
    edges = _materialize_flow_edges(facts)
    endpoints = edges.selectExpr(
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, arrivals, departures)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
    )
    return (
        page_rank(edges).join(traffic, "node").withColumnRenamed("node", "location_id")
    )


def fastest_paths(facts: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between zones over routes with at least ``min_trips``, weighted by median duration."""
    durations = (
        facts.filter(_IS_INTERZONE_TRIP)
        .select(*ROUTE, duration_seconds())
        .toDF("src", "dst", "seconds")
    )
    medians = exact_percentiles(
        durations, ["src", "dst"], "seconds", linear_blocks("seconds"), {"cost": 50}
    )
    paths = shortest_paths(medians.filter(col("total") >= min_trips))
    return paths.toDF(
        "from_location_id", "to_location_id", "seconds", "legs", "direct_seconds"
    )


def catchments(facts: DataFrame) -> DataFrame:
    """Group zones into catchments: the connected components formed by each zone's largest flow to another zone."""
    edges = _materialize_flow_edges(facts.filter(_IS_INTERZONE_TRIP))
    endpoints = edges.selectExpr(
        "stack(2, src, dst, weight, dst, NULL, 0L) AS (node, dst, weight)"
    )
    zones = endpoints.groupBy("node").agg(
        expr("min_by(dst, struct(-weight, dst)) AS main_destination"),
        F.sum("weight").alias("departures"),
    )
    top_edges = zones.selectExpr("node AS src", "main_destination AS dst").dropna()
    zone_components = zones.join(connected_components(top_edges), "node", "left")
    zone_components = zone_components.withColumn(
        "component", coalesce("component", "node")
    )
    catchment_totals = zone_components.groupBy("component").agg(
        F.min("node").alias("catchment_id"),
        rows("catchment_zones"),
        F.sum("departures").alias("catchment_trips"),
    )
    return zone_components.join(catchment_totals, "component").selectExpr(
        "node AS location_id",
        "main_destination",
        "catchment_id",
        "catchment_zones",
        "catchment_trips",
    )
