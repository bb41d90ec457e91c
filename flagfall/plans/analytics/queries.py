"""Revenue, demand, route, fleet and zone network reports on a snapshot's facts."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.sandbox import Sandbox
from flagfall.plans.snapshot import Snapshot
from flagfall.reports import demand, fleet, network, revenue, routes, sketches


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue, with month-over-month and year-over-year growth."""
    return revenue.monthly_growth(Snapshot(spark, data_dir).facts())


def zone_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue per zone, with 7-day and 28-day rolling totals."""
    return revenue.rolling_totals(Snapshot(spark, data_dir).facts())


def zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly revenue at the zone, borough and city levels."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.geographic_rollup(snapshot.facts(), snapshot.locations())


def vendor_payment_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and all subtotals by vendor, payment type and rate code."""
    return revenue.code_cube(Snapshot(spark, data_dir).facts())


def payment_mix_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment mix with point-in-time labels."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.payment_mix(snapshot.facts(), snapshot.code_mappings())


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates for card trips by borough and hour."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.tip_rates(snapshot.facts(), snapshot.locations())


def surcharge_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the taxes, tolls and surcharges collected per vendor and month."""
    return revenue.surcharge_totals(Snapshot(spark, data_dir).facts())


def revenue_by_fare_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of revenue across trip price deciles."""
    return revenue.revenue_deciles(Snapshot(spark, data_dir).facts())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical demand by borough, weekday and hour."""
    snapshot = Snapshot(spark, data_dir)
    return demand.weekly_pattern(snapshot.facts(), snapshot.locations())


def borough_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as average speed by borough and hour, relative to the fastest hour."""
    snapshot = Snapshot(spark, data_dir)
    return demand.hourly_speed(snapshot.facts(), snapshot.locations())


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trips to and from each airport, by origin or destination borough."""
    snapshot = Snapshot(spark, data_dir)
    return demand.airport_trips(snapshot.facts(), snapshot.locations())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs by zone and hour, showing surpluses and shortages."""
    return demand.net_flow(Snapshot(spark, data_dir).facts())


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-zone matrix of trips, revenue, distance and duration."""
    return routes.route_matrix(Snapshot(spark, data_dir).facts())


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes per pickup borough and month."""
    snapshot = Snapshot(spark, data_dir)
    return routes.top_routes(snapshot.facts(), snapshot.locations())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of trip duration per route."""
    return routes.duration_percentiles(Snapshot(spark, data_dir).facts())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.15% of all trips."""
    return routes.heavy_routes(Snapshot(spark, data_dir).facts())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on fleet size."""
    return fleet.daily_peaks(Snapshot(spark, data_dir).facts())


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could have been pooled with another on the same route within five minutes."""
    return fleet.pooling_potential(Snapshot(spark, data_dir).facts())


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times from a dropoff to the next pickup in the same zone."""
    return fleet.waits_for_next_fare(Snapshot(spark, data_dir).facts())


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles of price, distance and duration, per month and overall."""
    return sketches.monthly_quantiles(Snapshot(spark, data_dir).facts())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month, and estimate distinct routes and trips of all periods from the stored sketches."""
    sandbox = Sandbox(spark, data_dir)
    table = sketches.sketch_table(spark, sandbox.root / "sketches")
    table.replace_months(sketches.distinct_sketches(sandbox.data.facts()))
    return sketches.distinct_counts(table.read())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the probability that a random walk over observed trip flows ends there."""
    return network.flow_rank(Snapshot(spark, data_dir).facts())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path travel times between all connected zones, including pairs with no direct trips."""
    return network.fastest_paths(Snapshot(spark, data_dir).facts())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by their strongest outgoing flows."""
    return network.catchments(Snapshot(spark, data_dir).facts())
