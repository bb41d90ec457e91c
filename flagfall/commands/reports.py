"""Read-only commands: reports on the stored star schema, and named queries on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.commands.opening import open_gold
from flagfall.models import anomalies, clusters, tariff
from flagfall.operators.star import labelled_trips
from flagfall.plans.registry import named_queries
from flagfall.quality import audits, integrity, lookups, monitors, resends
from flagfall.reports import demand, fleet, network, revenue, routes, sketches
from flagfall.sources.releases import ReleasedGold

# Maps each report to its function and input tables. If none are listed, it receives all tables, keyed by name.
_FACTS = ("fact_trips",)
_FACTS_AND_ZONES = ("fact_trips", "dim_location")
REPORTS = {
    "labelled-trips": (labelled_trips, ()),
    "integrity": (integrity.check_star, ()),
    "orphan-keys": (audits.orphan_keys, _FACTS_AND_ZONES),
    "zone-findings": (lookups.zone_findings, _FACTS_AND_ZONES),
    "component-gaps": (audits.component_gaps, _FACTS),
    "fare-outliers": (audits.fare_outliers, _FACTS),
    "resent-trips": (resends.resent_groups, _FACTS),
    "volume-anomalies": (monitors.volume_anomalies, _FACTS),
    "distribution-drift": (monitors.distribution_drift, _FACTS),
    "monthly-growth": (revenue.monthly_growth, _FACTS),
    "rolling-totals": (revenue.rolling_totals, _FACTS),
    "geographic-rollup": (revenue.geographic_rollup, _FACTS_AND_ZONES),
    "code-cube": (revenue.code_cube, _FACTS),
    "tip-rates": (revenue.tip_rates, _FACTS_AND_ZONES),
    "surcharges": (revenue.surcharge_totals, _FACTS),
    "revenue-deciles": (revenue.revenue_deciles, _FACTS),
    "tariffs": (tariff.monthly_tariffs, _FACTS),
    "quantiles": (sketches.monthly_quantiles, _FACTS),
    "weekly-pattern": (demand.weekly_pattern, _FACTS_AND_ZONES),
    "hourly-speed": (demand.hourly_speed, _FACTS_AND_ZONES),
    "airport-trips": (demand.airport_trips, _FACTS_AND_ZONES),
    "net-flow": (demand.net_flow, _FACTS),
    "route-matrix": (routes.route_matrix, _FACTS),
    "top-routes": (routes.top_routes, _FACTS_AND_ZONES),
    "heavy-routes": (routes.heavy_routes, _FACTS),
    "route-durations": (routes.duration_percentiles, _FACTS),
    "daily-peaks": (fleet.daily_peaks, _FACTS),
    "pooling": (fleet.pooling_potential, _FACTS),
    "next-fare": (fleet.waits_for_next_fare, _FACTS),
    "flow-rank": (network.flow_rank, _FACTS),
    "fastest-paths": (network.fastest_paths, _FACTS),
    "catchments": (network.catchments, _FACTS),
    "zone-clusters": (clusters.zones_by_rhythm, _FACTS),
    "anomalies": (anomalies.score_among_peers, _FACTS),
}


def report(spark: SparkSession, report: str, gold: str) -> DataFrame:
    """Run a report or audit on a stored star schema, using its current release if it has one."""
    report_fn, table_names = REPORTS[report]
    released_gold = ReleasedGold(spark, gold)
    star = (
        released_gold.read()
        if released_gold.release().number
        else open_gold(spark, gold).read()
    )
    return (
        report_fn(*(star[name] for name in table_names))
        if table_names
        else report_fn(star)
    )


def query(spark: SparkSession, query: str, snapshot: str) -> DataFrame:
    """Run a named query on a snapshot. Any data the query writes goes to scratch space."""
    return named_queries()[query](spark, snapshot)
