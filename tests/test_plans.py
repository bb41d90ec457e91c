"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from flagfall.plans.registry import named_queries
from flagfall.plans.snapshot import Snapshot
from tests.samples import facts, make_df, trip

SINGLE_SCAN_QUERIES = [
    "bronze_column_profile",
    "card_tip_rates",
    "daily_volume_anomalies",
    "dropoff_to_next_pickup",
    "duplicate_trip_audit",
    "fact_stable_keys",
    "fk_orphans",
    "monthly_distribution_drift",
    "monthly_revenue_growth",
    "peak_concurrent_trips",
    "revenue_by_fare_decile",
    "route_duration_percentiles",
    "shareable_trips",
    "zone_revenue_rollup",
]


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text.

    Adaptive query execution is disabled so that the plan shows every branch and reused exchange before execution.
    """

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_physical_plan
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_reports_scan_trips_once_without_python_udfs_or_cross_joins(
    spark, snapshots, explain, name
):
    plan = explain(named_queries()[name](spark, str(snapshots / "sf0.001")))
    assert len(re.findall(r"FileScan.*bronze_trips", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, snapshots, explain):
    plan = explain(
        Snapshot(spark, str(snapshots / "sf0.001"))
        .facts()
        .filter("pickup_location_id = 7")
        .select("extra")
    )
    assert (
        "EqualTo(PULocationID,7)" in plan
        and "GreaterThanOrEqual(total_amount,0.005)" in plan
    )
    assert "tip_amount" not in plan


def test_month_filters_use_partition_pruning(spark, bronze, gold, explain):
    bronze.append(make_df(spark, [trip()]))
    gold.fact_trips.append(facts(spark, [trip()]))
    for read in (bronze.read, gold.fact_trips.read, gold.fact_trips.picked_up_in):
        assert re.search(
            r"PartitionFilters: \[[^]]*2025-01", explain(read(["2025-01"]))
        )


def test_month_coverage_has_no_shuffle_between_explode_and_partial_aggregation(
    spark, snapshots, explain
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = explain(
            named_queries()["requested_month_coverage"](
                spark, str(snapshots / "sf0.001")
            )
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan[plan.index("partial_count") : plan.index("Generate")]
