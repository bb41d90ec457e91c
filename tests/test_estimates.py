"""Compare sketch estimates with exact results on inputs that exceed the sketch capacity."""

import math

import numpy as np
import pytest

from flagfall.plans.analytics.queries import approx_distinct_routes
from flagfall.plans.registry import prepend_views
from flagfall.reports.sketches import monthly_quantiles
from tests.comparing import connect_duckdb, collect_rows
from tests.samples import facts, trip


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark):
    trips_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "timestamp_seconds(1735689600 + id * 50) AS pickup_timestamp",
        "cast(pmod(hash(id), 20000) / 100 + 1 AS decimal(10,2)) AS total_amount",
        """float(CASE WHEN id % 50 = 0 THEN 'NaN' WHEN id % 25 = 0 THEN 'Infinity' ELSE string(id % 977) END)
           AS trip_distance""",
        "float(exp(pmod(hash(id, 1), 5000) / 1000)) AS trip_duration_minutes",
    )
    exact = trips_df.selectExpr(
        "*", "date_format(pickup_timestamp, 'yyyy-MM') AS period"
    ).toPandas()
    estimates = collect_rows(monthly_quantiles(trips_df))
    assert len(estimates) == 3 * 3 * 5
    for period, measure, percentile, trip_count, estimate in estimates:
        ordered = np.sort(
            exact[measure][(exact.period == period) | (period == "all")].to_numpy(float)
        )
        min_rank = np.searchsorted(ordered, estimate, "left") + 1
        max_rank = np.searchsorted(ordered, estimate, "right")
        tolerance = 0.002 * trip_count + 1
        assert trip_count == len(ordered) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= trip_count * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_of_single_trip_equal_its_values(spark):
    estimates = monthly_quantiles(facts(spark, [trip(trip_distance=math.inf)])).select(
        "measure", "estimate"
    )
    expected = {
        ("total_amount", 10.0),
        ("trip_distance", math.inf),
        ("trip_duration_minutes", 10.0),
    }
    assert set(collect_rows(estimates)) == expected


def test_merged_monthly_sketches_approximate_exact_distinct_counts(spark, snapshots):
    sql = """SELECT period, count(*), count(DISTINCT route),
                    count(DISTINCT (vendor_id, pickup_timestamp, dropoff_timestamp, route))
             FROM (SELECT *, (pickup_location_id, dropoff_location_id) AS route,
                          unnest([pickup_month, year(pickup_date) || '-Q' || quarter(pickup_date), 'all']) AS period
                   FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL)
             GROUP BY period"""
    exact = {
        period: counts
        for period, *counts in connect_duckdb(snapshots / "sf0.01")
        .execute(prepend_views(sql))
        .fetchall()
    }
    actual = {
        period: counts
        for period, *counts in collect_rows(
            approx_distinct_routes(spark, str(snapshots / "sf0.01"))
        )
    }
    assert actual.keys() == exact.keys()
    for period, (fact_rows, *estimates) in actual.items():
        assert fact_rows == exact[period][0]
        assert estimates == pytest.approx(exact[period][1:], rel=0.03, abs=2)
