"""Test each report's trickiest rule on a few trips against hand-calculated results.

By default, a trip goes from zone 1 (Harbour) to zone 2 (Hills, an airport) on Wednesday 15 January 2025
at 08:00. It covers 2 miles in 10 minutes and costs $8 plus a $2 tip, paid by card.
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from flagfall.codes import VENDORS
from flagfall.operators.dimensions import locations
from flagfall.reports import demand, fleet, network, revenue, routes
from flagfall.schemas import CODE_MAPPINGS
from tests.comparing import assert_same_rows
from tests.samples import dollars, facts, make_df_from_tuples, trip, zones


@pytest.fixture
def places(spark):
    """Build the location dimension from a lookup with three rows for zone 1, whose minimum borough is Harbour.

    Zone 3 is a second airport.
    """
    duplicate_zones = [(1, "Quayside", "Quay", "Core"), (1, None, None, "airport")]
    return locations(zones(spark, *duplicate_zones, (3, "Marsh", "Strip", "Airport")))


def between(pickup_zone, dropoff_zone, *args, **overrides):
    return trip(*args, PULocationID=pickup_zone, DOLocationID=dropoff_zone, **overrides)


def test_monthly_growth_is_null_when_comparison_month_is_missing(spark):
    totals = {"2024-01": 10.0, "2024-12": 20.0, "2025-01": 30.0, "2025-03": 5.0}
    trips = [
        trip(f"{month}-09 10:00:00", total_amount=total)
        for month, total in totals.items()
    ]
    growth_df = revenue.monthly_growth(facts(spark, trips)).drop(
        "trips", "revenue", "avg_total"
    )
    expected = [
        ("2024-01", dollars(10), None, None),
        ("2024-12", dollars(30), None, None),
        ("2025-01", dollars(30), 0.5, 2.0),
        ("2025-03", dollars(35), None, None),
    ]
    assert_same_rows(growth_df, expected)


def test_rolling_window_counts_days_without_trips(spark):
    days = ["2024-12-26", "2025-01-01", "2025-01-02", "2025-01-22", "2025-01-23"]
    totals_df = revenue.rolling_totals(
        facts(spark, [between(None, 2, f"{day} 10:00:00") for day in days])
    )
    expected = zip(
        map(date.fromisoformat, days),
        [1, 2, 2, 1, 2],
        map(dollars, [10, 20, 30, 40, 40]),
        strict=True,
    )
    assert_same_rows(
        totals_df.select("pickup_date", "trips_7d", "revenue_28d"), expected
    )


def test_rollup_distinguishes_null_locations_from_subtotals(spark, places):
    trips = [
        trip(total_amount=60.0),
        between(None, 2, total_amount=30.0),
        between(99, 2),
    ]
    rollup_df = revenue.geographic_rollup(facts(spark, trips), places).drop(
        "year", "quarter", "revenue"
    )
    expected = [
        ("total", None, None, 3, 1.0),
        ("borough", "Harbour", None, 1, 0.6),
        ("borough", None, None, 2, 0.4),
        ("zone", "Harbour", 1, 1, 1.0),
        ("zone", None, None, 1, 0.75),
        ("zone", None, 99, 1, 0.25),
    ]
    assert_same_rows(rollup_df, expected)


def test_cube_groups_null_and_unknown_codes_as_unmapped(spark):
    null_fields = {"tip_amount": None, "passenger_count": None}
    cube_df = revenue.code_cube(
        facts(
            spark,
            [
                trip(),
                trip(VendorID=None, **null_fields),
                trip(VendorID=5, **null_fields),
            ],
        )
    )
    assert cube_df.count() == 3 * 2 * 2
    by_vendor_df = cube_df.filter(
        "payment_type_desc = '(all)' AND rate_code_desc = '(all)'"
    )
    expected = [
        (VENDORS.members[2], 1, dollars(2), 1),
        ("(unmapped)", 2, dollars(0), 0),
        ("(all)", 3, dollars(2), 1),
    ]
    assert_same_rows(
        by_vendor_df.select("vendor_name", "trips", "tips", "passengers"), expected
    )


def test_payment_mix_uses_label_effective_on_pickup_date(spark):
    entries = [(7, "Card", 10), (9, "Card or wallet", 20), (8, "Typo", 20)]
    mappings = [
        (entry_id, "payment_type", 1, label, date(2025, 1, day))
        for entry_id, label, day in entries
    ]
    pickup_times = ["09 23:59:59", "10 00:00:00", "19 23:59:59", "20 00:00:00"]
    facts_df = facts(
        spark, [trip(f"2025-01-{pickup_time}") for pickup_time in pickup_times]
    )
    mix_df = revenue.payment_mix(
        facts_df, make_df_from_tuples(spark, CODE_MAPPINGS, *mappings)
    ).select("label", "trips", "trip_share")
    assert_same_rows(
        mix_df, [(None, 1, 0.25), ("Card", 2, 0.5), ("Card or wallet", 1, 0.25)]
    )


def test_median_tip_rate_averages_two_middle_values(spark, places):
    fares_and_tips = [
        (10.0, 0.0),
        (10.0, 1.0),
        (20.0, 6.0),
        (10.0, 13.0),
        (0.0, 5.0),
        (10.0, -1.0),
        (10.0, None),
    ]
    trips = [
        *(trip(fare_amount=fare, tip_amount=tip) for fare, tip in fares_and_tips),
        trip(payment_type=2),
    ]
    assert_same_rows(
        revenue.tip_rates(facts(spark, trips), places), [("Harbour", 8, 4, 3, 0.4, 0.2)]
    )


def test_negative_surcharge_is_summed_but_not_counted_as_charged(spark):
    trips = [trip(extra=extra, airport_fee=None) for extra in (2.5, -1.0, None)]
    totals_df = revenue.surcharge_totals(facts(spark, trips))
    assert totals_df.count() == 6
    charges_df = totals_df.filter("charge IN ('extra', 'airport_fee')").drop(
        "pickup_month", "vendor_id"
    )
    assert_same_rows(
        charges_df,
        [("extra", 1, 1, Decimal("1.50")), ("airport_fee", 0, 3, dollars(0))],
    )


def test_tied_totals_are_split_across_decile_boundaries(spark):
    deciles_df = revenue.revenue_deciles(
        facts(spark, [trip(total_amount=total) for total in [1.0, *[5.0] * 10, 49.0]])
    )
    revenues = [6, 5, 5, 5, 5, 10, 5, 5, 5, 49]
    expected = [
        (
            n + 1,
            2 if n in (0, 5) else 1,
            dollars(revenues[n]),
            sum(revenues[: n + 1]) / 100,
        )
        for n in range(10)
    ]
    assert_same_rows(deciles_df.drop("min_total", "max_total"), expected)


def test_trips_per_day_divides_by_citywide_weekday_count(spark, places):
    trips = [trip(passenger_count=count) for count in (0.0, 3.0, None)]
    trips.append(between(2, 1, "2025-01-22 23:00:00", passenger_count=None))
    pattern_df = demand.weekly_pattern(facts(spark, trips), places)
    assert_same_rows(
        pattern_df, [("Harbour", 4, 8, 3, 1.5, 1.5), ("Hills", 4, 23, 1, 0.5, None)]
    )


def test_speed_is_total_distance_over_total_time(spark, places):
    implausible_trips = [
        trip(seconds=59),
        trip(seconds=3 * 3_600 + 1),
        trip(trip_distance=100.5),
    ]
    trips = [
        trip(),
        trip(seconds=3_000, trip_distance=1.0),
        trip("2025-01-15 03:00:00"),
        trip("2025-01-18 08:00:00"),
    ]
    speeds_df = demand.hourly_speed(
        facts(spark, trips + implausible_trips), places
    ).drop("borough")
    assert_same_rows(
        speeds_df,
        [(False, 8, 2, 3.0, 0.25), (False, 3, 1, 12.0, 1.0), (True, 8, 1, 12.0, 1.0)],
    )


def test_trip_between_airports_is_counted_for_both(spark, places):
    trips = [
        between(2, 3, "2025-01-19 23:59:59", airport_fee=None),
        between(None, 2, "2025-01-20 00:00:00"),
    ]
    traffic_df = demand.airport_trips(
        facts(spark, [*trips, between(1, 1)]), places
    ).drop("trips", "revenue")
    expected = [(2, "from", 13, "Marsh"), (3, "to", 13, "Hills"), (2, "to", 20, None)]
    assert_same_rows(
        traffic_df,
        [
            (airport, direction, date(2025, 1, day), borough, dollars(0))
            for airport, direction, day, borough in expected
        ],
    )


def test_net_flow_balance_resets_at_midnight(spark):
    trips = [between(1, None), between(1, 1, "2025-01-15 23:55:00")]
    flow_df = demand.net_flow(facts(spark, trips)).select(
        "hour_start", "net_arrivals", "day_balance"
    )
    hours = [datetime(2025, 1, 15, 8), datetime(2025, 1, 15, 23), datetime(2025, 1, 16)]
    assert_same_rows(flow_df, zip(hours, [-1, -1, 1], [-1, -2, 1], strict=True))


def test_back_to_back_trips_are_not_concurrent(spark):
    trips = [
        trip("2025-01-13 12:00:00", 3 * 86_400),
        trip(),
        trip("2025-01-15 08:10:00.9"),
    ]
    peaks = [(13, 1, 12), (14, 1, 0), (15, 2, 8), (16, 1, 0)]
    expected = [
        (date(2025, 1, day), peak, datetime(2025, 1, day, hour))
        for day, peak, hour in peaks
    ]
    assert_same_rows(fleet.daily_peaks(facts(spark, trips)), expected)


def test_pooling_matches_across_month_boundary_and_deduplicates_trips(spark):
    pickup_times = ["2025-01-31 23:58:00"] * 2 + [
        "2025-02-01 00:03:00.9",
        "2025-02-01 00:08:01",
    ]
    trips = [*map(trip, pickup_times), between(1, 3, "2025-02-01 00:00:00")]
    assert_same_rows(
        fleet.pooling_potential(facts(spark, trips)),
        [("2025-01", 1, 1, 1, 1), ("2025-02", 1, 3, 1, 1)],
    )


def test_wait_ends_at_first_pickup_strictly_after_dropoff(spark):
    arrivals = [
        trip(f"2025-01-15 {time}") for time in ("23:09:59", "23:10:00", "23:40:00")
    ]
    trips = [
        *arrivals,
        trip("2025-01-16 00:10:00"),
        between(2, None, "2025-01-16 00:20:00"),
    ]
    assert_same_rows(
        fleet.waits_for_next_fare(facts(spark, trips)),
        [(2, 23, 3, 2, 2_700.0), (2, 0, 1, 0, None)],
    )


def test_route_matrix_counts_return_trips_from_reverse_route(spark):
    trips = [
        trip(),
        trip(trip_distance=math.nan),
        between(2, 1),
        between(3, 3),
        between(3, 99),
        between(None, 1),
    ]
    matrix_df = routes.route_matrix(facts(spark, trips)).drop("revenue", "avg_minutes")
    assert_same_rows(
        matrix_df,
        [
            (1, 2, 2, math.nan, 1),
            (2, 1, 1, 2.0, 2),
            (3, 3, 1, 2.0, 1),
            (3, 99, 1, 2.0, 0),
        ],
    )


def test_top_routes_are_ranked_by_trips_then_revenue_then_ids(spark, places):
    trips = [
        *(between(1, dropoff_zone) for dropoff_zone in (9, 9, 7, 6, 5, 4, None, None)),
        between(1, 8, total_amount=99.0),
    ]
    top_routes_df = routes.top_routes(facts(spark, trips), places).select(
        "route_rank", "dropoff_location_id"
    )
    assert_same_rows(top_routes_df, enumerate([9, 8, 4, 5, 6], start=1))


def test_heavy_routes_meet_minimum_share_of_trips_with_non_null_routes(spark):
    trips = [trip()] * 2 + [between(2, 1), between(3, 1)] + [between(None, 1)] * 9
    assert_same_rows(routes.heavy_routes(facts(spark, trips), share=0.5), [(1, 2, 2)])


def test_duration_percentiles_are_not_interpolated(spark):
    trips = [trip(seconds=100 * n + 0.5) for n in range(1, 12)] + [
        trip("2025-01-18 08:00:00")
    ]
    expected = [(1, 2, False, 11, 600, 1_000, 1_100), (1, 2, True, 1, 600, 600, 600)]
    assert_same_rows(routes.duration_percentiles(facts(spark, trips)), expected)


def test_catchments_follow_largest_flow_and_break_ties_by_lowest_id(spark):
    flows = [(5, 4), (5, 6), (4, 3), (4, 3), (4, 9), (7, 7)]
    catchments_df = network.catchments(facts(spark, [between(*flow) for flow in flows]))
    expected_chain = [(3, None, 3, 3, 5), (4, 3, 3, 3, 5), (5, 4, 3, 3, 5)]
    assert_same_rows(
        catchments_df, [*expected_chain, (6, None, 6, 1, 0), (9, None, 9, 1, 0)]
    )
