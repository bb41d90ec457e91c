"""Test each audit and monitor on a few trips, with hand-computed expected rows for its trickiest rule.

The malformed values in these tests are intentional.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from flagfall.operators.conform import conform_to_schema
from flagfall.operators.dimensions import locations
from flagfall.quality import (
    audits,
    columns,
    files,
    lookups,
    monitors,
    repeats,
    thresholds,
)
from flagfall.schemas import CODE_MAPPINGS, DROPOFF, PICKUP, QUALITY_THRESHOLDS
from tests.comparing import assert_same_rows
from tests.samples import (
    dollars,
    facts,
    make_df,
    make_df_from_tuples,
    write_landing_file,
    trip,
    zones,
)

FEBRUARY = "2025-02-03 09:00:00"


def test_feed_gaps_flags_pickups_over_six_hours_apart_per_vendor(spark):
    pickup_times = [
        "2025-01-31 12:00:00",
        "2025-01-31 18:00:00.9",
        "2025-02-01 00:00:01",
    ]
    rows = [trip(time, total_amount=0.0) for time in pickup_times] + [
        trip("2025-01-31 20:00:00", VendorID=1)
    ]
    gaps = monitors.feed_gaps(make_df(spark, rows))
    assert_same_rows(
        gaps, [(2, datetime(2025, 1, 31, 18), datetime(2025, 2, 1, 0, 0, 1), 21_601)]
    )


def test_load_delays_reports_skipped_month_as_missing(spark):
    loads = [
        ("2024-12", datetime(2025, 3, 1)),
        ("2024-12", datetime(2025, 9, 1)),
        ("2025-02", datetime(2025, 5, 3)),
    ]
    rows = [
        trip(ingestion_month=month, ingestion_timestamp=time) for month, time in loads
    ]
    delays = monitors.load_delays(make_df(spark, rows)).select(
        "ingestion_month", "loads", "days_late", "status"
    )
    assert_same_rows(
        delays,
        [
            ("2024-12", 2, 0, "on_time"),
            ("2025-01", 0, None, "missing"),
            ("2025-02", 1, 2, "late"),
        ],
    )


def test_volume_baseline_is_median_of_same_weekday_in_previous_four_weeks(spark):
    counts = [1, 3, 5, 40, 6, 0, 9]
    trips = [
        trip(datetime(2025, 1, 1) + timedelta(weeks=week))
        for week, n in enumerate(counts)
        for _ in range(n)
    ]
    daily_volumes = monitors.volume_anomalies(facts(spark, trips))
    assert daily_volumes.count() == 43
    days_with_baseline = daily_volumes.filter("status != 'no_baseline'").select(
        "trips", "baseline", "status"
    )
    assert_same_rows(
        days_with_baseline, [(6, 4.0, "normal"), (0, 5.5, "low"), (9, 5.5, "high")]
    )


def test_distribution_drift_compares_with_nearest_earlier_month(spark):
    january = [trip(VendorID=vendor, trip_distance=30.0) for vendor in (1, 1, 2, 6)]
    april = [
        trip("2025-04-01 10:00:00", VendorID=vendor, trip_distance=math.nan)
        for vendor in (1, None)
    ]
    drift = monitors.distribution_drift(facts(spark, january + april)).filter(
        "feature RLIKE 'vendor|distance'"
    )
    months = ("2025-04", "2025-01")
    assert_same_rows(
        drift, [("vendor_id", *months, 0.5, 1), ("trip_distance", *months, 0.0, 0)]
    )


def test_rejected_row_counts_under_each_reason_and_once_in_total(spark):
    rows = [
        trip(),
        trip(seconds=0.5, trip_distance=1e-50, total_amount=0.004),
        trip(**{DROPOFF: None}),
    ]
    assert_same_rows(
        audits.reject_counts(make_df(spark, rows)),
        [("2025-01", 2, 3, 0, 1, 1, 1, 1, 2)],
    )


def test_orphan_keys_ignores_nulls_and_checks_each_foreign_key(spark):
    trips = [
        trip(VendorID=5, RatecodeID=7.9, DOLocationID=9),
        trip(VendorID=None, DOLocationID=9),
    ]
    orphans = audits.orphan_keys(
        facts(spark, trips), locations(zones(spark, (1, "Twice", None, None)))
    )
    expected = [
        ("vendor_id", 5, 1),
        ("rate_code_id", 7, 1),
        ("dropoff_location_id", 9, 2),
    ]
    assert_same_rows(orphans.select("fk_column", "key_value", "fact_rows"), expected)


def test_component_gaps_treats_null_charge_as_zero(spark):
    gaps = audits.component_gaps(
        facts(spark, [trip(), trip(tip_amount=None), trip(extra=3.25)])
    )
    assert_same_rows(gaps, [("2025-01", 2, 3, 1, 1, Decimal("-1.25"), Decimal("3.25"))])


def test_fare_outliers_exceed_q3_plus_three_iqr_in_groups_of_at_least_five(spark):
    fares = {
        1.0: [9, 10, 10, 11, 11, 12, 18, 18.01],
        None: [7, 7, 7, 7, 7.01],
        2.0: [7, 7, 7, 500],
    }
    trips = [
        trip(RatecodeID=code, fare_amount=float(fare))
        for code, amounts in fares.items()
        for fare in amounts
    ]
    outliers = audits.fare_outliers(facts(spark, trips)).select(
        "rate_code_id", "fare_amount", "q1_fare", "q3_fare"
    )
    expected = [
        (1, Decimal("18.01"), dollars(10), dollars(12)),
        (None, Decimal("7.01"), dollars(7), dollars(7)),
    ]
    assert_same_rows(outliers, expected)


def test_null_is_not_invalid_and_does_not_invalidate_other_columns(spark):
    invalid = {
        "RatecodeID": 1.5,
        "extra": math.inf,
        "total_amount": 0.0,
        "store_and_fwd_flag": "y",
        "PULocationID": 9,
    }
    rows = [trip(**invalid), trip(**{PICKUP: None, "DOLocationID": None})]
    rows.append(trip(FEBRUARY, 0.5, ingestion_month="2025-01"))
    rates = columns.null_invalid_rates(make_df(spark, rows), zones(spark)).filter(
        "null_rows + invalid_rows > 0"
    )
    expected = [
        *((name, 0, 1) for name in [*invalid, DROPOFF]),
        (PICKUP, 1, 1),
        ("DOLocationID", 1, 0),
    ]
    assert_same_rows(rates.select("column_name", "null_rows", "invalid_rows"), expected)


def test_numeric_profile_computes_statistics_on_finite_values_only(spark):
    rows = [
        trip(extra=extra, airport_fee=None)
        for extra in (None, math.nan, -math.inf, 0.0, -0.0, -3.0, 7.0)
    ]
    profile = columns.numeric_profile(make_df(spark, rows)).filter(
        "column_name IN ('extra', 'airport_fee')"
    )
    expected_extra = ("extra", 1, 2, 4, 2, 1, 3, -3.0, 7.0, 1.0, math.sqrt(18))
    assert_same_rows(
        profile,
        [expected_extra, ("airport_fee", 7, 0, 0, 0, 0, 0, None, None, None, None)],
    )


def test_threshold_is_breached_only_when_strictly_exceeded(spark):
    rows = [
        trip(passenger_count=math.nan),
        trip(total_amount=-1.0),
        trip(FEBRUARY, total_amount=0.0),
    ]
    rules = [
        (1, "reject_rate", None, 0.5, "error"),
        (2, "avg_total_amount", 10.01, None, None),
        (3, "null_passenger_rate", None, 0.0, "error"),
        (4, "Reject_Rate", None, 0.0, "error"),
    ]
    metrics = thresholds.monthly_metrics(make_df(spark, rows))
    breaches = thresholds.breaches(
        metrics, make_df_from_tuples(spark, QUALITY_THRESHOLDS, *rules)
    ).drop("metric", "severity")
    assert_same_rows(
        breaches, [("2025-01", 2, 10.0, "low"), ("2025-02", 1, 1.0, "high")]
    )


def test_duplicates_within_and_across_loads_are_counted_separately(spark):
    second_load = {"ingestion_timestamp": datetime(2025, 7, 1), "extra": -0.0}
    rows = [trip()] * 3 + [trip(**second_load)] * 2 + [trip(store_and_fwd_flag="n")]
    assert_same_rows(
        repeats.duplicate_counts(make_df(spark, rows)), [("2025-01", 6, 2, 3, 1, 5)]
    )


def test_bronze_diff_reports_old_and_new_rows_for_corrected_trip(spark):
    unchanged = trip(extra=math.nan, mta_tax=None)
    old = make_df(spark, [unchanged, trip(), trip()])
    new = make_df(spark, [unchanged, trip(), trip(tip_amount=3.0)])
    differences = repeats.diff_bronze_versions(old, new).select(
        "tip_amount", "old_copies", "new_copies"
    )
    assert_same_rows(differences, [(2.0, 2, 1), (3.0, 0, 1)])


def test_refunds_cancel_facts_one_to_one(spark):
    paid = trip(VendorID=None)
    refund = trip(VendorID=None, total_amount=-10.0)
    rows = (
        [paid] * 3
        + [refund] * 2
        + [refund | {"total_amount": -9.99}, refund | {"total_amount": -0.004}]
    )
    assert_same_rows(
        repeats.net_of_reversals(make_df(spark, rows)),
        [("2025-01", 3, 2, *map(dollars, (30, 20, 10)))],
    )


def test_row_counts_reconcile_and_out_of_month_rows_have_offsets(landing):
    out_of_month = [
        trip(**{PICKUP: None}),
        trip("2023-12-31 23:59:59"),
        trip("2025-02-01 00:00:00"),
    ]
    write_landing_file(
        landing, "2025-01", [trip(), trip(), trip(total_amount=0.0), *out_of_month]
    )
    conformed = conform_to_schema(landing.deliveries())
    assert_same_rows(files.row_counts(conformed), [("2025-01", 6, 1, 2, 3, 1, 2)])
    offsets = files.count_month_offsets(
        files.classify_out_of_month_rows(conformed)
    ).drop("file_month", "row_count")
    assert_same_rows(
        offsets,
        [
            (None, None, "no_pickup"),
            ("2023-12", -13, "earlier"),
            ("2025-02", 1, "later"),
        ],
    )


def test_reports_case_drift_type_drift_and_cast_losses_for_same_column(landing):
    write_landing_file(
        landing,
        "2025-01",
        pa.table(
            {"vendorid": [" 7 ", "", "n/a", None], "note": ["x", None, None, None]}
        ),
    )
    column_filter = "column_name IN ('VendorID', 'note', 'extra')"
    drift = (
        files.schema_drift(landing.deliveries())
        .filter(column_filter)
        .drop("source_table", "file_name")
    )
    findings = [
        ("VendorID", "recased", 3),
        ("VendorID", "retyped", 3),
        ("note", "extra", 1),
        ("extra", "missing", 4),
    ]
    assert_same_rows(drift, findings)
    losses = (
        files.cast_losses(landing.deliveries())
        .filter(column_filter)
        .drop("source_table", "file_name")
    )
    assert_same_rows(losses, [("VendorID", 3, 2), ("extra", 0, 0)])


def test_zone_findings_reports_each_lookup_issue(spark):
    lookup = zones(
        spark, (1, "Harbour", "Old Quay", "Core"), (3, " HARBOUR", None, "Core")
    )
    findings = lookups.zone_findings(facts(spark, [trip()]), locations(lookup)).select(
        "location_id", "finding"
    )
    expected = [
        (1, "repeated"),
        (1, "conflicting"),
        (3, "unnamed"),
        (3, "respelled_borough"),
        (3, "unused"),
    ]
    assert_same_rows(findings, expected)


def test_label_usage_counts_facts_under_label_effective_on_trip_date(spark):
    labels = [
        (1, "vendor", 2, "Old", date(2020, 1, 1)),
        (2, "vendor", 2, "New", date(2025, 1, 15)),
    ]
    usage = lookups.label_usage(
        facts(spark, [trip()]), make_df_from_tuples(spark, CODE_MAPPINGS, *labels)
    )
    expected = [("Old", date(2025, 1, 15), 0), ("New", None, 1)]
    assert_same_rows(usage.select("label", "valid_until", "fact_rows"), expected)
