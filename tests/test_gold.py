import math
from datetime import date, datetime
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark import TaskContext

from flagfall.jobs.gold import LoadedMonth, load_star, merge_dates
from flagfall.jobs.publish import publish_with_quality_gate
from flagfall.operators.facts import rejects, to_facts
from flagfall.operators.keys import with_stable_ids
from flagfall.plans.registry import prepend_views
from flagfall.plans.star.queries import fact_stable_keys, gold_fact_trips
from flagfall.quality.integrity import check_star
from flagfall.quality.results import QualityResults
from flagfall.schemas import (
    DROPOFF,
    FACT,
    FACT_VALUES,
    PICKUP,
    QUALITY_THRESHOLDS,
    ZONE_LOOKUP,
)
from flagfall.sources.constraints import NotNullViolation
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.samples import (
    list_data_files,
    facts,
    make_df,
    months_in,
    trip,
    values,
    zones,
)

FEBRUARY = "2025-02-03 09:00:00"


@pytest.mark.parametrize(
    ("row", "reasons"),
    [
        (trip(), None),
        (
            trip(
                total_amount=0.005,
                trip_distance=math.nan,
                VendorID=None,
                PULocationID=None,
            ),
            None,
        ),
        (trip("2025-01-15 08:00:00.9", seconds=0.2), None),
        (trip("2025-01-15 08:00:00.1", seconds=0.8), "bad_order"),
        (trip(total_amount=0.004, trip_distance=1e-50), "bad_distance,bad_total"),
        (trip(total_amount=1e9), "bad_total"),
        (
            trip(total_amount=math.nan, **{PICKUP: None, DROPOFF: None}),
            "null_pickup,null_dropoff,bad_total",
        ),
    ],
)
def test_row_becomes_fact_or_is_rejected_with_all_reasons(spark, row, reasons):
    bronze_df = make_df(spark, [row])
    assert collect_rows(rejects(bronze_df).select("reasons")) == (
        [(reasons,)] if reasons else []
    )
    assert len(collect_rows(to_facts(bronze_df))) == (0 if reasons else 1)


def test_fact_values_are_converted(spark):
    row = trip(
        "2024-12-31 23:59:30.9",
        89.2,
        passenger_count=1.9,
        RatecodeID=3e10,
        extra=-1.005,
        mta_tax=math.nan,
    )
    fact = facts(spark, [row]).first()
    assert (fact.pickup_date_id, fact.dropoff_date_id, fact.trip_duration_minutes) == (
        20241231,
        20250101,
        1.5,
    )
    assert (fact.passenger_count, fact.rate_code_id, fact.extra, fact.mta_tax) == (
        1,
        None,
        Decimal("-1.01"),
        None,
    )


@pytest.mark.parametrize("query", [gold_fact_trips, fact_stable_keys])
def test_snapshot_facts_match_reference_sql_and_have_unique_ids(
    spark, snapshots, query
):
    facts_df = query(spark, str(snapshots / "sf0.001"))
    rows = collect_rows(facts_df.select(FACT.names))
    expected = connect_duckdb(snapshots / "sf0.001").execute(
        prepend_views(f"SELECT {', '.join(FACT_VALUES)} FROM facts")
    )
    assert_same_rows([row[1:] for row in rows], expected.fetchall())
    assert len({row[0] for row in rows} - {None}) == len(rows)


def test_load_star_populates_all_six_tables_and_reports_each_month(spark, gold, caplog):
    rows = [
        trip("2024-12-30 23:55:00"),
        trip(),
        trip(),
        trip("2025-01-31 23:55:00", total_amount=0.0),
        trip(FEBRUARY),
    ]
    report = load_star(
        make_df(spark, rows), zones(spark), gold, ["2024-11", "2024-12", "2025-01"]
    )

    assert report == [
        LoadedMonth("2024-11"),
        LoadedMonth("2024-12", 1, 1),
        LoadedMonth("2025-01", 3, 2),
    ]
    assert "2024-11 has no bronze rows" in caplog.text
    assert [table.count() for table in gold.read().values()] == [4, 7, 7, 2, 5, 3]
    assert all(
        UUID(trip_id).version == 4
        for trip_id in values(gold.fact_trips.read(), "trip_id")
    )
    assert min(collect_rows(gold.dim_date.read())) == (
        *(20241230, date(2024, 12, 30), 2024, 12, "December", 30),
        *(2, "Monday", 1, 4, False),
    )
    assert check_star(gold.read()).filter("violations > 0").isEmpty()


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", {"2024-11": 1, "2024-12": 1, "2025-01": 2}),
        ("overwrite", {"2025-01": 1}),
        ("replace_months", {"2024-11": 1, "2025-01": 1}),
    ],
)
def test_write_mode_applies_once_to_range_even_if_first_month_is_empty(
    spark, gold, mode, expected
):
    load_star(
        make_df(
            spark, [trip("2024-11-05 10:00:00"), trip("2024-12-05 10:00:00"), trip()]
        ),
        None,
        gold,
    )
    load_star(make_df(spark, [trip()]), None, gold, ["2024-12", "2025-01"], mode)

    assert months_in(gold.fact_trips) == expected
    date_id_counts = values(gold.dim_date.read(), "date_id")
    assert set(date_id_counts.values()) == {1}
    assert set(values(gold.fact_trips.read(), "pickup_date_id")) <= set(date_id_counts)


def test_null_location_id_fails_load_before_writing_facts(spark, gold):
    lookup = make_df(spark, [{"LocationID": None, "Borough": "Hills"}], ZONE_LOOKUP)
    with pytest.raises(NotNullViolation, match="location_id"):
        load_star(make_df(spark, [trip()]), lookup, gold)
    assert gold.fact_trips.read().isEmpty()


def test_merging_existing_dates_writes_no_files(spark, gold):
    merge_dates(make_df(spark, [trip()]), gold.dim_date)
    files_before = list_data_files(gold.dim_date)
    merge_dates(make_df(spark, [trip()]), gold.dim_date)
    assert list_data_files(gold.dim_date) == files_before


def test_stable_ids_depend_only_on_values_and_copy_number(spark):
    january = [
        trip(),
        trip(),
        trip(),
        trip(extra=None),
        trip(mta_tax=None),
        trip(trip_distance=math.nan),
    ]
    january_df = with_stable_ids(facts(spark, [*january, trip(FEBRUARY)])).filter(
        "ingestion_month = '2025-01'"
    )
    reloaded = [
        row | {"ingestion_timestamp": datetime(2026, 1, 1)} for row in reversed(january)
    ]

    assert_same_rows(january_df, with_stable_ids(facts(spark, reloaded).repartition(3)))
    assert len(values(january_df, "trip_id")) == 6
    assert values(january_df, "copy_number") == {1: 4, 2: 1, 3: 1}


def test_stable_ids_are_rejected_in_append_mode(spark, gold):
    with pytest.raises(ValueError, match="stable ids"):
        load_star(make_df(spark, [trip()]), None, gold, mode="append", stable_ids=True)
    assert not gold.root.exists()


def test_load_star_writes_each_fact_exactly_once_when_tasks_retry(spark, gold):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost on purpose")

    bronze_df = make_df(spark, [trip(), trip(FEBRUARY)] * 20).coalesce(2)
    report = load_star(
        bronze_df.mapInArrow(fail_first_attempt, bronze_df.schema), zones(spark), gold
    )

    assert report == [LoadedMonth("2025-01", 20, 20), LoadedMonth("2025-02", 20, 20)]
    assert months_in(gold.fact_trips) == {"2025-01": 20, "2025-02": 20}
    assert check_star(gold.read()).filter("violations > 0").isEmpty()


def test_quarantined_month_is_published_after_passing_quality_gate(
    spark, tmp_path, gold
):
    results = QualityResults(spark, tmp_path / "quality")
    rule = {
        "rule_id": 1,
        "metric": "reject_rate",
        "max_value": 0.4,
        "severity": "error",
    }
    rules = make_df(
        spark, [rule, rule | {"rule_id": 2, "metric": "rejects"}], QUALITY_THRESHOLDS
    )

    publish_with_quality_gate(
        make_df(spark, [trip(), trip(FEBRUARY), trip(FEBRUARY, total_amount=0.0)]),
        rules,
        gold,
        results,
    )
    assert (months_in(gold.fact_trips), months_in(results.held_facts)) == (
        {"2025-01": 1},
        {"2025-02": 1},
    )
    assert months_in(results.breaches) == {"2025-02": 1}
    assert values(results.unknown_rules.read(), "rule_id") == {2: 1}

    publish_with_quality_gate(
        make_df(spark, [trip(FEBRUARY), trip(FEBRUARY)]), rules, gold, results
    )
    assert months_in(gold.fact_trips) == {"2025-01": 1, "2025-02": 2}
    assert not months_in(results.held_facts) and not months_in(results.breaches)
