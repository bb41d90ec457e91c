"""Streaming restart tests. Each run processes the available data and stops, so every later batch follows a restart."""

import math
import time
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from flagfall.jobs.upkeep import compact
from flagfall.plans.registry import prepend_views
from flagfall.plans.streams.queries import stream_landing_to_bronze
from flagfall.quality.results import QualityResults
from flagfall.schemas import PICKUP, TRIP
from flagfall.sources.layers import Gold
from flagfall.sources.layouts import FileLimit
from flagfall.streaming import aggregates, batches, loads, spells
from flagfall.streaming.batches import for_each_batch, read_bronze
from tests.comparing import assert_same_rows, connect_duckdb
from tests.samples import (
    list_data_files,
    make_df,
    months_in,
    write_landing_file,
    make_reject_thresholds,
    trip,
    values,
)


@pytest.fixture
def feed(spark, tmp_path, bronze, monkeypatch):
    """Return a helper that appends to bronze (or overwrites the ``replace`` months) and runs a streaming job.

    With ``crash``, the job first fails between the batch write and the checkpoint commit, then restarts.
    """

    def failing_for_each_batch(stream_df, write_batch, *args):
        def write_then_crash(batch):
            write_batch(batch)
            raise InterruptedError

        return for_each_batch(stream_df, write_then_crash, *args)

    def write_and_run(job, target, rows, crash=False, replace=()):
        bronze.write(
            make_df(spark, rows), "replace_months" if replace else "append", replace
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(batches, "for_each_batch", failing_for_each_batch)
                job(
                    read_bronze(spark, bronze.location), target, tmp_path / "checkpoint"
                ).awaitTermination()
        job(
            read_bronze(spark, bronze.location), target, tmp_path / "checkpoint"
        ).awaitTermination()

    return write_and_run


def test_new_files_are_ingested_exactly_once(tmp_path, landing, bronze):
    def ingest_available_files():
        loads.follow_landing(
            landing, bronze, tmp_path / "checkpoint"
        ).awaitTermination()
        return list_data_files(bronze)

    write_landing_file(landing, "2025-01", [trip(), trip()])
    write_landing_file(landing, "2025-1", [trip()])
    initial_files = ingest_available_files()
    assert ingest_available_files() == initial_files
    write_landing_file(landing, "2024-12", [trip("2024-12-05 10:00:00"), trip()])
    assert ingest_available_files() > initial_files
    assert months_in(bronze) == {"2024-12": 1, "2025-01": 2}


def test_republished_file_replaces_its_month(tmp_path, landing, bronze):
    for row_count in (1, 3):
        write_landing_file(landing, "2025-01", [trip()] * row_count)
        loads.follow_landing(
            landing, bronze, tmp_path / "checkpoint"
        ).awaitTermination()
        assert months_in(bronze) == {"2025-01": row_count}

    query = loads.follow_landing(
        landing, bronze, tmp_path / "checkpoint", every="200 milliseconds"
    )
    try:
        write_landing_file(landing, "2025-01", [trip()] * 2)
        deadline = time.monotonic() + 120
        while (
            len(list(tmp_path.glob("checkpoint/editions/*.json"))) < 3
            and time.monotonic() < deadline
        ):
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert months_in(bronze) == {"2025-01": 2}


def test_streaming_ingest_matches_batch_load_for_all_layouts(spark, snapshots):
    bronze_df = stream_landing_to_bronze(spark, str(snapshots / "sf0.001"))
    expected = connect_duckdb(snapshots / "sf0.001").execute(
        prepend_views("SELECT * EXCLUDE (ingestion_timestamp) FROM ingested")
    )
    assert_same_rows(
        bronze_df.dropna(subset="ingestion_timestamp").drop("ingestion_timestamp"),
        expected.fetchall(),
    )


def test_replayed_batch_does_not_duplicate_facts_or_dates(feed, gold):
    feed(loads.follow_bronze, gold, [trip(), trip()])
    feed(loads.follow_bronze, gold, [trip(), trip("2020-01-01 10:00:00")], crash=True)
    assert list(values(gold.fact_trips.read(), "trip_id").values()) == [1] * 4
    assert values(gold.dim_date.read(), "date_id") == {20250115: 1, 20200101: 1}


@pytest.mark.parametrize("small_batch", [0, 100])
def test_removes_duplicates_within_and_across_batches(
    spark, tmp_path, feed, monkeypatch, small_batch
):
    monkeypatch.setattr(loads, "SMALL_BATCH", small_batch)
    unique_trips = loads.unique_trips_table(spark, tmp_path / "unique")
    originals = [trip(), trip(extra=math.nan), trip(**{PICKUP: None})]
    duplicates = [
        row | {"ingestion_month": "2030-01", "mta_tax": -0.0} for row in originals
    ]
    feed(loads.keep_unique_trips, unique_trips, originals * 2)
    feed(
        loads.keep_unique_trips,
        unique_trips,
        [*duplicates, trip(store_and_fwd_flag="n")],
        crash=True,
    )
    assert_same_rows(
        unique_trips.read(),
        make_df(spark, [*originals, trip(store_and_fwd_flag="n")], TRIP),
    )


def test_late_trip_updates_hourly_demand_exactly_once(spark, tmp_path, feed):
    demand_table = aggregates.hourly_demand_table(spark, tmp_path / "demand")
    feed(
        aggregates.track_hourly_demand,
        demand_table,
        [trip(PULocationID=None), trip("2025-06-01 00:00:00")],
    )
    feed(
        aggregates.track_hourly_demand,
        demand_table,
        [trip("2025-01-15 08:59:59", PULocationID=None)],
        crash=True,
    )
    assert_same_rows(
        demand_table.read().drop("shares"),
        [
            (
                None,
                datetime(2025, 1, 15, 8),
                2,
                Decimal("20.00"),
                datetime(2025, 1, 15, 8, 59, 59),
            ),
            (1, datetime(2025, 6, 1), 1, Decimal("10.00"), datetime(2025, 6, 1)),
        ],
    )


def test_alerts_use_current_thresholds_and_stream_is_stateless(spark, tmp_path, feed):
    results = QualityResults(spark, tmp_path / "quality")
    feed(aggregates.track_reject_rates, results, [trip(), trip(**{PICKUP: None})])
    feed(
        aggregates.track_reject_rates,
        results,
        [trip("2025-01-20 23:59:59", total_amount=0.0)],
        crash=True,
    )

    expected_rates = [0.0] * 5 + [0.5] * 2 + [1.0] * 5
    for threshold in (0.2, 0.5):
        alerts_df = aggregates.reject_alerts(
            results, make_reject_thresholds(spark, threshold)
        )
        expected = [
            (datetime(2025, 1, 9 + day), rate, rate > threshold)
            for day, rate in enumerate(expected_rates)
        ]
        assert_same_rows(
            alerts_df.select("window_start", "reject_rate", "alert"), expected
        )
    assert not list(tmp_path.glob("checkpoint/state/*"))


@pytest.mark.parametrize(
    ("job", "open_target", "content"),
    [
        (
            loads.follow_bronze,
            Gold,
            lambda gold: gold.fact_trips.read().drop("trip_id"),
        ),
        (loads.keep_unique_trips, loads.unique_trips_table, lambda table: table.read()),
        (
            aggregates.track_hourly_demand,
            aggregates.hourly_demand_table,
            lambda table: table.read().drop("shares"),
        ),
        (
            aggregates.track_reject_rates,
            QualityResults,
            lambda results: results.reject_windows.read().drop("shares"),
        ),
    ],
)
def test_stream_matches_full_rebuild_after_replacing_months(
    spark, tmp_path, bronze, feed, job, open_target, content
):
    target = open_target(spark, tmp_path / "target")
    rebuilt_target = open_target(spark, tmp_path / "fresh")
    february_trip = trip("2025-02-02 10:00:00")
    late_trip = trip("2025-01-15 08:10:00", ingestion_month="2025-02")
    feed(
        job,
        target,
        [
            trip(),
            trip("2025-01-15 08:30:00"),
            trip("2024-12-31 10:00:00"),
            february_trip,
            late_trip,
        ],
    )
    bronze.append(make_df(spark, [february_trip]))
    assert "2025-02" in compact(bronze, FileLimit(max_files=1))
    feed(
        job,
        target,
        [trip(), trip(PULocationID=5)],
        crash=True,
        replace=["2024-12", "2025-01"],
    )

    job(
        read_bronze(spark, bronze.location), rebuilt_target, tmp_path / "new checkpoint"
    ).awaitTermination()
    assert not content(rebuilt_target).isEmpty()
    assert_same_rows(content(target), content(rebuilt_target))


def test_only_months_with_changed_facts_are_rewritten_after_compaction(
    spark, bronze, gold, feed
):
    february_trip = trip("2025-02-02 10:00:00")
    for _ in range(2):
        feed(loads.follow_bronze, gold, [trip(), february_trip])
    january_files = {
        file for file in list_data_files(gold.fact_trips) if "2025-01" in file
    }
    bronze.append(make_df(spark, [february_trip]))
    assert compact(bronze, FileLimit(max_files=1)) == ["2025-01", "2025-02"]

    feed(loads.follow_bronze, gold, [], crash=True)
    assert months_in(gold.fact_trips) == {"2025-01": 2, "2025-02": 3}
    assert january_files < list_data_files(gold.fact_trips)


def test_batch_replay_handles_replaced_source_files(bronze, gold, feed, monkeypatch):
    def simulate_crash(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "merge_dates", simulate_crash)
        feed(loads.follow_bronze, gold, [trip(), trip("2025-02-02 10:00:00")])
    feed(loads.follow_bronze, gold, [trip()] * 3, replace=["2025-01"])
    assert (
        months_in(gold.fact_trips) == months_in(bronze) == {"2025-01": 3, "2025-02": 1}
    )


def test_sessionization_rejects_replaced_month_before_writing(spark, tmp_path, feed):
    table = spells.spells_table(spark, tmp_path / "spells")
    feed(spells.track_spells, table, [trip()])
    files_before = list_data_files(table)
    with pytest.raises(StreamingQueryException, match="were replaced"):
        feed(spells.track_spells, table, [trip()], replace=["2025-01"])
    assert list_data_files(table) == files_before


def test_large_late_batch_limits_duplicate_candidates_to_matching_hours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "SMALL_BATCH", 0)
    unique_trips = loads.unique_trips_table(spark, tmp_path / "unique")
    unique_trips.append(
        make_df(
            spark,
            [
                trip(datetime(2025, 1, 1) + timedelta(minutes=30 * n))
                for n in range(2_000)
            ],
            TRIP,
        )
    )
    late_pickups = [
        "2025-01-01 00:10:00",
        "2025-01-31 23:59:59",
        "2025-02-03 07:00:00",
        "2025-06-01 10:00:00",
    ]
    assert (
        loads._read_duplicate_candidates(
            make_df(spark, map(trip, late_pickups), TRIP), unique_trips
        ).count()
        == 6
    )


def test_late_trip_merges_two_sessions_across_month_boundary(spark, tmp_path, feed):
    table = spells.spells_table(spark, tmp_path / "spells")
    feed(
        spells.track_spells,
        table,
        map(
            trip,
            ["2025-01-31 23:45:00", "2025-02-01 00:15:00.9", "2025-02-01 00:30:01"],
        ),
    )
    assert spells.filter_busy_sessions(table).isEmpty()
    feed(spells.track_spells, table, [trip("2025-02-01 00:00:00")], crash=True)
    merged_session = (
        1,
        datetime(2025, 1, 31, 23, 45),
        datetime(2025, 2, 1, 0, 15),
        3,
        Decimal("30.00"),
    )
    assert_same_rows(spells.filter_busy_sessions(table), [merged_session])
