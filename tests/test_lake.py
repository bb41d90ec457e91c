"""Integration tests for jobs that run sequentially against the same tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from flagfall.jobs import repairs
from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star
from flagfall.jobs.location_history import (
    history_table,
    apply_zone_snapshots,
    aggregate_by_zone_version,
)
from flagfall.jobs.publish import publish_with_quality_gate
from flagfall.jobs.routine import run_maintenance
from flagfall.jobs.upkeep import compact
from flagfall.operators.graphs import resolve_chain_ends
from flagfall.quality.results import QualityResults
from flagfall.schemas import ZONE_VERSIONS
from flagfall.sources.constraints import NotNullViolation
from flagfall.sources.layers import Gold
from flagfall.sources.layouts import FileLimit
from flagfall.streaming.batches import read_bronze
from flagfall.streaming.loads import follow_bronze
from tests.comparing import assert_same_rows
from tests.samples import (
    list_data_files,
    facts,
    make_df,
    make_df_from_tuples,
    months_in,
    write_landing_file,
    make_reject_thresholds,
    trip,
    zones,
)

MONTHS = ["2025-01", "2025-02"]


@pytest.fixture
def results(spark, tmp_path):
    return QualityResults(spark, tmp_path / "quality")


@pytest.fixture
def files(landing):
    """Write landing files with four January trips (one in February's file) and two February trips (one invalid)."""
    february = trip("2025-02-03 09:00:00")
    write_landing_file(
        landing, "2025-01", [trip(seconds=seconds) for seconds in (100, 200, 300)]
    )
    write_landing_file(
        landing,
        "2025-02",
        [february, february | {"total_amount": 0.0}, trip(seconds=400)],
    )
    return landing


def test_sequential_jobs_do_not_lose_or_duplicate_rows(
    spark, tmp_path, files, bronze, gold, results
):
    streaming_gold = Gold(spark, tmp_path / "streamed")

    def sync_and_count_rows():
        """Run the stream, then return January and February row counts for bronze, gated gold and streaming gold."""
        follow_bronze(
            read_bronze(spark, bronze.location), streaming_gold, tmp_path / "checkpoint"
        ).awaitTermination()
        table_counts = map(
            months_in, (bronze, gold.fact_trips, streaming_gold.fact_trips)
        )
        return [
            tuple(counts_by_month[month] for month in MONTHS)
            for counts_by_month in table_counts
        ]

    ingest(files, bronze, MONTHS, run_time=datetime(2025, 5, 1))
    publish_with_quality_gate(
        bronze.read(), make_reject_thresholds(spark, 0.3), gold, results
    )
    assert sync_and_count_rows() == [(3, 2), (3, 0), (3, 1)]
    ingest(files, bronze, MONTHS, "append", datetime(2025, 6, 1))
    assert sync_and_count_rows() == [(6, 4), (3, 0), (6, 2)]
    repairs.recover_misfiled_trips(files, bronze, MONTHS)
    assert sync_and_count_rows() == [(7, 4), (3, 0), (7, 2)]
    repairs.keep_latest_load(bronze)
    assert sync_and_count_rows() == [(4, 2), (3, 0), (4, 1)]
    repairs.reload_stale_months(bronze, gold)
    assert sync_and_count_rows() == [(4, 2), (4, 0), (4, 1)]
    assert compact(bronze, FileLimit(max_files=1))
    assert sync_and_count_rows() == [(4, 2), (4, 0), (4, 1)]


def test_maintenance_is_safe_to_rerun(spark, files, bronze, gold, results):
    def run_job(run_time):
        return run_maintenance(
            files,
            make_reject_thresholds(spark, 0.3),
            bronze,
            gold,
            results,
            MONTHS,
            run_time,
        )

    assert_same_rows(
        run_job(datetime(2025, 5, 1)),
        [("2025-01", 0, 3, 4, 4, 4, 4, 0), ("2025-02", 0, 2, 2, 2, 2, 0, 1)],
    )
    assert_same_rows(
        run_job(datetime(2025, 6, 1)),
        [("2025-01", 4, 7, 8, 4, 4, 4, 0), ("2025-02", 2, 4, 4, 2, 2, 0, 1)],
    )


def test_load_star_logs_fact_removal_for_empty_month(spark, gold, caplog):
    load_star(make_df(spark, [trip()]), None, gold)
    load_star(make_df(spark, []), None, gold, ["2025-01"])
    assert not months_in(gold.fact_trips)
    assert (
        "any facts that it had are removed" in caplog.text
        and "skipped" not in caplog.text
    )


def test_zone_history_tracks_renames_deletions_reactivations_and_merges(
    spark, tmp_path
):
    april = date(2025, 4, 1)
    october = date(2025, 10, 1)
    history = history_table(spark, tmp_path / "history")
    entries = [
        (1, "Harbour", "Typo", "Core", None, april, 1),
        (1, "Harbour", "New Quay", "Core", None, april, 2),
        (1, "Harbour", "New Quay", "Core", None, october, 3),
        (2, "Hills", "Airfield", "Airport", 1, october, 4),
    ]
    for entry_count in (2, 4):
        apply_zone_snapshots(
            zones(spark),
            make_df_from_tuples(spark, ZONE_VERSIONS, *entries[:entry_count]),
            history,
        )
    files_before = list_data_files(history)
    apply_zone_snapshots(
        zones(spark), make_df_from_tuples(spark, ZONE_VERSIONS, *entries), history
    )
    with pytest.raises(NotNullViolation):
        apply_zone_snapshots(
            zones(spark),
            make_df_from_tuples(
                spark, ZONE_VERSIONS, (*[None] * 5, date(2026, 1, 1), 5)
            ),
            history,
        )
    assert list_data_files(history) == files_before

    trips = [
        trip("2025-03-31 23:59:59"),
        trip("2025-04-01 00:00:00"),
        trip("2025-05-01 10:00:00", PULocationID=2),
    ]
    versions = aggregate_by_zone_version(facts(spark, trips), history.read()).drop(
        "borough", "service_zone", "merged_into"
    )
    expected = [
        (1, 1, "Quay", None, april, 1, 1, Decimal("10.00")),
        (1, 2, "New Quay", april, None, 1, 1, Decimal("10.00")),
        (2, 1, "Airfield", None, april, 1, 0, Decimal("0.00")),
        (2, 2, "Airfield", october, None, 1, 0, Decimal("0.00")),
    ]
    assert_same_rows(versions, expected)


def test_resolve_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    edges = [
        *((node, node + 1) for node in range(40)),
        (50, 51),
        (51, 52),
        (52, 51),
        (60, 60),
    ]
    chain_ends = resolve_chain_ends(spark.createDataFrame(edges, "src int, dst int"))
    assert_same_rows(chain_ends, [(src, 40 if src < 50 else None) for src, _ in edges])
