import math
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.jobs import repairs, upkeep
from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star
from flagfall.jobs.publish import publish_with_quality_gate
from flagfall.operators import merge, rowsets
from flagfall.plans.ingestion.queries import bronze_compaction
from flagfall.quality.integrity import check_star
from flagfall.quality.results import QualityResults
from flagfall.schemas import FACT_VALUES
from flagfall.sources import layouts
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE
from flagfall.sources.layouts import FileLimit
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.samples import (
    list_data_files,
    facts,
    make_df,
    months_in,
    write_landing_file,
    make_reject_thresholds,
    trip,
    values,
    zones,
)

FEBRUARY = "2025-02-03 09:00:00"


def list_month_files(table, month):
    return {file for file in list_data_files(table) if month in file}


def test_compaction_preserves_rows_and_skips_compact_partitions(spark, bronze):
    fragmented_rows = [trip(seconds=n) for n in range(24)] + [
        trip(ingestion_month=None)
    ] * 24
    bronze.append(make_df(spark, fragmented_rows).repartition(6))
    bronze.append(make_df(spark, [trip(FEBRUARY)]))
    february_files = list_month_files(bronze, "month=02")

    assert set(upkeep.compact(bronze, FileLimit(2))) == {"2025-01", None}
    assert_same_rows(bronze.read(), make_df(spark, [*fragmented_rows, trip(FEBRUARY)]))
    assert all(
        len(partition.location.children()) <= 2 for partition in bronze.month_folders()
    )
    assert list_month_files(bronze, "month=02") == february_files
    assert all(
        entry.name.startswith("year=")
        for entry in Path(bronze.location.path).iterdir()
        if entry.is_dir()
    )
    assert upkeep.compact(bronze, FileLimit(2)) == []


def test_compaction_distributes_duplicate_rows_evenly_across_files(
    spark, bronze, monkeypatch
):
    monkeypatch.setattr(layouts, "ROWS_PER_RUN", 10)
    bronze.append(make_df(spark, [trip()] * 800).coalesce(1))
    bronze.append(make_df(spark, [trip()] * 200).repartition(5))
    assert upkeep.compact(bronze) == ["2025-01"]
    row_counts = values(bronze.scan(), "_metadata.file_name").values()
    assert sum(row_counts) == 1_000 and len(row_counts) == 4 and max(row_counts) < 300


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_of_balanced_partitions_uses_one_task_per_file_without_shuffle(
    spark, bronze, monkeypatch, capsys, files
):
    def save_and_explain(df, *args):
        df.explain()
        partition_ids.update(
            values(df.selectExpr("spark_partition_id() AS task"), "task")
        )
        original_save(df, *args)

    trips_df = make_df(
        spark,
        [
            trip(start, seconds=n)
            for start in ("2025-01-15 08:00:00", FEBRUARY)
            for n in range(240)
        ],
    )
    bronze.append(trips_df.repartition(6))
    original_save, partition_ids = bronze._save, set()
    monkeypatch.setattr(layouts, "ROWS_PER_RUN", 10)
    monkeypatch.setattr(bronze, "_save", save_and_explain)
    monkeypatch.setattr(
        upkeep,
        "deal_out",
        lambda *_args, **_kwargs: pytest.fail("the rows were shuffled"),
    )
    upkeep.compact(bronze, FileLimit(files))

    assert "Exchange" not in capsys.readouterr().out
    assert len(partition_ids) == len(list_data_files(bronze)) == 2 * files
    assert_same_rows(bronze.read(), trips_df)


@pytest.mark.parametrize("broadcast_hashes", [0, 3, 100])
def test_find_new_rows_is_exact_for_any_hash_broadcast_limit(
    spark, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(rowsets, "BROADCAST_HASHES", broadcast_hashes)
    existing_df = spark.createDataFrame(
        [(1.0, None), (math.nan, 0.0), (5.0, 5.0)] * 2, "a double, b double"
    )
    # Hashing skips nulls, so the first two rows have a hash collision.
    candidates_df = spark.createDataFrame(
        [(1.0, None), (None, 1.0), (math.nan, -0.0), (2.0, 2.0)], existing_df.schema
    )
    assert_same_rows(
        rowsets.find_new_rows(existing_df, candidates_df, ["a", "b"]),
        [(None, 1.0), (2.0, 2.0)],
    )


def test_find_new_rows_filters_table_before_shuffle_when_candidates_exceed_broadcast_threshold(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rowsets.find_new_rows(
        session.range(1_000), session.range(990, 1_010), ["id"]
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin"
        in plan[: plan.index("Range (0, 1000")].rpartition("Exchange")[2]
    )


def test_snapshot_compaction_preserves_rows_in_at_most_four_files_per_month(
    spark, snapshots
):
    partition_stats = collect_rows(bronze_compaction(spark, str(snapshots / "sf0.001")))
    expected = connect_duckdb(snapshots / "sf0.001").execute(
        """SELECT year(tpep_pickup_datetime), month(tpep_pickup_datetime), count(*),
                  sum(try_cast(total_amount::VARCHAR AS DECIMAL(10, 2))) FROM bronze_trips GROUP BY ALL"""
    )
    assert_same_rows([row[:-1] for row in partition_stats], expected.fetchall())
    assert all(1 <= row[-1] <= 4 for row in partition_stats)


def test_keep_latest_load_retains_entire_batch_and_is_idempotent(spark, bronze):
    latest_batch = [trip(ingestion_timestamp=datetime(2025, 7, 1))] * 2
    bronze.append(
        make_df(spark, [trip(), trip(seconds=5), *latest_batch, trip(FEBRUARY)])
    )
    february_files = list_month_files(bronze, "month=02")

    repairs.keep_latest_load(bronze)
    assert_same_rows(bronze.read(), make_df(spark, [*latest_batch, trip(FEBRUARY)]))
    files_after_repair = list_data_files(bronze)
    repairs.keep_latest_load(bronze)
    assert february_files < files_after_repair == list_data_files(bronze)


def test_misfiled_trips_are_recovered_once_with_original_source_file(landing, bronze):
    late_trip = trip("2025-01-31 23:00:00", passenger_count=None)
    write_landing_file(landing, "2025-01", [trip()])
    write_landing_file(
        landing, "2025-02", [trip(), late_trip, late_trip, trip("2024-06-01 00:00:00")]
    )
    ingest(landing, bronze, ["2025-01"])

    assert collect_rows(
        repairs.recover_misfiled_trips(landing, bronze, ["2025-01"])
    ) == [("2025-01", 3, 1)]
    assert collect_rows(
        repairs.recover_misfiled_trips(landing, bronze, ["2025-01"])
    ) == [("2025-01", 3, 0)]
    assert values(bronze.read(), "source_file") == {
        FILE_NAME_TEMPLATE.format(month=m): 1 for m in ("2025-01", "2025-02")
    }


@pytest.mark.parametrize(
    "order", ["recover keep", "keep recover", "recover keep recover keep"]
)
def test_recovered_trips_belong_to_latest_load_regardless_of_repair_order(
    landing, bronze, order
):
    misfiled_trip = trip(PULocationID=7)
    write_landing_file(landing, "2025-01", [trip(), misfiled_trip])
    ingest(landing, bronze, ["2025-01"], run_time=datetime(2025, 4, 1))
    write_landing_file(landing, "2025-01", [trip()] * 3)
    ingest(landing, bronze, ["2025-01"], "append", datetime(2025, 5, 1))
    write_landing_file(landing, "2025-02", [misfiled_trip])

    for repair in order.split():
        if repair == "keep":
            repairs.keep_latest_load(bronze)
        else:
            repairs.recover_misfiled_trips(landing, bronze, ["2025-01"])
    assert values(bronze.read(), "PULocationID") == {1: 3, 7: 1}


def test_recluster_range_partitions_routes_and_splits_hot_key(spark, gold):
    table = gold.fact_trips
    rows = [trip(PULocationID=zone) for zone in [*range(100), *[50] * 100, None]]
    table.append(facts(spark, [*rows, trip(FEBRUARY)]).repartition(4))
    rows_before = collect_rows(table.read())
    february_files = list_month_files(table, "2025-02")

    upkeep.recluster(table, ["2025-01"], file_bytes=table.location.size() // 8)
    assert_same_rows(table.read(), rows_before)
    assert list_month_files(table, "2025-02") == february_files
    by_file = (
        table.scan().filter("load_month = '2025-01'").groupBy("_metadata.file_name")
    )
    key_ranges = sorted(
        row[1:]
        for row in collect_rows(
            by_file.agg(F.min("pickup_location_id"), F.max("pickup_location_id"))
        )
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))
    assert sum(min_id <= 50 <= max_id for min_id, max_id in key_ranges) > 2


def test_merge_matches_facts_for_keys_exceeding_per_task_limit(
    spark, gold, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_FACTS_PER_TASK", 20)
    target_rows = [
        trip(tip_amount=tip) for tip in [1.0] * 30 + [2.0] * 5 + [None] * 3
    ] + [trip(PULocationID=7)]
    source_rows = [
        trip(tip_amount=tip) for tip in [1.0] * 20 + [2.0] * 9 + [3.0] * 2
    ] + [trip(PULocationID=8)]
    gold.fact_trips.append(facts(spark, target_rows))
    target_df = gold.fact_trips.read()

    changes_df = merge.fact_changes(target_df, facts(spark, source_rows))
    assert values(changes_df, "action") == {"updated": 6, "deleted": 8, "inserted": 1}
    merged_df = merge.apply_changes(target_df, changes_df)
    assert_same_rows(merged_df.select(FACT_VALUES), facts(spark, source_rows))
    assert len(values(merged_df, "trip_id")) == len(source_rows)
    assert len(values(merged_df, "trip_id") - values(target_df, "trip_id")) == 1


def test_merge_preserves_ids_of_unchanged_and_updated_trips(spark, gold):
    table = gold.fact_trips
    unchanged, updated, deleted, inserted = (
        trip(PULocationID=zone, VendorID=None) for zone in (1, 2, 3, 4)
    )
    table.append(
        facts(
            spark,
            [
                unchanged,
                unchanged,
                unchanged,
                updated,
                deleted,
                trip(FEBRUARY, PULocationID=9),
            ],
        )
    )
    ids_before = set(collect_rows(table.read().select("pickup_location_id", "trip_id")))
    february_files = list_month_files(table, "2025-02")
    source_df = facts(
        spark,
        [unchanged, unchanged, updated | {"total_amount": 12.0}, inserted, inserted],
    )

    action_counts_df = repairs.merge_facts(source_df, table, ["2025-01"])
    assert_same_rows(
        action_counts_df, [("2025-01", 2, 1, 2, 2), ("2025-02", 1, 0, 0, 0)]
    )
    assert_same_rows(table.read(["2025-01"]).select(FACT_VALUES), source_df)
    ids_after = set(collect_rows(table.read().select("pickup_location_id", "trip_id")))
    assert len(ids_after) == 6 and [zone for zone, _ in ids_after - ids_before] == [
        4,
        4,
    ]
    assert list_month_files(table, "2025-02") == february_files

    files_after_merge = list_data_files(table)
    repairs.merge_facts(source_df, table, ["2025-01"])
    assert list_data_files(table) == files_after_merge


def test_add_inferred_members_resolves_orphan_keys_and_is_idempotent(spark, gold):
    rows = [
        trip(VendorID=5, PULocationID=9, DOLocationID=9),
        trip(payment_type=None, DOLocationID=9),
    ]
    load_star(make_df(spark, rows), zones(spark), gold)

    assert_same_rows(
        repairs.add_inferred_members(gold),
        [("dim_vendor", 5, 1), ("dim_location", 9, 3)],
    )
    assert repairs.add_inferred_members(gold).isEmpty()
    assert check_star(gold.read()).filter("violations > 0").isEmpty()


def test_reload_stale_months_rewrites_only_months_that_differ(spark, bronze, gold):
    unchanged_trip = trip("2024-11-02 10:00:00")
    orphaned_trip = trip("2024-12-02 10:00:00")
    new_trip = trip(FEBRUARY)
    load_star(
        make_df(spark, [unchanged_trip, orphaned_trip, trip(extra=None)]), None, gold
    )
    november_files = list_month_files(gold.fact_trips, "2024-11")
    # January has the same row count and revenue; the only difference is which column is null.
    bronze.append(make_df(spark, [unchanged_trip, trip(mta_tax=None), new_trip]))

    status_by_month = dict(
        collect_rows(
            repairs.reload_stale_months(bronze, gold).select(
                "ingestion_month", "status"
            )
        )
    )
    assert status_by_month == {
        "2024-11": "ok",
        "2024-12": "orphaned",
        "2025-01": "stale",
        "2025-02": "missing",
    }
    assert months_in(gold.fact_trips) == {"2024-11": 1, "2025-01": 1, "2025-02": 1}
    assert list_month_files(gold.fact_trips, "2024-11") == november_files
    assert values(repairs.reload_stale_months(bronze, gold), "status") == {"ok": 3}


def test_reload_stale_months_does_not_bypass_quality_gate(
    spark, tmp_path, bronze, gold
):
    december = "2024-12-02 10:00:00"
    invalid_fields = {"total_amount": 0.0}
    bronze.append(make_df(spark, [trip(), trip(**invalid_fields), trip(december)]))
    publish_with_quality_gate(
        bronze.read(),
        make_reject_thresholds(spark, 0.3),
        gold,
        QualityResults(spark, tmp_path / "quality"),
    )
    bronze.append(
        make_df(
            spark,
            [
                trip(december),
                trip(december, **invalid_fields),
                trip(FEBRUARY),
                trip(ingestion_month=None),
            ],
        )
    )

    status_by_month = dict(
        collect_rows(
            repairs.reload_stale_months(bronze, gold).select(
                "ingestion_month", "status"
            )
        )
    )
    assert status_by_month == {
        "2024-12": "held",
        "2025-01": "held",
        "2025-02": "missing",
        None: "held",
    }
    assert months_in(gold.fact_trips) == {"2024-12": 1, "2025-02": 1}


def test_reload_stale_months_preserves_stable_ids(spark, bronze, gold):
    bronze.append(make_df(spark, [trip(), trip()]))
    load_star(bronze.read(), None, gold, stable_ids=True)
    ids_before = set(values(gold.fact_trips.read(), "trip_id"))
    bronze.append(make_df(spark, [trip(seconds=5), trip(FEBRUARY)]))

    repairs.reload_stale_months(bronze, gold)
    ids_after = set(values(gold.fact_trips.read(), "trip_id"))
    load_star(bronze.read(), None, gold, stable_ids=True)
    assert ids_before < ids_after == set(values(gold.fact_trips.read(), "trip_id"))
