import json
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flagfall.jobs.backfill import BackfillCheckpoint, backfill
from flagfall.jobs.publish import publish_release, stage_release
from flagfall.jobs.requests import (
    responses_table,
    get_request_statuses,
    process_requests,
)
from flagfall.jobs.runs import scheduled_run
from flagfall.quality.integrity import check_star
from flagfall.schemas import RUN_REQUESTS
from flagfall.session import run_concurrently
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE
from flagfall.sources.releases import PublishConflict, ReleasedGold
from tests.comparing import assert_same_rows
from tests.samples import (
    list_data_files,
    make_df,
    make_df_from_tuples,
    months_in,
    write_landing_file,
    trip,
    values,
    zones,
)

MONTHS = ["2024-12", "2025-01", "2025-02"]


def trip_in(month):
    return trip(f"{month}-10 10:00:00")


def make_requests_df(spark, *specs):
    rows = [
        (request_id, datetime(2025, 4, 2), layer, json.dumps(body))
        for request_id, (layer, body) in enumerate(specs)
    ]
    return make_df_from_tuples(spark, RUN_REQUESTS, *rows)


@pytest.fixture
def job(spark, landing, bronze, gold):
    """Write a single-trip landing file for each month and return the arguments common to all runs."""
    for month in MONTHS:
        write_landing_file(landing, month, [trip_in(month)])
    return landing, zones(spark), bronze, gold


def test_scheduled_runs_preserve_history_and_are_idempotent(job, bronze, gold):
    for run_date in (date(2025, 3, 1), date(2025, 4, 1), date(2025, 4, 30)):
        scheduled_run(*job, run_date)
    assert (
        months_in(bronze) == months_in(gold.fact_trips) == {"2024-12": 1, "2025-01": 1}
    )
    assert gold.dim_date.read().count() == 2


def test_gold_does_not_start_when_bronze_fails(job, landing, gold):
    # The file is corrupted on purpose.
    Path(landing.location.path, FILE_NAME_TEMPLATE.format(month="2025-01")).write_text(
        "not Parquet"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        scheduled_run(*job, date(2025, 4, 1))
    assert not gold.root.exists()


def test_interrupted_backfill_resumes_from_checkpoint_without_duplicates(
    spark, tmp_path, job, bronze, gold
):
    class FailingCheckpoint(BackfillCheckpoint):
        def finish(self, layer, month, attempt):
            if (layer, month) == ("gold", "2025-01"):
                raise InterruptedError
            super().finish(layer, month, attempt)

    with pytest.raises(InterruptedError):
        backfill(
            *job,
            MONTHS,
            FailingCheckpoint(spark, tmp_path / "progress"),
            ingest_step=2,
            load_step=2,
        )
    completed_files = list_data_files(bronze) | {
        file for file in list_data_files(gold.fact_trips) if "2024-12" in file
    }

    assert (
        backfill(
            *job,
            MONTHS,
            BackfillCheckpoint(spark, tmp_path / "progress"),
            ingest_step=2,
            load_step=2,
        )
        == 2
    )
    assert months_in(bronze) == months_in(gold.fact_trips) == dict.fromkeys(MONTHS, 1)
    assert completed_files < list_data_files(bronze) | list_data_files(gold.fact_trips)
    assert check_star(gold.read()).filter("violations > 0").isEmpty()


def test_requests_are_merged_into_one_load_per_month_and_processed_once(
    spark, tmp_path, job, bronze, gold
):
    specs = [
        (
            "bronze",
            {"start_date": "2025-01", "end_date": "2025-06", "write_mode": "append"},
        ),
        (
            "bronze",
            {"start_date": "2025-01", "end_date": "2025-06", "write_mode": "append"},
        ),
        ("bronze", {}),
        ("gold", {"start_date": "2024-01"}),
        ("gold", {"write_mode": "merge"}),
        ("silver", {}),
    ]
    requests_df = make_requests_df(spark, *specs)
    responses = responses_table(spark, tmp_path / "answers")

    expected_loads = [
        ("bronze", "2025-01", "overwrite", 3),
        ("bronze", "2025-02", "append", 2),
        ("gold", "2025-01", "replace_months", 1),
    ]
    assert_same_rows(process_requests(requests_df, responses, *job), expected_loads)
    assert process_requests(requests_df, responses, *job).isEmpty()
    assert (months_in(bronze), months_in(gold.fact_trips)) == (
        {"2025-01": 1, "2025-02": 1},
        {"2025-01": 1},
    )
    expected_responses = [
        *[
            (request_id, "bronze", "2025-01", "overwrite", "loaded")
            for request_id in (0, 1, 2)
        ],
        *[
            (request_id, "bronze", "2025-02", "append", "loaded")
            for request_id in (0, 1)
        ],
        (3, "gold", "2025-01", "replace_months", "loaded"),
        (4, "gold", None, None, "bad_mode"),
        (5, "silver", None, None, "bad_layer"),
    ]
    assert_same_rows(responses.read(), expected_responses)
    statuses_df = get_request_statuses(requests_df, responses.read()).select(
        "request_id", "status"
    )
    assert_same_rows(
        statuses_df,
        enumerate(["pending", "pending", "loaded", "pending", "bad_mode", "bad_layer"]),
    )


def test_pending_month_is_loaded_when_its_file_arrives(
    spark, tmp_path, job, landing, gold
):
    date_range = {"start_date": "2024-11", "end_date": "2024-12"}
    requests_df = make_requests_df(spark, ("bronze", date_range), ("gold", date_range))
    responses = responses_table(spark, tmp_path / "answers")
    assert values(process_requests(requests_df, responses, *job), "month") == {
        "2024-12": 2
    }
    assert_same_rows(
        get_request_statuses(requests_df, responses.read()).select(
            "status", "loaded_months"
        ),
        [("pending", 1)] * 2,
    )

    write_landing_file(landing, "2024-11", [trip_in("2024-11")])
    assert values(process_requests(requests_df, responses, *job), "month") == {
        "2024-11": 2
    }
    assert values(get_request_statuses(requests_df, responses.read()), "status") == {
        "loaded": 2
    }
    assert months_in(gold.fact_trips) == {"2024-11": 1, "2024-12": 1}


def test_crash_before_writing_response_does_not_duplicate_append(
    spark, tmp_path, job, bronze, monkeypatch
):
    def simulate_crash(*_args, **_kwargs):
        raise InterruptedError

    append_request = ("bronze", {"write_mode": "append"})
    responses = responses_table(spark, tmp_path / "answers")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(responses, "append_once", simulate_crash)
        process_requests(make_requests_df(spark, append_request), responses, *job)
    process_requests(
        make_requests_df(spark, append_request, append_request), responses, *job
    )
    assert months_in(bronze) == {"2025-01": 1}
    process_requests(
        make_requests_df(spark, append_request, append_request, append_request),
        responses,
        *job,
    )
    assert months_in(bronze) == {"2025-01": 2}


def test_release_is_published_atomically(spark, tmp_path):
    released = ReleasedGold(spark, tmp_path / "released")
    first_release = publish_release(
        make_df(spark, map(trip_in, MONTHS[:2])), zones(spark), released
    )
    staged_load = stage_release(
        make_df(spark, [trip_in("2025-02")]), zones(spark), released, MONTHS[1:]
    )
    assert set(values(released.read()["fact_trips"], "ingestion_month")) == {
        "2024-12",
        "2025-01",
    }

    assert released.commit(staged_load) == released.commit(staged_load)
    assert set(values(released.read()["fact_trips"], "ingestion_month")) == {
        "2024-12",
        "2025-02",
    }
    assert check_star(released.read()).filter("violations > 0").isEmpty()
    assert set(
        values(released.read(first_release.number)["fact_trips"], "ingestion_month")
    ) == {"2024-12", "2025-01"}


@pytest.mark.parametrize("last", ["older", "newer"])
def test_loads_with_different_lookups_preserve_referential_integrity(
    spark, tmp_path, last
):
    released = ReleasedGold(spark, tmp_path / "released")
    staged_loads = {
        version: stage_release(
            make_df(
                spark,
                [trip_in(month) | {"PULocationID": pickup_zone_id, "DOLocationID": 3}],
            ),
            zones(
                spark,
                (pickup_zone_id, "Hills", "Own", "Outer"),
                (3, "Hills", version, "Outer"),
            ),
            released,
        )
        for version, month, pickup_zone_id in (
            ("older", "2025-01", 8),
            ("newer", "2025-02", 9),
        )
    }
    for version in sorted(staged_loads, key=lambda version: version == last):
        released.commit(staged_loads[version])

    star_tables = released.read()
    assert check_star(star_tables).filter("violations > 0").isEmpty()
    assert values(star_tables["dim_location"], "zone") == {
        "Quay": 1,
        "Airfield": 1,
        "Own": 2,
        last: 1,
    }


def test_concurrent_loads_commit_unless_months_overlap(spark, tmp_path):
    released = ReleasedGold(spark, tmp_path / "released")
    *loads, conflicting_load = (
        released.begin([month]) for month in [*MONTHS, MONTHS[0]]
    )
    with pytest.raises(ValueError, match="lacks"):
        released.commit(conflicting_load)
    for load in (*loads, conflicting_load):
        for table in load.gold.tables.values():
            table.location.make_folder()

    run_concurrently(spark, [lambda load=load: released.commit(load) for load in loads])
    assert released.release().holders == {load.months[0]: load.name for load in loads}
    with pytest.raises(PublishConflict):
        released.commit(conflicting_load)
