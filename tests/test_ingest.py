from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from flagfall.jobs.bronze import IngestedMonth, ingest
from flagfall.operators.conform import match_columns
from flagfall.schemas import BRONZE, DOUBLE, INT, PICKUP, STRING, TRIP, schema
from flagfall.sources import layouts
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE, ArchiveSource, Landing
from flagfall.sources.layers import Bronze
from flagfall.sources.layouts import FileLimit
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    LOADED_AT,
    list_data_files,
    make_df,
    months_in,
    write_landing_file,
    trip,
    values,
)

JANUARY = ["2025-01"]
BOTH = ["2025-01", "2025-02"]


def test_ingest_applies_month_boundaries_at_microsecond_precision(
    spark, landing, bronze
):
    in_month = [
        trip("2025-01-01 00:00:00"),
        trip("2025-01-31 23:59:59.999999"),
        trip(),
        trip(),
    ]
    out_of_month = [
        trip("2024-12-31 23:59:59.999999"),
        trip("2025-02-01 00:00:00"),
        trip(**{PICKUP: None}),
    ]
    write_landing_file(landing, "2025-01", in_month + out_of_month)

    assert ingest(landing, bronze, JANUARY, run_time=LOADED_AT) == [
        IngestedMonth("2025-01", 7, 4, [], [])
    ]
    assert_same_rows(bronze.read(), make_df(spark, in_month))
    assert {Path(file).parent.as_posix() for file in list_data_files(bronze)} == {
        "year=2025/month=01"
    }


def test_each_file_is_read_with_its_own_schema(landing, bronze):
    write_landing_file(
        landing,
        "2025-01",
        pa.table(
            {PICKUP: [datetime(2025, 1, 2)], "VendorID": [2**40], "Airport_fee": [1.75]}
        ),
    )
    write_landing_file(
        landing,
        "2025-02",
        pa.table({"note": ["x"], "vendorid": [" 7 "], PICKUP: ["2025-02-02T10:00:00"]}),
    )

    january, february = ingest(landing, bronze, BOTH)
    assert_same_rows(
        bronze.read().select("VendorID", "airport_fee", "extra"),
        [(None, 1.75, None), (7, None, None)],
    )
    assert (
        "airport_fee" not in january.missing_columns
        and "airport_fee" in february.missing_columns
    )
    assert (january.dropped_columns, february.dropped_columns) == ([], ["note"])


def test_match_columns_prefers_exact_match_and_rejects_ambiguous_names():
    assert match_columns(schema(EXTRA=INT, extra=DOUBLE)).dropped == ["EXTRA"]
    with pytest.raises(ValueError, match="could be any"):
        match_columns(schema(EXTRA=INT, Extra=DOUBLE))


def test_reload_overwrites_only_months_with_non_empty_source_files(
    spark, landing, bronze, caplog
):
    months = ["2025-01", "2025-02", "2025-03", "2025-04", "2025-05"]
    bronze.append(make_df(spark, [trip(f"{month}-09 12:00:00") for month in months]))
    unchanged_files = {
        file
        for file in list_data_files(bronze)
        if "month=01" not in file and "month=02" not in file
    }
    write_landing_file(landing, "2025-01", [trip(), trip()])
    write_landing_file(landing, "2025-02", [trip("2009-01-01 00:00:00")])
    write_landing_file(landing, "2025-03", [])
    Path(landing.location.path, FILE_NAME_TEMPLATE.format(month="2025-04")).touch()
    Path(
        landing.location.path, FILE_NAME_TEMPLATE.format(month="2025-05") + ".tmp"
    ).write_text("cut off")

    for _ in range(2):
        ingest(landing, bronze, months)
        assert months_in(bronze) == {
            "2025-01": 2,
            "2025-03": 1,
            "2025-04": 1,
            "2025-05": 1,
        }
    assert unchanged_files <= list_data_files(bronze)
    assert all(f"{month} has no file or no rows" in caplog.text for month in months[2:])


def test_append_preserves_earlier_loads_and_their_files(landing, bronze):
    write_landing_file(landing, "2025-01", [trip()])
    ingest(landing, bronze, JANUARY, "append", datetime(2025, 4, 1))
    first_load_files = list_data_files(bronze)
    ingest(landing, bronze, JANUARY, "append", datetime(2025, 5, 1))

    assert first_load_files < list_data_files(bronze)
    assert sorted(collect_rows(bronze.read().select("ingestion_timestamp"))) == [
        (datetime(2025, m, 1),) for m in (4, 5)
    ]


@pytest.mark.parametrize(
    ("limit", "most"), [(FileLimit(), 4), (FileLimit(max_files=1), 1)]
)
def test_ingest_limits_output_file_count_for_multi_part_input(
    spark, landing, bronze, limit, most
):
    input_df = make_df(spark, [trip()] * 64, TRIP).repartition(16)
    input_df.write.parquet(
        str(landing.location / FILE_NAME_TEMPLATE.format(month="2025-01"))
    )
    ingest(landing, bronze, JANUARY, limit=limit)
    assert months_in(bronze) == {"2025-01": 64}
    assert len(list_data_files(bronze)) <= most


def test_archive_ingest_applies_file_limit_per_month(
    spark, tmp_path, bronze, monkeypatch
):
    def count_files_per_month():
        return [
            partition.location.count_children() for partition in bronze.month_folders()
        ]

    monkeypatch.setattr(layouts, "ROWS_PER_RUN", 1)
    df = make_df(spark, [trip()] * 900 + [trip("2025-02-02 10:00:00")] * 100)
    df.selectExpr(*TRIP.names, "source_file AS file_name").repartition(
        16
    ).write.parquet(str(tmp_path / "archive"))
    archive = ArchiveSource(spark, {"all": tmp_path / "archive"})

    ingest(archive, bronze, BOTH)
    assert count_files_per_month() == [4, 4]
    ingest(
        archive,
        bronze,
        BOTH,
        limit=FileLimit(file_bytes=archive.tables["all"].size() // 8),
    )
    assert count_files_per_month() == [8, 1]
    assert months_in(bronze) == {"2025-01": 900, "2025-02": 100}


def test_added_column_is_null_in_old_files_and_visible_to_new_readers(
    spark, landing, bronze
):
    bronze.append(make_df(spark, [trip()]))
    old_files = list_data_files(bronze)
    bronze.add_column("zone_entry_fee", DOUBLE)
    write_landing_file(
        landing,
        "2025-02",
        [trip("2025-02-02 02:00:00", zone_entry_fee=0.75)],
        schema(TRIP, zone_entry_fee=DOUBLE),
    )
    ingest(landing, bronze, BOTH)

    reopened = Bronze(spark, bronze.location)
    assert reopened.read().columns == [*BRONZE.names, "zone_entry_fee"]
    assert values(reopened.read(), "zone_entry_fee") == {None: 1, 0.75: 1}
    assert old_files < list_data_files(reopened)
    with pytest.raises(ValueError, match="already has"):
        reopened.add_column("zone_entry_fee", STRING)


@pytest.mark.parametrize(
    ("months", "mode"), [(["2025-1"], "append"), (JANUARY, "ignore")]
)
def test_ingest_rejects_invalid_parameters_before_writing(
    landing, bronze, months, mode
):
    write_landing_file(landing, "2025-01", [trip()])
    with pytest.raises(ValueError):
        ingest(landing, bronze, months, mode)
    assert not bronze.location.exists()


def test_landing_directory_must_exist_outside_bronze(spark, tmp_path, bronze):
    with pytest.raises(ValueError, match="separate"):
        ingest(Landing(spark, bronze.location / "staging"), bronze, JANUARY)
    with pytest.raises(FileNotFoundError):
        ingest(Landing(spark, tmp_path / "nowhere"), bronze, JANUARY)
