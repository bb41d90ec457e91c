from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flagfall.schemas import INT, STRING, schema
from flagfall.sources.constraints import NotNullViolation
from flagfall.sources.layouts import FileLimit, Layout, by_month, parse_month_sql
from flagfall.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_result,
)
from flagfall.sources.storage import Location
from flagfall.sources.tables import Table
from tests.samples import arrow_table, list_data_files, facts, make_df, trip, values

ITEM_SCHEMA = schema(id=INT, month=STRING, required=["id"])


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(
        spark, [{"id": id_, "month": month} for id_, month in rows], ITEM_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, items):
    items_table = Table(
        spark, tmp_path / "items", ITEM_SCHEMA, by_month(parse_month_sql("month"))
    )
    items_table.append(items((1, "2025-01"), (2, "2025-02"), (3, "2025-03"), (4, None)))
    return items_table


def ids(table, months=None):
    return sorted(values(table.read(months), "id").elements())


def stop(*_arguments):
    raise InterruptedError


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, tmp_path / "items", ITEM_SCHEMA, by_month("month")).read(
        ["2025-01"]
    )
    assert df.columns == ITEM_SCHEMA.names
    assert df.isEmpty()


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("append", [1, 2, 3, 4, 5]), ("overwrite", [5]), ("replace_months", [3, 4, 5])],
)
def test_write_modes(table, items, mode, expected):
    table.write(items((5, "2025-02")), mode, ["2025-01", "2025-02"])
    assert ids(table) == expected


def test_unknown_write_mode_raises_without_writing(table, items):
    files_before = list_data_files(table)
    with pytest.raises(ValueError, match="ignore"):
        table.write(items((5, "2025-02")), "ignore")
    assert list_data_files(table) == files_before


def test_malformed_months_are_preserved_in_null_partition(table, items):
    table.append(items((5, "2025-1"), (6, ""), (7, "../2025-01")))
    assert ids(table, ["2025-01"]) == [1]
    assert set(values(table.read([None]), "month")) == {
        None,
        "2025-1",
        "",
        "../2025-01",
    }


@pytest.mark.parametrize("mode", ["append", "overwrite", "replace_months"])
def test_rejected_write_leaves_table_unchanged(table, items, mode):
    with pytest.raises(NotNullViolation, match="id"):
        table.write(
            items((5, "2025-01"), (None, "2025-02")).repartition(2),
            mode,
            ["2025-01", "2025-02"],
        )
    assert ids(table) == [1, 2, 3, 4]


def test_rejected_overwrite_leaves_unpartitioned_table_unchanged(
    spark, tmp_path, items
):
    unpartitioned_table = Table(spark, tmp_path / "plain", ITEM_SCHEMA)
    unpartitioned_table.overwrite(items((1, None)))
    with pytest.raises(NotNullViolation):
        unpartitioned_table.overwrite(items((None, None)).repartition(2))
    assert ids(unpartitioned_table) == [1]


def test_interrupted_overwrite_never_exposes_empty_table(
    spark, tmp_path, items, monkeypatch
):
    def truncate_then_crash(*_arguments):
        items().write.mode("overwrite").parquet(str(unpartitioned_table.location))
        raise InterruptedError

    unpartitioned_table = Table(spark, tmp_path / "plain", ITEM_SCHEMA)
    unpartitioned_table.overwrite(items((1, None)))
    monkeypatch.setattr(unpartitioned_table, "_take_in", truncate_then_crash)
    with pytest.raises(InterruptedError):
        unpartitioned_table.overwrite(items((2, None)))

    reopened_table = Table(spark, unpartitioned_table.location, ITEM_SCHEMA)
    assert ids(reopened_table) == [2]
    reopened_table.append(items((3, None)))
    assert ids(reopened_table) == [2, 3]


def test_append_rejects_column_type_mismatch(table, spark):
    with pytest.raises(TypeError, match="id of type int"):
        table.append(spark.sql("SELECT 5L AS id, '2025-01' AS month"))


def test_next_write_completes_interrupted_rewrite(spark, table, items, monkeypatch):
    def truncate_partition_then_crash(*_arguments):
        items().write.mode("overwrite").parquet(
            str(table.location / "part_month=2025-01")
        )
        raise InterruptedError

    monkeypatch.setattr(table, "_swap_in", truncate_partition_then_crash)
    with pytest.raises(InterruptedError):
        table.rewrite(
            ["2025-01", "2025-02"], lambda df: df.selectExpr("id * 10 AS id", "month")
        )

    reopened_table = Table(spark, table.location, ITEM_SCHEMA, table.layout)
    reopened_table.append(items((5, "2025-01")))
    reopened_table.recover()
    assert ids(reopened_table) == [3, 4, 5, 10, 20]


def test_rewrite_recovery_reuses_staged_and_already_moved_files(
    table, items, tmp_path, monkeypatch
):
    def move_one_file_then_crash(source, target, depth):
        first_file = source.children()[0]
        first_file.move(target / first_file.name)
        raise InterruptedError

    files_before = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_files", move_one_file_then_crash)
        january_df = items((10, "2025-01"), (11, "2025-01"))
        table.rewrite(
            ["2025-01"],
            lambda _df: january_df,
            distribute=lambda df: df.repartitionById(2, "id"),
        )
    staged_files = {file.name for file in tmp_path.rglob("*.parquet")} - {
        Path(file).name for file in files_before
    }

    table.recover()
    assert ids(table) == [2, 3, 4, 10, 11]
    assert (
        len(staged_files) == 2
        and {Path(file).name for file in list_data_files(table) if "2025-01" in file}
        == staged_files
    )


def test_recover_completes_rewrite_staged_without_partition_directories(table, items):
    journal_entry = table.location.parent / "_items.journal/entries/write-1"
    items((10, "2025-01")).write.parquet(str(journal_entry / "rows"))
    (journal_entry / "intent.json").write_json(
        {"token": "write-1", "details": ["2025-01", "2025-02"]}
    )
    table.recover()
    assert ids(table) == [3, 4, 10]


def test_append_ignores_uncommitted_files_from_killed_job(table):
    # A completed task's output stays in this directory until its job commits.
    stale_task_dir = Path(
        table.location.path,
        "_temporary/0/task_202501010000_0001_m_000000/part_month=2025-01",
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([{"id": 5, "month": "2025-01"}], ITEM_SCHEMA),
        stale_task_dir / "part-00000.parquet",
    )
    table.append(make_df(table.spark, [{"id": 5, "month": "2025-01"}], ITEM_SCHEMA))
    assert ids(table) == [1, 2, 3, 4, 5]


def test_append_with_token_is_idempotent_after_crash(table, items, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(table, "_take_in", stop)
        with pytest.raises(InterruptedError):
            table.append_once(items((5, "2025-01"), (6, "2025-04")), "batch-1")
    for _ in range(2):
        table.append_once(items((5, "2025-01"), (6, "2025-04")), "batch-1")
    assert ids(table) == [1, 2, 3, 4, 5, 6]


def test_fact_files_are_partitioned_by_pickup_month_and_sorted(spark, gold):
    cluster_keys = [(i % 7, i % 3, i % 2) for i in range(42)]
    rows = [
        trip(PULocationID=pickup, DOLocationID=dropoff, VendorID=vendor)
        for pickup, dropoff, vendor in cluster_keys
    ]
    gold.fact_trips.append(
        facts(
            spark, [*rows, trip("2024-12-31 23:59:59", ingestion_month="2025-01")]
        ).repartition(4)
    )

    december_file, january_file = sorted(list_data_files(gold.fact_trips))
    assert december_file.startswith("pickup_month=2024-12/load_month=2025-01/")
    stored_keys = pq.ParquetFile(
        Path(gold.fact_trips.location.path, january_file)
    ).read(gold.fact_trips.layout.cluster_by)
    assert list(zip(*stored_keys.to_pydict().values(), strict=True)) == sorted(
        cluster_keys
    )


def test_unshuffled_write_preserves_input_partitioning_for_identical_trips(spark, gold):
    gold.fact_trips.unshuffled().append(facts(spark, [trip()] * 400).repartition(4))
    rows_per_file = values(gold.fact_trips.scan(), "_metadata.file_name").values()
    assert len(rows_per_file) == 4 and max(rows_per_file) < 110


def test_large_file_is_sorted_in_bounded_partitions_on_single_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Generate about 90 MB of incompressible data.
    df = session.range(700_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS text"
    )
    source = Table(session, tmp_path / "source", df.schema)
    source.append(df)
    target = Table(session, tmp_path / "target", df.schema, Layout(cluster_by=["text"]))
    target.append(source.read())

    row_counts = values(target.scan().groupBy("_metadata.file_name").count(), "count")
    assert (
        len(list_data_files(source)) == 1
        and sum(row_counts.elements()) == 700_000
        and max(row_counts) < 350_000
    )


def test_read_prunes_partitions_to_requested_months(table):
    partition_dirs = {
        Path(file).parent.name
        for file in table.read(["2025-02", "2030-01", "*"]).inputFiles()
    }
    assert partition_dirs == {"part_month=2025-02"}


def test_file_limit_scales_with_size_only_when_file_bytes_is_set():
    assert FileLimit().for_size(10**6) == FileLimit().for_size(10**12) == 4
    assert [
        FileLimit(file_bytes=10**9).for_size(size) for size in (0, 10**9 + 1, 10**12)
    ] == [1, 2, 1_000]
    with pytest.raises(ValueError, match="at least one"):
        FileLimit(max_files=0)


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        checkpoint_dir.overlaps(Location(spark, file)) for file in files
    )


def test_only_intermediate_and_discarded_materializations_are_deleted(spark, table):
    def exists_on_disk(df):
        return Location(spark, df.inputFiles()[0]).exists()

    def double_ids():
        intermediates.append(materialize(input_df.selectExpr("2 * id AS id")))
        return intermediates[0].filter("id > 0")

    input_df = materialize(spark.range(3))
    intermediates = []
    result_df = materialize_result(double_ids)
    assert (
        values(result_df, "id") == {2: 1, 4: 1}
        and exists_on_disk(input_df)
        and not exists_on_disk(intermediates[0])
    )
    for df in (input_df, result_df.select("id"), table.read()):
        discard_materialized(df)
    assert (
        not exists_on_disk(input_df)
        and exists_on_disk(result_df)
        and exists_on_disk(table.read())
    )
