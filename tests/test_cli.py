import pytest

from flagfall.cli import build_parser, main
from flagfall.commands import COMMANDS
from flagfall.commands.reports import REPORTS
from flagfall.quality.results import QualityResults
from flagfall.schemas import ZONE_LOOKUP
from flagfall.sources.inputs import read_input
from tests.comparing import assert_same_rows
from tests.samples import months_in, write_landing_file, trip, values, zones

JANUARY = "--start 2025-01 --end 2025-01"
REFERENCE_CSVS = {
    "zones": 'LocationID,Borough,Zone,service_zone\n1,Harbour,"Quay, ""Old""",Core\n',
    "thresholds": "rule_id,metric,min_value,max_value,severity\n1,reject_rate,,0.6,error\n2,reject_rate,,0.1,warn\n",
    "labels": "entry_id,code_set,code,label,valid_from\n1,vendor,2,Meters,2020-01-01\n2,vendor,2,Later,2999-01-01\n",
}


@pytest.fixture
def flagfall(spark, tmp_path, landing):
    """Return a CLI runner that passes each name in ``path_options`` as ``--<name>=<path under tmp_path>``."""
    for name, text in REFERENCE_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(text)

    def run(command: str, path_options: str = "") -> None:
        paths = {
            name: tmp_path / (f"{name}.csv" if name in REFERENCE_CSVS else name)
            for name in path_options.split()
        }
        main(
            [
                *command.split(),
                *(f"--{name}={paths[name]}" for name in path_options.split()),
            ]
        )

    return run


@pytest.fixture
def result_of(spark, flagfall, tmp_path_factory):
    """Return a CLI runner that reads the command's output back as a DataFrame."""

    def run(command: str, path_options: str):
        output = tmp_path_factory.mktemp("result") / "rows"
        flagfall(f"{command} --output {output}", path_options)
        return spark.read.parquet(str(output))

    return run


def test_monthly_run_populates_bronze_gold_run_log_and_catalog(
    spark, tmp_path, flagfall, landing
):
    write_landing_file(
        landing,
        "2025-01",
        [trip(), trip(total_amount=0.0), trip("2009-01-01 00:00:00")],
    )
    write_landing_file(landing, "2025-02", [trip("2025-02-02 10:00:00")])
    for run_date in ("2025-04-01", "2025-05-01"):
        flagfall(
            f"run --run-date {run_date} --database trips",
            "landing zones bronze gold quality",
        )

    join_sql = "SELECT zone, count(*) FROM trips.fact_trips JOIN trips.dim_location ON location_id = pickup_location_id"
    assert_same_rows(spark.sql(f"{join_sql} GROUP BY zone"), [('Quay, "Old"', 2)])
    run_log = QualityResults(spark, tmp_path / "quality").run_log.read()
    assert_same_rows(
        run_log.select(run_log.columns[1:6]),
        [("2025-01", 3, 2, 2, 1), ("2025-02", 1, 1, 1, 1)],
    )

    flagfall("add-column --column zone_entry_fee", "bronze")
    flagfall("ingest --start 2025-01 --end 2025-01 --database trips", "landing bronze")
    assert values(spark.table("trips.bronze"), "zone_entry_fee") == {None: 3}
    flagfall("report --report monthly-growth", "gold output")
    assert values(spark.read.parquet(str(tmp_path / "output")), "pickup_month") == {
        "2025-01": 1,
        "2025-02": 1,
    }


def test_layers_can_be_streamed_loaded_and_repaired_separately(
    flagfall, landing, bronze, gold
):
    write_landing_file(landing, "2025-01", [trip()])
    flagfall("follow-landing", "landing bronze checkpoint")
    flagfall(f"load {JANUARY} --stable-ids", "bronze zones gold")
    flagfall(f"ingest {JANUARY} --mode append", "landing bronze")
    flagfall("reload-stale", "bronze gold")
    assert months_in(bronze) == months_in(gold.fact_trips) == {"2025-01": 2}


def test_load_uses_effective_dated_labels(flagfall, result_of, landing):
    write_landing_file(landing, "2025-01", [trip()])
    flagfall(f"run {JANUARY}", "landing zones bronze gold labels")
    assert values(
        result_of("report --report labelled-trips", "gold"), "vendor_name"
    ) == {"Meters": 1}


def test_file_audit_bronze_audit_and_quality_gate_commands(
    spark, tmp_path, flagfall, result_of, landing, gold
):
    write_landing_file(
        landing,
        "2025-01",
        [trip(), trip(total_amount=0.0), trip("2009-01-01 00:00:00")],
    )
    flagfall(f"ingest {JANUARY}", "landing bronze")
    flagfall(f"audit-files {JANUARY}", "landing quality")
    flagfall(f"audit-bronze {JANUARY}", "bronze zones thresholds quality")
    flagfall("watch-rejects", "bronze quality checkpoint")
    assert result_of("reject-alerts", "thresholds quality").isEmpty()
    results = QualityResults(spark, tmp_path / "quality")
    tables = [
        results.strays,
        results.rejects,
        results.breaches,
        results.column_rates,
        results.reject_windows,
    ]
    assert [table.read().count() for table in tables] == [1, 1, 1, 19, 7]

    assert values(
        result_of(f"inspect-bronze --check reject-counts {JANUARY}", "bronze"),
        "bad_total",
    ) == {1: 1}
    assert result_of(
        f"inspect-files --file-check schema-drift {JANUARY}", "landing"
    ).isEmpty()
    write_landing_file(landing, "2025-01", [trip(), trip()])
    changes = result_of(f"diff-files {JANUARY}", "landing bronze")
    assert_same_rows(
        changes.select("total_amount", "old_copies", "new_copies"),
        [(10.0, 1, 2), (0.0, 1, 0)],
    )

    flagfall(f"publish-gated {JANUARY}", "bronze zones thresholds gold quality")
    assert [table.count() for table in gold.read().values()] == [4, 7, 7, 1, 1, 1]


def test_reports_read_current_release_after_publish_and_rollback(
    flagfall, result_of, landing
):
    for copies in (1, 2):
        write_landing_file(landing, "2025-01", [trip()] * copies)
        flagfall(f"ingest {JANUARY}", "landing bronze")
        flagfall(f"publish-release {JANUARY}", "bronze zones releases")
    report_command = (
        f"report --report route-matrix --gold {landing.location.parent / 'releases'}"
    )
    assert values(result_of(report_command, ""), "trips") == {2: 1}
    flagfall("roll-back --release 1", "releases")
    assert values(result_of(report_command, ""), "trips") == {1: 1}


def test_model_is_trained_saved_and_used_for_prediction(flagfall, result_of, landing):
    write_landing_file(landing, "2025-01", [trip(seconds=900)])
    flagfall(f"run {JANUARY}", "landing zones bronze gold")
    flagfall(f"train --model duration {JANUARY}", "gold model-folder")
    predictions = result_of(f"predict --model duration {JANUARY}", "gold model-folder")
    assert_same_rows(predictions.select("predicted_minutes"), [(15.0,)])
    with pytest.raises(FileExistsError):
        flagfall(f"train --model duration {JANUARY}", "gold model-folder")


@pytest.mark.parametrize(
    "options",
    [
        "--start 2025-1",
        "--start 2025-03 --end 2025-01",
        "--mode ignore",
        "--run-date tomorrow",
    ],
)
def test_invalid_options_exit_before_writing(flagfall, bronze, options):
    with pytest.raises(SystemExit):
        flagfall(f"ingest {options}", "landing bronze")
    assert not bronze.location.exists()


def test_missing_bronze_path_fails_without_modifying_gold(flagfall, gold):
    with pytest.raises(FileNotFoundError):
        flagfall("load", "bronze zones gold")
    assert not gold.root.exists()


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert command in capsys.readouterr().out


def test_report_parameters_match_declared_input_tables():
    for report_fn, tables in REPORTS.values():
        expected_params = [
            {"fact_trips": "facts"}.get(table, table) for table in tables
        ] or ["star"]
        assert (
            list(report_fn.__annotations__)[: len(expected_params)] == expected_params
        )


def test_read_input_reads_catalog_table_and_validates_required_columns(spark):
    zones(spark).createOrReplaceTempView("lookup")
    assert_same_rows(read_input(spark, "table:lookup", ZONE_LOOKUP), zones(spark))
    zones(spark).drop("Zone").createOrReplaceTempView("lookup")
    with pytest.raises(ValueError, match="Zone"):
        read_input(spark, "table:lookup", ZONE_LOOKUP)
