"""End-to-end bronze and gold pipeline runs for scheduled loads, ad hoc loads and rebuilds."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType

from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star
from flagfall.months import validate_months, resolve_months
from flagfall.operators.conform import load_time
from flagfall.sources.deliveries import Source
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import FileLimit
from flagfall.sources.tables import Table, WriteMode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthRunResult:
    """The result of a run for one month. ``bronze_rows`` includes rows remaining from earlier loads."""

    ingestion_month: str
    raw_rows: int
    ingested_rows: int
    bronze_rows: int
    fact_rows: int
    missing_columns: str
    dropped_columns: str


def run_months(
    source: Source,
    zones: DataFrame,
    bronze: Bronze,
    gold: Gold,
    months: Sequence[str],
    mode: WriteMode | str = WriteMode.REPLACE_MONTHS,
    run_time: datetime | None = None,
    labels: DataFrame | None = None,
    limit: FileLimit = FileLimit(),
) -> list[MonthRunResult]:
    """Ingest ``months`` and, if ingestion succeeds, load them from the bronze table into gold.

    Gold then mirrors bronze for those months. ``append`` appends to bronze but replaces the months in gold, to avoid
    double-counting earlier loads. ``overwrite`` also drops all other months from gold.
    """
    months = validate_months(months)
    mode = WriteMode(mode)
    bronze_report = ingest(source, bronze, months, mode, run_time, limit)
    gold_mode = mode if mode is WriteMode.OVERWRITE else WriteMode.REPLACE_MONTHS
    gold_report = load_star(
        bronze.read(months), zones, gold, months, gold_mode, labels=labels
    )
    report = [
        MonthRunResult(
            bronze_entry.month,
            bronze_entry.raw_rows,
            bronze_entry.bronze_rows,
            gold_entry.bronze_rows,
            gold_entry.fact_rows,
            ",".join(bronze_entry.missing_columns),
            ",".join(bronze_entry.dropped_columns),
        )
        for bronze_entry, gold_entry in zip(bronze_report, gold_report, strict=True)
    ]
    for entry in report:
        log.info("finished %s", entry)
    return report


def scheduled_run(
    source: Source,
    zones: DataFrame,
    bronze: Bronze,
    gold: Gold,
    run_date: date,
    start: str | None = None,
    end: str | None = None,
    mode: WriteMode | str = WriteMode.REPLACE_MONTHS,
) -> list[MonthRunResult]:
    """Run the monthly load. The default month is resolved once from ``run_date``, so both layers use the same one."""
    return run_months(
        source, zones, bronze, gold, resolve_months(run_date, start, end), mode
    )


def log_run(
    report: Sequence[MonthRunResult], run_log: Table, run_time: datetime | None = None
) -> None:
    """Append one report row per month to the run log table, which is retained longer than the application logs."""
    entries = from_json(
        lit(json.dumps([asdict(entry) for entry in report])), ArrayType(run_log.schema)
    )
    run_log.append(
        run_log.spark.tvf.inline(entries).withColumn("run_time", load_time(run_time))
    )
