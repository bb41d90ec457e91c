"""Data quality storage: result tables, quarantine tables and the holding table for facts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas
from flagfall.quality import columns, files, thresholds
from flagfall.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    schema,
    totals_schema,
)
from flagfall.session import run_concurrently
from flagfall.sources.layers import FactTable
from flagfall.sources.layouts import (
    DEFAULT_FILES_PER_MONTH,
    by_month,
    timestamp_month_sql,
    parse_month_sql,
)
from flagfall.sources.scratch import materialize
from flagfall.sources.storage import Location, PathLike
from flagfall.sources.tables import Table

log = logging.getLogger(__name__)

ROW_COUNTS = schema(
    ingestion_month=STRING,
    raw_rows=BIGINT,
    null_pickup_rows=BIGINT,
    stray_rows=BIGINT,
    bronze_rows=BIGINT,
    rejected_rows=BIGINT,
    fact_rows=BIGINT,
)
COLUMN_RATES = schema(
    ingestion_month=STRING,
    column_name=STRING,
    row_count=BIGINT,
    null_rows=BIGINT,
    invalid_rows=BIGINT,
    null_rate=DOUBLE,
    invalid_rate=DOUBLE,
)
BREACHES = schema(
    ingestion_month=STRING,
    rule_id=BIGINT,
    metric=STRING,
    severity=STRING,
    metric_value=DOUBLE,
    side=STRING,
)
REJECT_WINDOWS = totals_schema(
    schema(vendor_id=INT, window_start=TIMESTAMP),
    row_count=BIGINT,
    rejected_rows=BIGINT,
)
RUN_LOG = schema(
    run_time=TIMESTAMP,
    ingestion_month=STRING,
    raw_rows=BIGINT,
    ingested_rows=BIGINT,
    bronze_rows=BIGINT,
    fact_rows=BIGINT,
    missing_columns=STRING,
    dropped_columns=STRING,
)
REJECTS = schema(schemas.BRONZE, reasons=STRING)
OUT_OF_MONTH_ROWS = schema(
    schemas.TRIP, file_name=STRING, file_month=STRING, reason=STRING
)
UNUSABLE_MAPPINGS = schema(schemas.CODE_MAPPINGS, reason=STRING)


class QualityResults:
    """The quality tables under ``root``. Recording a month again replaces its earlier results."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        root = Location(spark, root)
        ingestion_month_sql = parse_month_sql("ingestion_month")
        window_month_sql = timestamp_month_sql("window_start")
        self.row_counts = Table(
            spark,
            root / "row_counts",
            ROW_COUNTS,
            by_month(ingestion_month_sql, gather_into=0),
        )
        self.column_rates = Table(
            spark,
            root / "column_rates",
            COLUMN_RATES,
            by_month(ingestion_month_sql, ["column_name"]),
        )
        self.breaches = Table(
            spark,
            root / "breaches",
            BREACHES,
            by_month(ingestion_month_sql, ["rule_id"]),
        )
        self.reject_windows = Table(
            spark,
            root / "reject_windows",
            REJECT_WINDOWS,
            by_month(window_month_sql, ["vendor_id"]),
        )
        self.rejects = Table(
            spark,
            root / "rejects",
            REJECTS,
            by_month(ingestion_month_sql, gather_into=0),
        )
        self.strays = Table(
            spark,
            root / "strays",
            OUT_OF_MONTH_ROWS,
            by_month("file_month", gather_into=DEFAULT_FILES_PER_MONTH),
        )
        self.held_facts = FactTable(spark, root / "held_facts")
        self.run_log = Table(spark, root / "run_log", RUN_LOG)
        self.unknown_rules = Table(
            spark, root / "unknown_rules", schemas.QUALITY_THRESHOLDS
        )
        self.unusable_mappings = Table(
            spark, root / "unusable_mappings", UNUSABLE_MAPPINGS
        )

    def record_row_counts(self, conformed: DataFrame) -> None:
        self.row_counts.replace_months(files.row_counts(conformed))

    def record_strays(self, conformed: DataFrame) -> None:
        """Quarantine rows dropped by the month filter, and clear earlier entries for files that are now clean."""
        audited_months = (
            self.strays.months_of(conformed) if self.strays.location.exists() else []
        )
        self.strays.replace_months(
            files.classify_out_of_month_rows(conformed), audited_months
        )

    def record_column_rates(self, bronze: DataFrame, zones: DataFrame) -> None:
        self.column_rates.replace_months(columns.null_invalid_rates(bronze, zones))

    def record_breaches(self, bronze: DataFrame, rules: DataFrame) -> DataFrame:
        """Store bronze's threshold breaches and any rules with an unknown metric; return the monthly metrics."""

        def evaluate_and_store_breaches() -> DataFrame:
            metrics = materialize(thresholds.monthly_metrics(bronze))
            evaluated_months = (
                self.breaches.months_of(metrics)
                if self.breaches.location.exists()
                else []
            )
            self.breaches.replace_months(
                thresholds.breaches(metrics, rules), evaluated_months
            )
            return metrics

        return run_concurrently(
            self.spark,
            [evaluate_and_store_breaches, partial(self._record_unknown_rules, rules)],
        )[0]

    def _record_unknown_rules(self, rules: DataFrame) -> None:
        self.unknown_rules.overwrite(thresholds.unknown_rules(rules))
        if unknown_count := self.unknown_rules.read().count():
            log.warning(
                "%d rules name an unknown metric; see %s",
                unknown_count,
                self.unknown_rules.location,
            )
