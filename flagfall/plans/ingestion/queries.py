"""Queries that load, reload and repair the bronze table, and validate load requests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, format_string

from flagfall.functions.measures import rows
from flagfall.functions.money import money_sql, sum_money
from flagfall.jobs import repairs, upkeep
from flagfall.jobs.bronze import describe_months, ingest
from flagfall.months import month_range
from flagfall.operators.requests import month_coverage, resolve_requests
from flagfall.operators.rowsets import null_safe_join
from flagfall.plans.sandbox import RUN_TIME, Sandbox
from flagfall.plans.snapshot import Snapshot
from flagfall.schemas import BRONZE, DOUBLE, PICKUP
from flagfall.sources.deliveries import FILE_NAME_TEMPLATE
from flagfall.sources.layers import Bronze
from flagfall.sources.layouts import (
    DEFAULT_FILES_PER_MONTH,
    TARGET_FILE_BYTES,
    by_year_and_month,
    timestamp_month_sql,
)
from flagfall.sources.tables import Table, WriteMode


def bronze_ingest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest April 2025 from a landing folder into an empty bronze table, and return that table."""
    sandbox = Sandbox(spark, data_dir)
    months = ["2025-04"]
    with sandbox.landed(sandbox.data.current_files(), months) as landing:
        ingest(
            landing,
            sandbox.bronze,
            months,
            WriteMode.OVERWRITE,
            datetime(2025, 7, 1, tzinfo=UTC),
        )
    return sandbox.bronze.read()


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two years of files in three layouts into one bronze table, and return that table."""
    sandbox = Sandbox(spark, data_dir)
    ingest(
        sandbox.data.all_files(),
        sandbox.bronze,
        month_range("2023-08", "2025-08"),
        WriteMode.OVERWRITE,
        RUN_TIME,
    )
    return sandbox.bronze.read()


def bronze_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reingest a year, overwriting only months that have a source file, and summarise the table's loads."""
    sandbox = Sandbox(spark, data_dir)
    bronze = sandbox.restore_bronze()
    ingest(
        sandbox.data.current_files(),
        bronze,
        month_range("2024-09", "2025-08"),
        WriteMode.OVERWRITE,
        RUN_TIME,
    )
    return _summarise_loads(bronze)


def bronze_append_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files, keeping earlier loads of the same months, and summarise the table's loads."""
    sandbox = Sandbox(spark, data_dir)
    bronze = sandbox.restore_bronze()
    ingest(
        sandbox.data.current_files(),
        bronze,
        month_range("2024-10", "2025-08"),
        WriteMode.APPEND,
        RUN_TIME,
    )
    return _summarise_loads(bronze)


def bronze_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``zone_entry_fee`` to the bronze schema, and sum it per month across old and new files."""
    sandbox = Sandbox(spark, data_dir)
    fee_col = "zone_entry_fee"
    bronze = sandbox.restore_bronze()
    bronze.add_column(fee_col, DOUBLE)
    ingest(
        sandbox.data.current_files(),
        bronze,
        month_range("2025-02", "2025-08"),
        WriteMode.OVERWRITE,
        RUN_TIME,
    )
    agg_exprs = [
        rows("row_count"),
        count(fee_col).alias("fee_rows"),
        _sum_amount(fee_col).alias("fee_amount"),
    ]
    return bronze.read().groupBy("ingestion_month").agg(*agg_exprs)


def bronze_keep_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop superseded loads, and return each month's load history with row counts before and after."""
    bronze = Sandbox(spark, data_dir).restore_bronze()
    history_df = repairs.keep_latest_load(bronze)
    counts_after_df = bronze.read().groupBy("ingestion_month").agg(rows("rows_after"))
    return null_safe_join(
        history_df, counts_after_df, ["ingestion_month"], "left"
    ).fillna(0, "rows_after")


def late_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest seven months, recover their trips from other months' files, and return row counts per month."""
    sandbox = Sandbox(spark, data_dir)
    months = month_range("2025-02", "2025-08")
    source = sandbox.data.current_files()
    ingest(source, sandbox.bronze, months, WriteMode.OVERWRITE, RUN_TIME)
    recovery_counts_df = repairs.recover_misfiled_trips(
        source, sandbox.bronze, months, RUN_TIME
    )
    expected_file_name = format_string(
        FILE_NAME_TEMPLATE.format(month="%s"), "ingestion_month"
    )
    regular_count = count_if(col("source_file") == expected_file_name).alias(
        "regular_rows"
    )
    stored_counts_df = (
        sandbox.bronze.read()
        .groupBy("ingestion_month")
        .agg(regular_count, rows("stored_rows"))
    )
    counts_df = stored_counts_df.join(
        recovery_counts_df, "ingestion_month", "left"
    ).fillna(0)
    return counts_df.select(
        "ingestion_month", "regular_rows", "stray_rows", "recovered_rows", "stored_rows"
    )


def bronze_month_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ten bronze months, including empty ones, without scanning other partitions."""
    return describe_months(
        Sandbox(spark, data_dir).restore_bronze(), month_range("2024-05", "2025-02")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table as many small files, compact it, and summarise the rows and files in each partition."""
    sandbox = Sandbox(spark, data_dir)
    table = Table(
        spark,
        sandbox.root / "lake",
        BRONZE,
        by_year_and_month(timestamp_month_sql(PICKUP)),
    )
    num_partitions = 2 * (
        DEFAULT_FILES_PER_MONTH + sandbox.data.bronze_bytes() // TARGET_FILE_BYTES
    )
    table.append(sandbox.data.bronze().repartition(num_partitions))
    upkeep.compact(table)
    compacted_df = table.scan().selectExpr(
        "int(year) AS year",
        "int(month) AS month",
        "total_amount",
        "_metadata.file_name",
    )
    return compacted_df.groupBy("year", "month").agg(
        rows("row_count"),
        _sum_amount("total_amount").alias("amount"),
        expr("int(count(DISTINCT file_name)) file_count"),
    )


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load request's status and, if it is valid, its months and write mode."""
    return resolve_requests(Snapshot(spark, data_dir).requests()).drop(
        "received_at", "layer"
    )


def requested_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze coverage and load times for the months in valid requests."""
    snapshot = Snapshot(spark, data_dir)
    return month_coverage(snapshot.requests(), snapshot.bronze())


def _sum_amount(column: str) -> Column:
    return sum_money(money_sql(column))


def _summarise_loads(bronze: Bronze) -> DataFrame:
    grouped_by_load = bronze.read().groupBy("ingestion_month", "ingestion_timestamp")
    return grouped_by_load.agg(
        rows("row_count"), _sum_amount("total_amount").alias("amount")
    )
