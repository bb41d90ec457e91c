"""Data quality commands for source files and bronze. ``audit`` persists its results, and ``inspect`` returns them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.commands.opening import Months, read_thresholds, read_zones, open_bronze
from flagfall.operators.conform import (
    to_bronze,
    conform_to_schema,
    get_non_empty_months,
)
from flagfall.operators.facts import rejects
from flagfall.quality import audits, columns, files, monitors, repeats
from flagfall.quality.results import QualityResults
from flagfall.session import run_concurrently
from flagfall.sources.deliveries import Landing

FILE_CHECKS = {"schema-drift": files.schema_drift, "cast-losses": files.cast_losses}
BRONZE_CHECKS = {
    "reject-counts": audits.reject_counts,
    "duplicates": repeats.duplicate_counts,
    "reversals": repeats.net_of_reversals,
    "profile": columns.numeric_profile,
    "feed-gaps": monitors.feed_gaps,
    "load-delays": monitors.load_delays,
}


def audit_files(
    spark: SparkSession, landing: str, quality: str, months: Months
) -> None:
    """Record row counts by outcome for monthly files, and quarantine rows outside their file's month."""
    results = QualityResults(spark, quality)
    df = conform_to_schema(Landing(spark, landing).deliveries(months))
    run_concurrently(
        spark,
        [partial(results.record_row_counts, df), partial(results.record_strays, df)],
    )


def audit_bronze(
    spark: SparkSession,
    bronze: str,
    zones: str,
    thresholds: str,
    quality: str,
    months: Months,
) -> None:
    """Record null and invalid rates, threshold breaches and rejected rows for the given bronze months."""
    results = QualityResults(spark, quality)
    bronze_df = open_bronze(spark, bronze).read(months)
    tasks = [
        partial(results.record_column_rates, bronze_df, read_zones(spark, zones)),
        partial(results.record_breaches, bronze_df, read_thresholds(spark, thresholds)),
        partial(results.rejects.replace_months, rejects(bronze_df), months),
    ]
    run_concurrently(spark, tasks)


def inspect_files(
    spark: SparkSession, file_check: str, landing: str, months: Months
) -> DataFrame:
    """Check monthly files for schema drift or for values that would be lost when cast to the bronze schema."""
    return FILE_CHECKS[file_check](Landing(spark, landing).deliveries(months))


def inspect_bronze(
    spark: SparkSession, check: str, bronze: str, months: Months
) -> DataFrame:
    """Run one data quality check on the given bronze months."""
    return BRONZE_CHECKS[check](open_bronze(spark, bronze).read(months))


def diff_files(
    spark: SparkSession, landing: str, bronze: str, months: Months
) -> DataFrame:
    """Show the trips that ingesting the given months' files would add to or remove from bronze."""
    deliveries = Landing(spark, landing).deliveries(months)
    existing_df = open_bronze(spark, bronze).read(get_non_empty_months(deliveries))
    return repeats.diff_bronze_versions(
        existing_df, to_bronze(conform_to_schema(deliveries))
    )
