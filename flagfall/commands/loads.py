"""Commands that load the bronze and gold layers."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.commands.opening import (
    Months,
    read_mappings,
    read_thresholds,
    read_zones,
    open_bronze,
    open_gold,
)
from flagfall.jobs import backfill as backfill_job
from flagfall.jobs import bronze as bronze_job
from flagfall.jobs import gold as gold_job
from flagfall.jobs import location_history, publish, runs, summary
from flagfall.jobs.requests import (
    responses_table,
    get_request_statuses,
    process_requests,
)
from flagfall.operators.dimensions import labels_as_of
from flagfall.quality.results import QualityResults
from flagfall.schemas import RUN_REQUESTS, ZONE_VERSIONS
from flagfall.sources.catalog import register_tables
from flagfall.sources.deliveries import Landing
from flagfall.sources.inputs import read_input
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import DEFAULT_FILES_PER_MONTH, FileLimit
from flagfall.sources.releases import ReleasedGold
from flagfall.sources.tables import WriteMode


def ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    months: Months,
    mode: WriteMode = WriteMode.OVERWRITE,
    max_files: int = DEFAULT_FILES_PER_MONTH,
    file_bytes: int | None = None,
    database: str | None = None,
) -> None:
    """Load monthly files into bronze. Unless the mode is append, each month that has a file is overwritten."""
    table = Bronze(spark, bronze)
    bronze_job.ingest(
        Landing(spark, landing),
        table,
        months,
        mode,
        limit=FileLimit(max_files, file_bytes),
    )
    if database:
        register_tables([table], database)


def load(
    spark: SparkSession,
    bronze: str,
    zones: str,
    gold: str,
    months: Months,
    mode: WriteMode = WriteMode.REPLACE_MONTHS,
    stable_ids: bool = False,
    labels: str | None = None,
    database: str | None = None,
) -> None:
    """Load the given months from bronze into the star schema."""
    star = Gold(spark, gold)
    df = open_bronze(spark, bronze).read(months)
    gold_job.load_star(
        df,
        read_zones(spark, zones),
        star,
        months,
        mode,
        stable_ids,
        _read_current_labels(spark, labels),
    )
    if database:
        register_tables(star.tables.values(), database)


def run(
    spark: SparkSession,
    landing: str,
    zones: str,
    bronze: str,
    gold: str,
    months: Months,
    mode: WriteMode = WriteMode.REPLACE_MONTHS,
    labels: str | None = None,
    quality: str | None = None,
    file_bytes: int | None = None,
    database: str | None = None,
) -> None:
    """Ingest the given months and load them into the star schema. Schedule this job to run monthly.

    If a quality directory is given, the run's row counts and schema changes are appended to its run log.
    """
    table = Bronze(spark, bronze)
    star = Gold(spark, gold)
    inputs = Landing(spark, landing), read_zones(spark, zones)
    limit = FileLimit(file_bytes=file_bytes)
    result = runs.run_months(
        *inputs,
        table,
        star,
        months,
        mode,
        labels=_read_current_labels(spark, labels),
        limit=limit
    )
    if quality:
        runs.log_run(result, QualityResults(spark, quality).run_log)
    if database:
        register_tables([table, *star.tables.values()], database)


def backfill(
    spark: SparkSession,
    landing: str,
    zones: str,
    bronze: str,
    gold: str,
    months: Months,
    progress: str,
    file_bytes: int | None = None,
) -> None:
    """Backfill bronze and gold for the given months. Rerun after an interruption to resume from the checkpoint."""
    layers = Bronze(spark, bronze), Gold(spark, gold)
    checkpoint = backfill_job.BackfillCheckpoint(spark, progress)
    limit = FileLimit(file_bytes=file_bytes)
    backfill_job.backfill(
        Landing(spark, landing),
        read_zones(spark, zones),
        *layers,
        months,
        checkpoint,
        limit=limit
    )


def serve(
    spark: SparkSession,
    requests: str,
    answers: str,
    landing: str,
    zones: str,
    bronze: str,
    gold: str,
    file_bytes: int | None = None,
) -> DataFrame:
    """Process pending load requests, loading each month only once."""
    queue = read_input(spark, requests, RUN_REQUESTS), responses_table(spark, answers)
    layers = (Bronze(spark, bronze), Gold(spark, gold))
    limit = FileLimit(file_bytes=file_bytes)
    return process_requests(
        *queue, Landing(spark, landing), read_zones(spark, zones), *layers, limit=limit
    )


def request_status(spark: SparkSession, requests: str, answers: str) -> DataFrame:
    """Show each request's months and mode, and whether it is loaded, pending or rejected."""
    return get_request_statuses(
        read_input(spark, requests, RUN_REQUESTS),
        responses_table(spark, answers).read(),
    )


def load_zone_history(
    spark: SparkSession, zones: str, editions: str, target: str
) -> None:
    """Apply new zone lookup snapshots to the location dimension's history table."""
    inputs = read_zones(spark, zones), read_input(spark, editions, ZONE_VERSIONS)
    location_history.apply_zone_snapshots(
        *inputs, location_history.history_table(spark, target)
    )


def load_labels(
    spark: SparkSession, labels: str, as_of: date, gold: str, quality: str
) -> None:
    """Load the three code dimensions from effective-dated label mappings, and quarantine invalid entries.

    A later load without these mappings restores the built-in labels.
    """
    quarantine_table = QualityResults(spark, quality).unusable_mappings
    gold_job.load_mapped_code_dims(
        read_mappings(spark, labels), as_of, Gold(spark, gold), quarantine_table
    )


def publish_gated(
    spark: SparkSession,
    bronze: str,
    zones: str,
    thresholds: str,
    gold: str,
    quality: str,
    months: Months,
) -> DataFrame:
    """Publish the months that pass the quality gate, and withhold facts for those that fail."""
    star = Gold(spark, gold)
    bronze_df = open_bronze(spark, bronze).read(months)
    thresholds_df = read_thresholds(spark, thresholds)
    gold_job.load_locations(read_zones(spark, zones), star)
    gold_job.load_code_dims(star)
    return publish.publish_with_quality_gate(
        bronze_df, thresholds_df, star, QualityResults(spark, quality)
    )


def publish_release(
    spark: SparkSession, bronze: str, zones: str, releases: str, months: Months
) -> None:
    """Atomically publish the given bronze months as a new gold release."""
    bronze_df = open_bronze(spark, bronze).read(months)
    publish.publish_release(
        bronze_df, read_zones(spark, zones), ReleasedGold(spark, releases), months
    )


def roll_back(spark: SparkSession, releases: str, release: int) -> None:
    """Roll back to an earlier release without copying or deleting any rows."""
    ReleasedGold(spark, releases).roll_back(release)


def refresh_summary(
    spark: SparkSession, gold: str, target: str, months: Months
) -> None:
    """Recompute the daily per-zone summary for the given months."""
    facts = open_gold(spark, gold).fact_trips.read(months)
    summary.refresh_summary(facts, summary.summary_table(spark, target), months)


def _read_current_labels(spark: SparkSession, source: str | None) -> DataFrame | None:
    return (
        labels_as_of(read_mappings(spark, source), datetime.now(UTC).date())
        if source
        else None
    )
