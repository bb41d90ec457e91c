"""Commands that run a streaming query, either continuously or until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.commands.opening import read_thresholds
from flagfall.quality.results import QualityResults
from flagfall.sources.deliveries import Landing
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import FileLimit
from flagfall.streaming import aggregates, loads, spells
from flagfall.streaming.batches import read_bronze

# Maps each bronze stream to the function that starts it and the factory that opens its sink.
STREAMS = {
    "star": (loads.follow_bronze, Gold),
    "unique-trips": (loads.keep_unique_trips, loads.unique_trips_table),
    "hourly-demand": (aggregates.track_hourly_demand, aggregates.hourly_demand_table),
    "spells": (spells.track_spells, spells.spells_table),
}


def follow_landing(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    every: str | None = None,
    file_bytes: int | None = None,
) -> None:
    """Ingest monthly files as they arrive, and reingest them when they are republished."""
    layers = Landing(spark, landing), Bronze(spark, bronze)
    loads.follow_landing(
        *layers, checkpoint, every, FileLimit(file_bytes=file_bytes)
    ).awaitTermination()


def follow_bronze(
    spark: SparkSession,
    bronze: str,
    stream: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update the star schema or a derived table from bronze."""
    start_stream, open_sink = STREAMS[stream]
    start_stream(
        read_bronze(spark, bronze), open_sink(spark, target), checkpoint, every
    ).awaitTermination()


def watch_rejects(
    spark: SparkSession,
    bronze: str,
    quality: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Track row and reject counts per vendor over a one-week sliding window."""
    results = QualityResults(spark, quality)
    aggregates.track_reject_rates(
        read_bronze(spark, bronze), results, checkpoint, every
    ).awaitTermination()


def reject_alerts(spark: SparkSession, thresholds: str, quality: str) -> DataFrame:
    """Show the weeks from watch-rejects in which a vendor's reject rate breaks one of these limits."""
    return aggregates.reject_alerts(
        QualityResults(spark, quality), read_thresholds(spark, thresholds)
    ).filter("alert")
