"""Spark session configuration and helpers for running the library's jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Required for correct results, so always applied.
REQUIRED_SETTINGS = {
    # Trip timestamps have no time zone. Reading them as UTC preserves the dates and months in the source.
    "spark.sql.session.timeZone": "UTC",
}

# These only affect performance and memory use. Values already set on the session take precedence.
TUNING_SETTINGS = {
    # Spark's default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that writes a few month partitions keeps a writer open for each instead of sorting its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Loads sort trips within each input partition, and in memory they take ten times their Parquet size.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Only small aggregates are cached; this lets AQE coalesce them into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Whole-stage codegen for full trip rows produces one huge method that the JIT compiles late or never. Separate
    # operators run several times faster. The narrower report rows still use whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "3500",
    # Let identical stages, such as the steps of an iterative job, reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Otherwise a union of single-partition inputs, such as the file groups in a compaction, runs as one task.
    "spark.sql.unionOutputPartitioning": "false",
}

# Tuning that is only safe, or only possible, in an application dedicated to these jobs.
STARTUP_TUNING_SETTINGS = {
    # The jobs add no session artifacts, so a restarted stream needn't recompile everything in a new class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8
_tuned_sessions: WeakSet[SparkSession] = WeakSet()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_SETTINGS` and :data:`TUNING_SETTINGS` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark not in _tuned_sessions:
        for key, value in TUNING_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
        _tuned_sessions.add(spark)
    return spark


def build_session(
    app_name: str = "flagfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or cluster defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_TUNING_SETTINGS | dict(settings or {})
    )
    return configure_session(builder.getOrCreate())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left running in the background.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
