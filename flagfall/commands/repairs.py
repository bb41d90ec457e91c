"""Commands for schema evolution, data repair and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from flagfall.commands.opening import (
    Months,
    read_thresholds,
    read_zones,
    open_bronze,
    open_gold,
)
from flagfall.jobs import repairs, routine, upkeep
from flagfall.jobs.gold import load_code_dims, load_locations, merge_dates
from flagfall.operators.facts import to_facts
from flagfall.quality.results import QualityResults
from flagfall.sources.deliveries import Landing
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import DEFAULT_FILES_PER_MONTH, FileLimit


def add_column(
    spark: SparkSession, bronze: str, column: str, column_type: str = "double"
) -> None:
    """Add a source column to the bronze schema so that future loads include it."""
    Bronze(spark, bronze).add_column(column, DataType.fromDDL(column_type))


def compact(
    spark: SparkSession,
    bronze: str,
    max_files: int = DEFAULT_FILES_PER_MONTH,
    file_bytes: int | None = None,
) -> None:
    """Compact bronze partitions that exceed the file count limit."""
    upkeep.compact(open_bronze(spark, bronze), FileLimit(max_files, file_bytes))


def run_upkeep(
    spark: SparkSession,
    landing: str,
    zones: str,
    thresholds: str,
    bronze: str,
    gold: str,
    quality: str,
    months: Months,
    file_bytes: int | None = None,
) -> DataFrame:
    """Append months, recover misfiled trips, drop older loads, compact, and publish all bronze via the quality gate."""
    inputs = (Landing(spark, landing), read_thresholds(spark, thresholds))
    star = Gold(spark, gold)
    load_locations(read_zones(spark, zones), star)
    load_code_dims(star)
    tables = Bronze(spark, bronze), star, QualityResults(spark, quality)
    return routine.run_maintenance(
        *inputs, *tables, months, limit=FileLimit(file_bytes=file_bytes)
    )


def recluster(spark: SparkSession, gold: str, months: Months) -> None:
    """Rewrite fact partitions as full-sized files, range-partitioned by route."""
    upkeep.recluster(open_gold(spark, gold).fact_trips, months)


def keep_latest_load(spark: SparkSession, bronze: str) -> DataFrame:
    """Keep only the latest load for bronze months that were appended more than once."""
    return repairs.keep_latest_load(open_bronze(spark, bronze))


def recover_strays(
    spark: SparkSession, landing: str, bronze: str, months: Months
) -> DataFrame:
    """Add trips that were published in another month's file to the correct bronze partitions."""
    return repairs.recover_misfiled_trips(
        Landing(spark, landing), open_bronze(spark, bronze), months
    )


def merge_facts(
    spark: SparkSession, bronze: str, gold: str, months: Months
) -> DataFrame:
    """Upsert bronze months into the fact table, preserving the IDs of unchanged and corrected trips."""
    star = open_gold(spark, gold)
    bronze_df = open_bronze(spark, bronze).read(months)
    merge_dates(bronze_df, star.dim_date)
    return repairs.merge_facts(to_facts(bronze_df), star.fact_trips, months)


def reload_stale(spark: SparkSession, bronze: str, gold: str) -> DataFrame:
    """Reconcile gold with bronze and reload the months that differ, unless the quality gate blocks them."""
    return repairs.reload_stale_months(
        open_bronze(spark, bronze), open_gold(spark, gold)
    )


def infer_members(spark: SparkSession, gold: str) -> DataFrame:
    """Add inferred dimension members for codes and locations that appear only in the fact table."""
    return repairs.add_inferred_members(open_gold(spark, gold))
