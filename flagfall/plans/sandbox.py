"""Isolated data layers in scratch storage for running jobs on a snapshot."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.measures import revenue, rows
from flagfall.functions.money import sum_subtotals, coalesce_to_zero, sum_money
from flagfall.operators.rowsets import null_safe_join
from flagfall.plans.snapshot import Snapshot
from flagfall.quality.results import QualityResults
from flagfall.sources.deliveries import ArchiveSource, Landing
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.storage import OwnedFolder

# Ingestion timestamp for sandbox loads. Fixed so that query results are deterministic.
RUN_TIME = datetime(2025, 11, 1, tzinfo=UTC)


class Sandbox:
    """Isolated, initially empty data layers, with the snapshot in ``data_dir`` exposed as ``data``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Snapshot(spark, data_dir)
        self.root = scratch_folder(spark, "sandbox")

    @cached_property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, self.root / "bronze")

    @cached_property
    def gold(self) -> Gold:
        return Gold(self.spark, self.root / "gold")

    @cached_property
    def quality(self) -> QualityResults:
        return QualityResults(self.spark, self.root / "quality")

    def restore_bronze(self) -> Bronze:
        """Append the snapshot's bronze rows to the sandbox's bronze table, and return that table."""
        self.bronze.append(self.data.bronze())
        return self.bronze

    @contextmanager
    def landed(
        self, archive: ArchiveSource, months: Sequence[str]
    ) -> Iterator[Landing]:
        """Yield a landing source with copies of archived files, and remove its folder on exit."""
        folder = OwnedFolder(self.root, "landing")
        try:
            landing = Landing(self.spark, folder)
            archive.restore(landing, months)
            yield landing
        finally:
            folder.remove()

    def month_totals(self) -> DataFrame:
        """Return the bronze row count, fact row count and revenue for each ingestion month in bronze."""
        return self.with_fact_totals(
            self.bronze.read().groupBy("ingestion_month").agg(rows("bronze_rows"))
        )

    def with_fact_totals(self, months_df: DataFrame) -> DataFrame:
        """Add the fact table's row count and revenue for each ``ingestion_month``, both defaulting to 0."""
        fact_totals_df = (
            self.gold.fact_trips.read()
            .groupBy("ingestion_month")
            .agg(rows("fact_rows"), revenue())
        )
        totals_df = null_safe_join(
            months_df, fact_totals_df, ["ingestion_month"], "left"
        )
        return totals_df.fillna(0, "fact_rows").withColumn(
            "revenue", coalesce_to_zero("revenue")
        )

    def date_totals(self) -> DataFrame:
        """Return pickup and dropoff counts per ``dim_date`` row, with revenue and airport fees by pickup date."""
        date_pair_totals_df = (
            self.gold.fact_trips.read()
            .groupBy("pickup_date_id", "dropoff_date_id")
            .agg(rows("trips"), revenue(), sum_money("airport_fee").alias("fees"))
        )
        unpivoted_df = date_pair_totals_df.selectExpr(
            """stack(2, pickup_date_id, trips, 0L, revenue, fees, dropoff_date_id, 0L, trips, NULL, NULL)
               AS (date_id, pickups, dropoffs, revenue, airport_fees)"""
        )
        daily_totals_df = unpivoted_df.groupBy("date_id").agg(
            *(F.sum(name).alias(name) for name in ("pickups", "dropoffs")),
            sum_subtotals("revenue"),
            sum_subtotals("airport_fees")
        )
        dates_df = (
            self.gold.dim_date.read()
            .select("date_id", "day_name")
            .join(daily_totals_df, "date_id", "left")
        )
        return dates_df.fillna(0, ["pickups", "dropoffs"]).withColumns(
            {name: coalesce_to_zero(name) for name in ("revenue", "airport_fees")}
        )
