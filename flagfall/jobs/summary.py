"""Daily summary table per pickup zone, refreshed incrementally as months are reloaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.measures import revenue, total_tips, trips
from flagfall.functions.times import date_of
from flagfall.months import validate_months
from flagfall.schemas import BIGINT, DATE, INT, MONEY_SUM, STRING, schema
from flagfall.sources.layouts import by_month, parse_month_sql
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Table

DAILY_SUMMARY_SCHEMA = schema(
    ingestion_month=STRING,
    pickup_date=DATE,
    pickup_location_id=INT,
    trips=BIGINT,
    revenue=MONEY_SUM,
    tips=MONEY_SUM,
)


def summary_table(spark: SparkSession, path: PathLike) -> Table:
    layout = by_month(
        parse_month_sql("ingestion_month"),
        cluster_by=["pickup_location_id", "pickup_date"],
    )
    return Table(spark, path, DAILY_SUMMARY_SCHEMA, layout)


def refresh_summary(
    facts: DataFrame, summary: Table, months: Sequence[str] | None = None
) -> None:
    """Recompute the given ingestion months, clearing those with no facts. Defaults to a full refresh."""
    grouped = facts.groupBy(
        "ingestion_month",
        date_of("pickup_timestamp").alias("pickup_date"),
        "pickup_location_id",
    )
    totals_df = grouped.agg(trips(), revenue(), total_tips())
    if months is None:
        summary.overwrite(totals_df)
    else:
        months = validate_months(months)
        summary.replace_months(
            totals_df.filter(col("ingestion_month").isin(months)), months
        )
