"""Ingest monthly source files into the bronze table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, lit

from flagfall.functions.measures import rows
from flagfall.functions.times import date_of
from flagfall.months import validate_months
from flagfall.operators.conform import (
    conform_to_schema,
    is_in_file_month,
    match_columns,
    stamp,
)
from flagfall.operators.rowsets import union_all
from flagfall.schemas import PICKUP
from flagfall.sources.deliveries import Delivery, Landing, Source
from flagfall.sources.layers import Bronze
from flagfall.sources.layouts import FileLimit, deal_out
from flagfall.sources.tables import WriteMode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestedMonth:
    """A month's row counts before and after the month filter, and its schema drift relative to bronze."""

    month: str
    raw_rows: int
    bronze_rows: int
    missing_columns: list[str]
    dropped_columns: list[str]


def ingest(
    source: Source,
    bronze: Bronze,
    months: Sequence[str],
    mode: WriteMode | str = WriteMode.OVERWRITE,
    run_time: datetime | None = None,
    limit: FileLimit = FileLimit(),
    token: str | None = None,
) -> list[IngestedMonth]:
    """Load the source files for ``months`` into bronze and return a per-month report.

    Regardless of the number of months and source schemas, one job counts rows by scanning only the pickup times, and
    a second reads and writes the full rows.

    Args:
        mode: ``append`` keeps earlier loads. The other two modes replace only the months with a non-empty source
            file, clearing a month if all of its file's rows fall outside it. Other months are never dropped.
        run_time: the ingestion timestamp. Defaults to the current time.
        limit: the maximum number of files this load writes per month. Defaults to four.
        token: idempotency token for ``append`` mode. Loads with the same token are appended only once.
    """
    months = validate_months(months)
    mode = WriteMode(mode)
    if isinstance(source, Landing):
        validate_paths_not_nested(source, bronze)
    deliveries = source.deliveries(months) if months else []
    conformed_dfs = [
        conform_to_schema([delivery], bronze.trip_schema) for delivery in deliveries
    ]
    row_counts = _count_rows_by_delivery(conformed_dfs)
    report = _build_report(deliveries, row_counts, bronze, months)

    if limits := _compute_file_limits(deliveries, row_counts, limit):
        valid_df = stamp(
            deal_out(
                union_all(conformed_dfs).filter(is_in_file_month()),
                "file_month",
                limits,
            ),
            run_time,
        )
        if mode is not WriteMode.APPEND:
            bronze.replace_months(valid_df)
        elif token:
            bronze.append_once(valid_df, token)
        else:
            bronze.append(valid_df)
    if mode is not WriteMode.APPEND:
        bronze.clear(
            [
                entry.month
                for entry in report
                if entry.raw_rows and not entry.bronze_rows
            ]
        )
    return report


def describe_months(bronze: Bronze, months: Sequence[str]) -> DataFrame:
    """Return the row count and pickup range for each given month, even if empty. No other month is scanned."""
    months = validate_months(months)
    stats_df = (
        bronze.read(months)
        .groupBy("ingestion_month")
        .agg(
            rows("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            count_distinct(date_of(PICKUP)).alias("pickup_days"),
        )
    )
    months_df = bronze.spark.tvf.explode(lit(months).cast("array<string>")).toDF(
        "ingestion_month"
    )
    return (
        months_df.join(stats_df, "ingestion_month", "left")
        .fillna(0)
        .withColumn("is_empty", expr("row_count = 0"))
    )


def validate_paths_not_nested(landing: Landing, bronze: Bronze) -> None:
    """Raise if the landing and bronze paths overlap, since a source file inside the table would break every read."""
    if landing.location.overlaps(bronze.location):
        raise ValueError(
            f"landing {landing.location} and bronze {bronze.location} must be separate folders"
        )


def _count_rows_by_delivery(conformed_dfs: Sequence[DataFrame]) -> list[Row]:
    """Count ``raw_rows`` and ``bronze_rows`` per ``delivery`` index and ``file_month``."""
    if not conformed_dfs:
        return []
    flagged_df = union_all(
        df.select(
            lit(index).alias("delivery"),
            "file_month",
            is_in_file_month().alias("admitted"),
        )
        for index, df in enumerate(conformed_dfs)
    )
    agg_exprs = rows("raw_rows"), count_if("admitted").alias("bronze_rows")
    return flagged_df.groupBy("delivery", "file_month").agg(*agg_exprs).collect()


def _compute_file_limits(
    deliveries: Sequence[Delivery], row_counts: Sequence[Row], limit: FileLimit
) -> dict[str, int]:
    """Return the file limit for each month with rows to write, estimating output size from the source row size."""
    row_bytes = [
        delivery.row_bytes() if limit.file_bytes else 0 for delivery in deliveries
    ]
    counts, sizes = Counter(), Counter()
    for row in row_counts:
        counts[row.file_month] += row.bronze_rows
        sizes[row.file_month] += row.bronze_rows * row_bytes[row.delivery]
    return {
        month: limit.for_rows(counts[month], sizes[month])
        for month in sorted(counts)
        if counts[month]
    }


def _build_report(
    deliveries: Sequence[Delivery],
    row_counts: Sequence[Row],
    bronze: Bronze,
    months: Sequence[str],
) -> list[IngestedMonth]:
    report = []
    for month in months:
        month_counts = [row for row in row_counts if row.file_month == month]
        matches = [
            match_columns(deliveries[row.delivery].published, bronze.trip_schema)
            for row in month_counts
        ]
        entry = IngestedMonth(
            month,
            raw_rows=sum(row.raw_rows for row in month_counts),
            bronze_rows=sum(row.bronze_rows for row in month_counts),
            missing_columns=sorted(
                {name for match in matches for name in match.missing}
            ),
            dropped_columns=sorted(
                {name for match in matches for name in match.dropped}
            ),
        )
        if entry.raw_rows:
            log.info("ingesting %s", entry)
        else:
            log.warning("%s has no file or no rows and is skipped", month)
        report.append(entry)
    return report
