"""Incrementally updated aggregates over the trip stream.

The streams are stateless. Each micro-batch is aggregated independently and merged into the stored totals exactly once,
using its idempotency token. Each stored row also keeps a subtotal per bronze month in ``shares``, so that a replaced
month's contribution can be retracted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.measures import revenue, rows, trips
from flagfall.functions.money import sum_subtotals, to_money
from flagfall.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from flagfall.operators.facts import VALIDATED_COLUMNS, is_valid_trip, is_rejected
from flagfall.quality.results import QualityResults
from flagfall.quality.thresholds import strictest_error_limit
from flagfall.schemas import (
    BIGINT,
    INT,
    MONEY_SUM,
    PICKUP,
    TIMESTAMP,
    schema,
    totals_schema,
)
from flagfall.session import cached
from flagfall.sources.layouts import (
    by_month,
    is_in_months,
    timestamp_month_sql,
    parse_month_sql,
)
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Months, Table
from flagfall.streaming.batches import Batch, BronzeStream, for_each_change

# The bronze columns that the two streams read.
DEMAND_COLUMNS = (*VALIDATED_COLUMNS, "PULocationID", "ingestion_month")
REJECT_COLUMNS = (*VALIDATED_COLUMNS, "VendorID", "ingestion_month")

HOURLY_DEMAND = totals_schema(
    schema(pickup_location_id=INT, hour_start=TIMESTAMP),
    trips=BIGINT,
    revenue=MONEY_SUM,
    last_pickup=TIMESTAMP,
)

_LOAD_MONTH = f"{parse_month_sql('ingestion_month')} AS load_month"
_WINDOW_DAYS = 7


def hourly_demand_table(spark: SparkSession, path: PathLike) -> Table:
    layout = by_month(
        timestamp_month_sql("hour_start"),
        cluster_by=["pickup_location_id", "hour_start"],
    )
    return Table(spark, path, HOURLY_DEMAND, layout)


def track_hourly_demand(
    bronze: BronzeStream, demand: Table, checkpoint: PathLike, every: str | None = None
) -> StreamingQuery:
    """Maintain trip counts and revenue per zone and clock hour in an :func:`hourly_demand_table`."""

    def aggregate_by_hour(batch_df: DataFrame) -> DataFrame:
        hour_sql = f"timestamp_seconds(floor(unix_seconds({PICKUP}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR}) AS hour_start"
        valid_df = batch_df.filter(is_valid_trip()).withColumn(
            "total_amount", to_money("total_amount")
        )
        hourly_groups = valid_df.groupBy(
            *map(expr, ["PULocationID AS pickup_location_id", hour_sql, _LOAD_MONTH])
        )
        return hourly_groups.agg(trips(), revenue(), F.max(PICKUP).alias("last_pickup"))

    agg_exprs = [
        F.sum("trips").alias("trips"),
        sum_subtotals("revenue"),
        F.max("last_pickup").alias("last_pickup"),
    ]
    sink = _make_aggregate_sink(
        demand, ["pickup_location_id", "hour_start"], agg_exprs, aggregate_by_hour
    )
    return for_each_change(bronze, DEMAND_COLUMNS, sink, checkpoint, every)


def track_reject_rates(
    bronze: BronzeStream,
    results: QualityResults,
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain row and reject counts per vendor and seven-day sliding window. Read them with :func:`reject_alerts`."""

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        day_sql = f"floor(unix_seconds({PICKUP}) / {SECONDS_PER_DAY}) AS day"
        daily_groups = batch_df.dropna(subset=PICKUP).groupBy(
            *map(expr, ["VendorID AS vendor_id", day_sql, _LOAD_MONTH])
        )
        # Pre-aggregate so that daily counts, rather than individual trips, are exploded into their seven windows.
        daily_df = daily_groups.agg(
            rows("row_count"), count_if(is_rejected()).alias("rejected_rows")
        )
        windows_df = daily_df.withColumn(
            "first_day", expr(f"explode(sequence(day - {_WINDOW_DAYS - 1}, day))")
        )
        return windows_df.withColumn(
            "window_start", expr(f"timestamp_seconds(first_day * {SECONDS_PER_DAY})")
        )

    agg_exprs = [F.sum(name).alias(name) for name in ("row_count", "rejected_rows")]
    sink = _make_aggregate_sink(
        results.reject_windows,
        ["vendor_id", "window_start"],
        agg_exprs,
        aggregate_by_window,
    )
    return for_each_change(bronze, REJECT_COLUMNS, sink, checkpoint, every)


def reject_alerts(results: QualityResults, thresholds_df: DataFrame) -> DataFrame:
    """Return the stored windows with ``reject_rate``, setting ``alert`` if it exceeds a current ``error`` threshold."""
    limit = lit(strictest_error_limit(thresholds_df, "reject_rate")).cast("double")
    rates_df = (
        results.reject_windows.read()
        .drop("shares")
        .withColumn("reject_rate", expr("rejected_rows / row_count"))
    )
    return rates_df.withColumn(
        "alert", coalesce(col("reject_rate") > limit, lit(False))
    )


def _make_aggregate_sink(
    table: Table,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[Batch, Months], None]:
    """Build a sink that merges ``aggregate(batch.rows)`` into ``table``, combining measures with ``agg_exprs``."""
    subtotal_struct = struct(*table.schema["shares"].dataType.elementType.names)

    def explode_subtotals(existing_df: DataFrame) -> DataFrame:
        return existing_df.select(*keys, inline("shares"))

    def write_batch(batch: Batch, replaced_months: Months) -> None:
        def merge_totals(existing_df: DataFrame) -> DataFrame:
            retained_df = explode_subtotals(existing_df).filter(
                ~is_in_months("load_month", replaced_months)
            )
            subtotals_df = (
                retained_df.union(new_df.select(retained_df.columns))
                .groupBy(*keys, "load_month")
                .agg(*agg_exprs)
            )
            subtotal_array = (
                collect_list(subtotal_struct)
                .cast(table.schema["shares"].dataType)
                .alias("shares")
            )
            return subtotals_df.groupBy(*keys).agg(*agg_exprs, subtotal_array)

        table.recover()
        with cached(aggregate(batch.rows)) as new_df:
            affected_df = new_df.select(*keys)
            if replaced_months:
                affected_df = affected_df.union(
                    explode_subtotals(table.read())
                    .filter(is_in_months("load_month", replaced_months))
                    .select(*keys)
                )
            table.rewrite(table.months_of(affected_df), merge_totals, batch.token)

    return write_batch
