"""Process a queue of load requests, loading each month once even if several requests include it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from flagfall.functions.measures import rows
from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star
from flagfall.operators.conform import get_non_empty_months
from flagfall.operators.requests import explode_matching_months, resolve_requests
from flagfall.schemas import BIGINT, STRING, schema
from flagfall.sources.deliveries import Source
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import FileLimit
from flagfall.sources.scratch import materialize
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Table, WriteMode

RESPONSE_SCHEMA = schema(
    request_id=BIGINT,
    layer=STRING,
    month=STRING,
    write_mode=STRING,
    status=STRING,
    required=["request_id"],
)


def responses_table(spark: SparkSession, path: PathLike) -> Table:
    """Return the responses table.

    It has one row per request and loaded ``month`` with the write mode used, and a null-month row per rejected request.
    """
    return Table(spark, path, RESPONSE_SCHEMA)


def process_requests(
    requests: DataFrame,
    responses: Table,
    source: Source,
    zones: DataFrame,
    bronze: Bronze,
    gold: Gold,
    run_time: datetime | None = None,
    limit: FileLimit = FileLimit(),
) -> DataFrame:
    """Load the pending months that are available, bronze first, and record the responses.

    Retries and overlapping ranges are deduplicated into one load per layer and month. A bronze month is replaced if
    any request specifies ``overwrite``. Otherwise it is appended to exactly once, even if the job fails before
    recording its responses. Gold months are always replaced to mirror bronze. A month with no source file (for bronze)
    or no bronze partition (for gold) stays pending until a later run finds one.

    Returns the loads performed: ``layer``, ``month``, ``write_mode``, and the number of ``requests`` each served.
    """
    responses.recover()
    responses_df = responses.read()
    open_requests_df = materialize(
        get_request_statuses(requests, responses_df).filter("NOT is_settled")
    )

    def get_pending_loads(layer: str, available_months: Sequence[str]) -> DataFrame:
        requested_df = explode_matching_months(
            open_requests_df.filter(col("layer") == layer), available_months
        )
        return materialize(
            requested_df.join(responses_df, ["request_id", "month"], "left_anti")
        )

    deliveries = source.deliveries()
    bronze_loads_df = get_pending_loads(
        "bronze", get_non_empty_months(deliveries) if deliveries else []
    )
    overwrite_flags = dict(
        bronze_loads_df.groupBy("month")
        .agg(expr("bool_or(write_mode = 'overwrite')"))
        .collect()
    )
    to_replace = [
        month for month, should_overwrite in overwrite_flags.items() if should_overwrite
    ]
    ingest(source, bronze, to_replace, WriteMode.OVERWRITE, run_time, limit)
    for month in sorted(overwrite_flags.keys() - to_replace):
        ingest(
            source,
            bronze,
            [month],
            WriteMode.APPEND,
            run_time,
            limit,
            _get_idempotency_token(responses, month),
        )

    gold_loads_df = get_pending_loads(
        "gold", [folder.month for folder in bronze.month_folders() if folder.month]
    )
    if months := [
        row.month for row in gold_loads_df.select("month").distinct().collect()
    ]:
        load_star(bronze.read(months), zones, gold, months, WriteMode.REPLACE_MONTHS)

    bronze_mode = when(
        col("month").isin(to_replace), WriteMode.OVERWRITE.value
    ).otherwise(WriteMode.APPEND.value)
    mode = when(col("layer") == "bronze", bronze_mode).otherwise(
        WriteMode.REPLACE_MONTHS.value
    )
    loaded_df = bronze_loads_df.unionByName(gold_loads_df).withColumns(
        {"write_mode": mode, "status": lit("loaded")}
    )
    rejected_df = open_requests_df.filter("status != 'pending'").select(
        "request_id", "layer", "status"
    )
    responses.append_once(
        loaded_df.unionByName(rejected_df, allowMissingColumns=True), token=uuid4().hex
    )
    return loaded_df.groupBy("layer", "month", "write_mode").agg(rows("requests"))


def get_request_statuses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request with month and mode defaults applied, its ``loaded_months`` count, and its ``status``.

    The status is ``loaded`` once all months are loaded, ``pending`` until then, or the rejection reason.
    ``is_settled`` is true when the request needs no further response rows.
    """
    progress_df = responses.groupBy("request_id").agg(
        count("month").alias("loaded_months"),
        expr("bool_or(month IS NULL) AS is_closed"),
    )
    status = """CASE WHEN layer IS NULL OR layer NOT IN ('bronze', 'gold') THEN 'bad_layer'
                     WHEN status != 'ok' THEN status
                     WHEN loaded_months = month_count THEN 'loaded' ELSE 'pending' END"""
    joined_df = (
        resolve_requests(requests)
        .join(progress_df, "request_id", "left")
        .fillna(0, "loaded_months")
    )
    statuses_df = joined_df.withColumn("status", expr(status))
    return statuses_df.withColumn(
        "is_settled", expr("is_closed IS TRUE OR status = 'loaded'")
    ).drop("is_closed")


def _get_idempotency_token(responses: Table, month: str) -> str:
    """Return the token for the next append to ``month``. It is stable until that append's response is recorded."""
    response_count = (
        responses.read()
        .filter((col("layer") == "bronze") & (col("month") == month))
        .count()
    )
    return f"{uuid5(NAMESPACE_URL, str(responses.location.qualified())).hex}-{month}-{response_count}"
