"""Parse and validate load requests: JSON bodies with optional ``start_date``, ``end_date`` and ``write_mode``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    md5,
    when,
)

from flagfall.functions.measures import rows
from flagfall.functions.times import is_month, month_label, month_number
from flagfall.months import PUBLICATION_LAG

REQUEST_MODES = ("overwrite", "append")
DEFAULT_REQUEST_MODE = "overwrite"

_BODY_ARRAY_SCHEMA = (
    "array<struct<start_date: string, end_date: string, write_mode: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_request_body(requests: DataFrame) -> DataFrame:
    """Parse the body into the ``fields`` struct, which is null unless the body is exactly one JSON object.

    Spark stops parsing after the first value and would accept trailing text, so the body is wrapped in an array and
    followed by a sentinel that is only reached if the body is well-formed. The sentinel holds the body's hash, so the
    body cannot forge it.
    """
    with_sentinel = requests.withColumn("seal", md5("body"))
    wrapped_json = concat(
        lit("["), "body", lit(', {"write_mode": "'), "seal", lit('"}]')
    )
    parsed = with_sentinel.withColumn(
        "pair", from_json(wrapped_json, _BODY_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(
        "fields", expr("if(get(pair, 1).write_mode = seal, get(pair, 0), NULL)")
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and validate each request, adding its ``status`` and, if ``ok``, its months and write mode."""
    default_month = month_label(add_months("received_at", -PUBLICATION_LAG))
    with_defaults = _parse_request_body(requests).withColumns(
        {
            "start_month": coalesce("fields.start_date", default_month),
            "end_month": coalesce("fields.end_date", default_month),
            "write_mode": coalesce("fields.write_mode", lit(DEFAULT_REQUEST_MODE)),
        }
    )
    status = (
        when(~(is_month("start_month") & is_month("end_month")), "bad_month")
        .when(expr("start_month > end_month"), "reversed")
        .when(~col("write_mode").isin(*REQUEST_MODES), "bad_mode")
        .otherwise("ok")
    )
    resolved_cols: dict[str, Column] = {
        name: col(name) for name in ("start_month", "end_month", "write_mode")
    }
    resolved_cols["month_count"] = (
        month_number("date(end_month)") - month_number("date(start_month)") + 1
    )
    return with_defaults.withColumn("status", status).select(
        *(name for name in requests.columns if name != "body"),
        "status",
        *(
            when(expr("status = 'ok'"), value).alias(name)
            for name, value in resolved_cols.items()
        ),
    )


def _explode_months(resolved_requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``month`` in its range. Invalid requests have null bounds and drop out."""
    month_starts = expr(
        "explode(sequence(date(start_month), date(end_month), INTERVAL 1 MONTH))"
    )
    return resolved_requests.withColumn("month", month_starts).withColumn(
        "month", month_label("month")
    )


def explode_matching_months(
    resolved_requests: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Explode each request into one row per requested ``month`` in ``months``, without expanding its full range."""
    months_array = lit(list(months)).cast("array<string>")
    matching_months = F.filter(
        months_array, lambda month: month.between(col("start_month"), col("end_month"))
    )
    return resolved_requests.withColumn("month", explode(matching_months))


def month_coverage(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count requests per layer and month, both in total and since the month's latest bronze load."""
    load_stats = bronze.groupBy(col("ingestion_month").alias("month")).agg(
        rows("bronze_rows"), F.max("ingestion_timestamp").alias("last_loaded_at")
    )
    # There are only 120,000 valid YYYY-MM values. Broadcast them so requests are exploded and aggregated map-side.
    return (
        _explode_months(resolve_requests(requests))
        .join(broadcast(load_stats.filter(is_month("month"))), "month", "left")
        .groupBy("layer", "month")
        .agg(
            rows("requests"),
            F.max("received_at").alias("last_requested_at"),
            expr("coalesce(max(bronze_rows), 0) AS bronze_rows"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            expr(
                "count_if(last_loaded_at IS NULL OR received_at > last_loaded_at) AS later_requests"
            ),
        )
    )
