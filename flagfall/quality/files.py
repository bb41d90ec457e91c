"""Audits of source files for dropped rows, cast failures and schema drift during ingestion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    to_date,
    when,
)

from flagfall.functions.casts import quote_identifier, is_equivalent_type
from flagfall.functions.measures import rows
from flagfall.functions.times import month_label, month_number, month_start
from flagfall.operators.conform import is_in_file_month, match_columns, strays
from flagfall.operators.facts import is_valid_trip
from flagfall.operators.rowsets import union_all
from flagfall.schemas import PICKUP, TRIP
from flagfall.sources.deliveries import Delivery


def row_counts(conformed: DataFrame) -> DataFrame:
    """Count the rows retained and dropped per month at each stage from source file to fact table."""
    counts = conformed.groupBy(col("file_month").alias("ingestion_month")).agg(
        rows("raw_rows"),
        count(PICKUP).alias("dated_rows"),
        count_if(is_in_file_month()).alias("bronze_rows"),
        count_if(is_in_file_month() & is_valid_trip()).alias("fact_rows"),
    )
    return counts.selectExpr(
        "ingestion_month",
        "raw_rows",
        "raw_rows - dated_rows AS null_pickup_rows",
        "dated_rows - bronze_rows AS stray_rows",
        "bronze_rows",
        "bronze_rows - fact_rows AS rejected_rows",
        "fact_rows",
    )


def classify_out_of_month_rows(conformed: DataFrame) -> DataFrame:
    """Return the rows dropped by the month filter, with a ``reason`` of ``earlier``, ``later`` or ``no_pickup``."""
    is_earlier = col(PICKUP) < to_date("file_month")
    reason = (
        when(isnull(PICKUP), "no_pickup").when(is_earlier, "earlier").otherwise("later")
    )
    return strays(conformed).withColumn("reason", reason)


def count_month_offsets(classified: DataFrame) -> DataFrame:
    """Count rows from :func:`classify_out_of_month_rows` by file month and pickup month, with the offset in months."""
    counts = classified.groupBy(
        "file_month", month_start(PICKUP).alias("month"), "reason"
    ).agg(rows("row_count"))
    return counts.select(
        "file_month",
        month_label("month").alias("pickup_month"),
        (month_number("month") - month_number("date(file_month)")).alias(
            "month_offset"
        ),
        "reason",
        "row_count",
    )


def schema_drift(deliveries: Sequence[Delivery]) -> DataFrame:
    """Report each file's ``missing``, ``extra``, ``recased`` and ``retyped`` columns with affected row counts."""

    def detect_drift(delivery: Delivery) -> DataFrame:
        match = match_columns(delivery.published)
        findings = {(name, "missing"): "*" for name in match.missing}
        findings |= {(name, "extra"): quote_identifier(name) for name in match.dropped}
        for name, source in match.sources.items():
            if source.name != name:
                findings[name, "recased"] = quote_identifier(source.name)
            if not is_equivalent_type(source.dataType, TRIP[name].dataType):
                findings[name, "retyped"] = quote_identifier(source.name)
        counts = _count_per_file(
            delivery,
            {key: [expr(f"count({column})")] for key, column in findings.items()},
        )
        return counts.selectExpr(
            "source_table",
            "file_name",
            "key[0] AS column_name",
            "key[1] AS finding",
            "value[0] AS affected_rows",
        )

    return union_all(map(detect_drift, deliveries))


def cast_losses(deliveries: Sequence[Delivery]) -> DataFrame:
    """Count non-null source values, and how many become null when cast, per file and trip column."""

    def count_cast_losses(delivery: Delivery) -> DataFrame:
        match = match_columns(delivery.published)
        counters = {}
        for target in TRIP:
            source = (
                quote_identifier(match.sources[target.name].name)
                if target.name in match.sources
                else "NULL"
            )
            counters[(target.name,)] = [
                expr(f"count({source})"),
                count(match.converted(target)),
            ]
        return _count_per_file(delivery, counters).selectExpr(
            "source_table",
            "file_name",
            "key[0] AS column_name",
            "value[0] AS raw_values",
            "value[0] - value[1] AS lost_values",
        )

    return union_all(map(count_cast_losses, deliveries))


def _count_per_file(
    delivery: Delivery, counters: Mapping[tuple[str, ...], Sequence[Column]]
) -> DataFrame:
    """Compute all counters in one pass and return a row per file and counter, with ``key`` and ``value`` arrays."""
    entries = [
        array
        for key, counts in counters.items()
        for array in (lit(list(key)), F.array(*counts))
    ]
    counter_map = (
        create_map(*entries).cast("map<array<string>, array<bigint>>").alias("counted")
    )
    per_file = delivery.rows.groupBy("file_name").agg(counter_map)
    return per_file.select(
        lit(delivery.origin).alias("source_table"), "file_name", explode("counted")
    )
