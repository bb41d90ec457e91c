"""Checks for duplicated, refunded and republished trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from flagfall.functions.digests import fingerprint
from flagfall.functions.measures import rows
from flagfall.functions.money import coalesce_to_zero
from flagfall.operators.facts import to_fact_schema, is_valid_trip
from flagfall.operators.rowsets import compare_row_counts
from flagfall.schemas import TRIP, TRIP_IDENTITY


def duplicate_counts(bronze: DataFrame) -> DataFrame:
    """Count duplicate trips per month, both within a single load and across reloads.

    Trips are shuffled as fingerprints instead of all 19 columns, and duplicates are combined map-side.
    """
    fingerprints = bronze.select(
        "ingestion_timestamp", "ingestion_month", *fingerprint(TRIP.names)
    )
    per_load = fingerprints.groupBy(fingerprints.columns).count()
    per_trip = per_load.groupBy(fingerprints.columns[1:]).agg(
        F.sum("count").alias("copies"), rows("loads")
    )
    return per_trip.groupBy("ingestion_month").agg(
        F.sum("copies").alias("row_count"),
        rows("distinct_trips"),
        expr("sum(copies - loads) AS repeats_within_load"),
        expr("sum(loads - 1) AS repeats_across_loads"),
        F.max("copies").alias("max_copies"),
    )


def diff_bronze_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct trips whose row counts differ between two versions of the same bronze months."""
    return compare_row_counts(old, new, ["ingestion_month", *TRIP.names]).filter(
        "old_copies != new_copies"
    )


def net_of_reversals(bronze: DataFrame) -> DataFrame:
    """Compute monthly gross and net revenue, matching facts one-to-one with refunds for the same trip and amount.

    Facts and refunds are counted per match key rather than joined; the number of matches is the smaller count.
    """
    entries = to_fact_schema(
        bronze.filter(is_valid_trip() | expr("total_amount < 0"))
    ).filter("total_amount != 0")
    entry_counts = entries.groupBy(
        "ingestion_month",
        *TRIP_IDENTITY,
        expr("bigint(abs(total_amount) * 100) AS cents"),
    ).agg(
        expr("count_if(total_amount > 0) AS facts"),
        expr("count_if(total_amount < 0) AS refunds"),
    )
    count_exprs = {
        "gross_revenue": "facts",
        "reversed_revenue": "matches",
        "net_revenue": "facts - matches",
    }
    return (
        entry_counts.withColumn("matches", least("facts", "refunds"))
        .groupBy("ingestion_month")
        .agg(
            F.sum("refunds").alias("reversals"),
            F.sum("matches").alias("matched"),
            *(
                coalesce_to_zero(expr(f"sum(cents * ({count_sql})) * 0.01BD")).alias(
                    name
                )
                for name, count_sql in count_exprs.items()
            ),
        )
    )
