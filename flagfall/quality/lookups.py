"""Audits of the zone lookup and code mappings, weighted by the number of facts each entry affects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from flagfall.codes import CODE_SETS
from flagfall.functions.measures import rows
from flagfall.functions.times import date_of
from flagfall.operators.dimensions import is_valid_on, build_label_history

# SQL predicate for each finding, evaluated on a location's aggregated lookup rows and fact counts.
_FINDING_CONDITIONS = {
    "repeated": "lookup_rows > 1",
    "conflicting": "editions > 1",
    "unnamed": "NOT is_named",
    "respelled_borough": "is_respelled",
    "unused": "pickups + dropoffs = 0",
}


def zone_findings(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return one row per location and zone lookup finding, with the location's pickup and dropoff counts.

    A ``repeated`` ID causes fan-out in a plain join, and is also ``conflicting`` if its rows differ. An ``unnamed``
    ID has no row with both borough and zone. A ``respelled_borough`` differs only in case or padding from a more
    common spelling, which splits that borough in every report. An ``unused`` location has no facts.
    """
    normalized_borough = expr("lower(trim(borough)) AS folded")
    spellings = dim_location.groupBy(normalized_borough, "borough").count()
    canonical_spellings = spellings.groupBy("folded").agg(
        expr("min_by(borough, struct(-count, borough)) AS usual")
    )
    locations = (
        dim_location.select("*", normalized_borough)
        .join(canonical_spellings, "folded", "left")
        .groupBy("location_id")
        .agg(
            rows("lookup_rows"),
            expr("count(DISTINCT struct(borough, zone, service_zone)) AS editions"),
            expr("bool_or(borough IS NOT NULL AND zone IS NOT NULL) AS is_named"),
            expr("bool_or(borough != usual) AS is_respelled"),
        )
    )
    endpoints = facts.selectExpr(
        "stack(2, pickup_location_id, true, dropoff_location_id, false) AS (location_id, starts)"
    )
    trip_counts = endpoints.groupBy("location_id").agg(
        expr("count_if(starts) AS pickups"), expr("count_if(NOT starts) AS dropoffs")
    )
    findings = array_compact(
        array(*(when(expr(sql), name) for name, sql in _FINDING_CONDITIONS.items()))
    )
    stats = locations.join(trip_counts, "location_id", "left").fillna(
        0, ["pickups", "dropoffs"]
    )
    return stats.select(
        "location_id",
        explode(findings).alias("finding"),
        "lookup_rows",
        "pickups",
        "dropoffs",
    )


def label_usage(facts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each version of each code label with its validity period and the count of facts picked up in it."""
    keys = [col(codes.key).alias(codes.name) for codes in CODE_SETS]
    daily_counts = facts.groupBy(
        date_of("pickup_timestamp").alias("day"), *keys
    ).count()
    usage = daily_counts.unpivot(
        ["day", "count"], [codes.name for codes in CODE_SETS], "used_set", "used_code"
    )
    history = build_label_history(mappings)
    join_condition = expr("used_set = code_set AND used_code = code") & is_valid_on(
        col("day")
    )
    return (
        history.join(usage, join_condition, "left")
        .groupBy("code_set", "code", "label", "valid_from", "valid_until")
        .agg(expr("coalesce(sum(count), 0) AS fact_rows"))
    )
