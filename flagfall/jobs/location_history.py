"""SCD Type 2 location dimension, with one version per date range in which a zone's attributes were unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from flagfall.functions.measures import revenue, trips
from flagfall.functions.money import sum_subtotals
from flagfall.functions.times import date_of
from flagfall.operators.graphs import resolve_chain_ends
from flagfall.operators.rowsets import null_safe_join
from flagfall.schemas import DIM_LOCATION, LOCATION_HISTORY, ZONE_LOOKUP
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Table

_SNAPSHOT_COLUMNS = [*DIM_LOCATION.names, "merged_into"]


def history_table(spark: SparkSession, path: PathLike) -> Table:
    """Return the history table. Each version is valid for ``[valid_from, valid_to)``; null means unbounded."""
    return Table(spark, path, LOCATION_HISTORY)


def apply_zone_snapshots(
    zones: DataFrame, snapshots: DataFrame, history: Table
) -> None:
    """Update a :func:`history_table` from the undated zone lookup, then from each full snapshot in date order.

    Snapshots dated on or before the last recorded change are skipped, so reruns are idempotent. Duplicate zones are
    resolved by highest ``entry_id`` in a snapshot, and by ascending name order in the lookup. Null ids are rejected.
    """
    zones_df = snapshots.unionByName(zones, allowMissingColumns=True)
    dedup_window = Window.partitionBy("edition_date", "LocationID").orderBy(
        desc("entry_id"), *map(asc_nulls_last, ZONE_LOOKUP.names)
    )
    zones_df = zones_df.withColumn("entry", row_number().over(dedup_window)).filter(
        "entry = 1"
    )
    zones_df = zones_df.select("edition_date", *ZONE_LOOKUP.names, "merged_into").toDF(
        "edition_date", *_SNAPSHOT_COLUMNS
    )

    history.recover()
    version_count, last_changed = (
        history.read()
        .selectExpr("count(*)", "max(greatest(valid_from, valid_to))")
        .first()
    )
    dates = sorted(
        day for (day,) in snapshots.select("edition_date").dropna().distinct().collect()
    )
    for day in (
        [day for day in dates if day > (last_changed or date.min)]
        if version_count
        else [None, *dates]
    ):
        snapshot_df = zones_df.filter(col("edition_date").eqNullSafe(day)).select(
            _SNAPSHOT_COLUMNS
        )
        history.overwrite(_apply_snapshot(history.read(), snapshot_df, day))


def aggregate_by_zone_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return each zone version with the ``pickups`` and ``revenue`` for its validity period.

    ``current_location_id`` is the zone's id after following all current merges, or null if they form a cycle.
    """
    merges_df = history.filter("valid_to IS NULL AND merged_into IS NOT NULL").select(
        "location_id", "merged_into"
    )
    targets_df = resolve_chain_ends(merges_df.toDF("src", "dst")).selectExpr(
        "src AS location_id", "dst", "true AS is_merged"
    )
    versions_df = history.join(targets_df, "location_id", "left").selectExpr(
        "location_id",
        "version",
        *_SNAPSHOT_COLUMNS[1:],
        "valid_from",
        "valid_to",
        "if(is_merged, dst, location_id) AS current_location_id",
    )
    daily_df = facts.groupBy(
        "pickup_location_id", date_of("pickup_timestamp").alias("day")
    ).agg(trips(), revenue())
    join_sql = "pickup_location_id = location_id AND (day < valid_from) IS NOT TRUE AND (day >= valid_to) IS NOT TRUE"
    grouped = versions_df.join(daily_df, expr(join_sql), "left").groupBy(
        versions_df.columns
    )
    return grouped.agg(
        expr("coalesce(sum(trips), 0) AS pickups"), sum_subtotals("revenue")
    )


def _apply_snapshot(
    history: DataFrame, snapshot: DataFrame, snapshot_date: date | None
) -> DataFrame:
    """Close the current versions of changed or removed zones, and insert versions for changed or new zones."""
    effective_date = lit(snapshot_date).cast("date")
    joined_df = null_safe_join(
        history, snapshot.withColumn("is_listed", lit(True)), _SNAPSHOT_COLUMNS, "left"
    )
    updated_df = joined_df.withColumn(
        "valid_to", coalesce("valid_to", when(isnull("is_listed"), effective_date))
    )
    changed_df = null_safe_join(
        snapshot,
        history.filter("valid_to IS NULL").select(_SNAPSHOT_COLUMNS),
        _SNAPSHOT_COLUMNS,
        "left_anti",
    )
    max_versions_df = history.groupBy("location_id").agg(
        F.max("version").alias("version")
    )
    new_versions_df = changed_df.join(
        max_versions_df, "location_id", "left"
    ).withColumns(
        {"version": expr("coalesce(version, 0) + 1"), "valid_from": effective_date}
    )
    return updated_df.unionByName(new_versions_df, allowMissingColumns=True)
