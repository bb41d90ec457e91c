"""Gap-based sessionization of pickups per zone. Sessions are called spells in the table schema.

Spark's session windows require a watermark, after which a late pickup could no longer merge two sessions. Instead,
both open and closed sessions are stored in a table, and each batch is merged into the months it can affect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.measures import revenue, trips
from flagfall.functions.money import sum_subtotals, to_money
from flagfall.operators.facts import VALIDATED_COLUMNS, is_valid_trip
from flagfall.schemas import BIGINT, INT, MONEY_SUM, PICKUP, TIMESTAMP, schema
from flagfall.session import cached
from flagfall.sources.layouts import by_month, timestamp_month_sql
from flagfall.sources.storage import PathLike
from flagfall.sources.tables import Months, Table
from flagfall.streaming.batches import Batch, BronzeStream, for_each_change

PICKUP_SESSIONS = schema(
    pickup_location_id=INT,
    spell_start=TIMESTAMP,
    spell_end=TIMESTAMP,
    trips=BIGINT,
    revenue=MONEY_SUM,
)

# The bronze columns that the stream reads.
SESSION_COLUMNS = (*VALIDATED_COLUMNS, "PULocationID")

_ZONE = "pickup_location_id"


def spells_table(spark: SparkSession, path: PathLike) -> Table:
    """Return the sessions table, partitioned by end month. Single pickups are kept, since late data may extend them."""
    return Table(
        spark,
        path,
        PICKUP_SESSIONS,
        by_month(timestamp_month_sql("spell_end"), cluster_by=[_ZONE, "spell_start"]),
    )


def filter_busy_sessions(spells: Table) -> DataFrame:
    """Return the sessions with at least two pickups."""
    return spells.read().filter("trips > 1")


def track_spells(
    bronze: BronzeStream,
    spells: Table,
    checkpoint: PathLike,
    every: str | None = None,
    max_pause: int = 900,
) -> StreamingQuery:
    """Maintain a :func:`spells_table`. Pickups in a zone at most ``max_pause`` seconds apart share a session.

    Merged sessions can't be split again, so the stream fails before writing if a bronze month has been replaced.
    """

    def merge_batch(batch: Batch, replaced_months: Months) -> None:
        if replaced_months:
            raise RuntimeError(
                f"bronze months {replaced_months} were replaced; build the spells anew, with a new checkpoint"
            )
        spells.recover()
        valid_df = batch.rows.filter(is_valid_trip()).dropna(subset="PULocationID")
        pickups_df = valid_df.select("PULocationID", PICKUP, to_money("total_amount"))
        with cached(
            build_partial_sessions(
                pickups_df.toDF(_ZONE, "pickup_timestamp", "total_amount"), max_pause
            )
        ) as partials_df:
            min_start, max_end = partials_df.selectExpr(
                "unix_seconds(min(spell_start))", "unix_seconds(max(spell_end))"
            ).first()
            if min_start is None:
                return
            earliest, latest = (
                timestamp_seconds(lit(seconds))
                for seconds in (min_start - max_pause, max_end + max_pause)
            )
            candidates_df = spells.read().filter(
                (col("spell_end") >= earliest) & (col("spell_start") <= latest)
            )
            # A merged session has the same end time as one of its inputs, so it stays within these month partitions.
            months = spells.months_of(candidates_df.unionByName(partials_df))
            spells.rewrite(
                months,
                lambda existing_df: merge_sessions(
                    existing_df.unionByName(partials_df), max_pause
                ),
                batch.token,
            )

    return for_each_change(bronze, SESSION_COLUMNS, merge_batch, checkpoint, every)


def build_partial_sessions(facts_df: DataFrame, max_pause: int) -> DataFrame:
    """Aggregate facts by zone and ``max_pause``-second time bucket. No gap within a bucket can split a session."""
    with_seconds_df = facts_df.withColumn("second", unix_seconds("pickup_timestamp"))
    buckets_df = with_seconds_df.groupBy(
        _ZONE, expr(f"floor(second / {max_pause}) AS slot")
    ).agg(
        timestamp_seconds(F.min("second")).alias("spell_start"),
        timestamp_seconds(F.max("second")).alias("spell_end"),
        trips(),
        revenue(),
    )
    return buckets_df.drop("slot")


def merge_sessions(sessions_df: DataFrame, max_pause: int) -> DataFrame:
    """Merge sessions that overlap or are at most ``max_pause`` seconds apart. Each zone has at most a few per hour."""
    zone_window = Window.partitionBy(_ZONE).orderBy("spell_start")
    previous_max_end = F.max(unix_seconds("spell_end")).over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "breaks", unix_seconds("spell_start") - previous_max_end > max_pause
    )
    numbered_df = flagged_df.withColumn("spell", count_if("breaks").over(zone_window))
    merged_df = numbered_df.groupBy(_ZONE, "spell").agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("trips").alias("trips"),
        sum_subtotals("revenue"),
    )
    return merged_df.drop("spell")
