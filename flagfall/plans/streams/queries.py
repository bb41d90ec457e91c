"""Replays of a snapshot through the streaming jobs.

The snapshot arrives in waves, out of order. After each wave the stream is started from its checkpoint, catches up
and stops, so every replay is also a drill of restarts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.measures import revenue, rows
from flagfall.functions.money import coalesce_to_zero
from flagfall.functions.times import date_of
from flagfall.jobs.upkeep import compact
from flagfall.plans.sandbox import Sandbox
from flagfall.schemas import BRONZE, DROPOFF, PICKUP, TRIP
from flagfall.session import run_concurrently
from flagfall.sources.deliveries import Landing, write_feed_files
from flagfall.sources.layouts import FileLimit
from flagfall.sources.storage import Location
from flagfall.sources.tables import Table
from flagfall.streaming import aggregates, loads, spells
from flagfall.streaming.batches import read_bronze

_BRONZE_REPLAY_BATCHES = 3
_FILE_REPLAY_BATCHES = 2


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let the files of all layouts, badly named ones too, arrive in a landing folder; return the bronze table."""
    sandbox = Sandbox(spark, data_dir)
    waiting = Landing(spark, sandbox.root / "waiting")
    landing = Landing(spark, sandbox.root / "landing")
    files = sandbox.data.all_files().restore(waiting)
    waves = [files[wave::_FILE_REPLAY_BATCHES] for wave in range(_FILE_REPLAY_BATCHES)]
    start = partial(
        loads.follow_landing, landing, sandbox.bronze, sandbox.root / "checkpoint"
    )
    _replay_file_batches(waves, waiting.location, landing.location, start)
    return sandbox.bronze.read()


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into the fact table and the calendar, and total the stored facts per stored date."""
    sandbox = Sandbox(spark, data_dir)
    _replay_bronze(sandbox, loads.follow_bronze, sandbox.gold)
    return sandbox.date_totals().select("date_id", "pickups", "dropoffs", "revenue")


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table that holds each different trip once, and return that table."""
    sandbox = Sandbox(spark, data_dir)
    unique = loads.unique_trips_table(spark, sandbox.root / "unique_trips")
    _replay_bronze(sandbox, loads.keep_unique_trips, unique, columns=TRIP.names)
    return unique.read()


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into hourly totals per zone, and return them."""
    sandbox = Sandbox(spark, data_dir)
    demand = aggregates.hourly_demand_table(spark, sandbox.root / "hourly_demand")
    _replay_bronze(
        sandbox,
        aggregates.track_hourly_demand,
        demand,
        columns=aggregates.DEMAND_COLUMNS,
    )
    return demand.read().drop("shares")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into reject rates and alerts per vendor and sliding week, and return them."""
    sandbox = Sandbox(spark, data_dir)
    _replay_bronze(
        sandbox,
        aggregates.track_reject_rates,
        sandbox.quality,
        columns=aggregates.REJECT_COLUMNS,
    )
    return aggregates.reject_alerts(sandbox.quality, sandbox.data.thresholds())


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into spells of pickups per zone, and return those of at least two."""
    sandbox = Sandbox(spark, data_dir)
    table = spells.spells_table(spark, sandbox.root / "spells")
    _replay_bronze(sandbox, spells.track_spells, table, columns=spells.SESSION_COLUMNS)
    return spells.filter_busy_sessions(table)


def stream_republished_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files behind bronze, then the current ones over them, then a compaction, to facts and hourly demand.

    Returns per pickup date what bronze, the fact table and the hourly demand hold in the end.
    """
    sandbox = Sandbox(spark, data_dir)
    root = sandbox.root
    bronze = sandbox.bronze
    gold = sandbox.gold
    landing = Landing(spark, root / "landing")
    demand = aggregates.hourly_demand_table(spark, root / "hourly_demand")

    def follow(job: Callable[..., StreamingQuery], target: object) -> None:
        job(
            read_bronze(spark, bronze.location), target, root / job.__name__
        ).awaitTermination()

    def catch_up() -> None:
        loads.follow_landing(
            landing, bronze, root / "follow_landing"
        ).awaitTermination()
        followers = partial(follow, loads.follow_bronze, gold), partial(
            follow, aggregates.track_hourly_demand, demand
        )
        run_concurrently(spark, followers)

    bronze.location.make_folder()
    loaded = sandbox.data.bronze().selectExpr(*TRIP.names, "source_file AS file_name")
    write_feed_files(loaded.dropna(subset="file_name"), landing.location)
    catch_up()
    for file in sandbox.data.current_files().restore(Landing(spark, root / "waiting")):
        if (landing.location / file.name).exists():
            spark.read.parquet(str(file)).write.parquet(
                str(landing.location / file.name), "overwrite"
            )
        else:
            file.move(landing.location / file.name)
    catch_up()
    compact(bronze, FileLimit(max_files=1))
    catch_up()

    def daily(table: Table, time: str, *totals: Column) -> DataFrame:
        return table.read().groupBy(date_of(time).alias("pickup_date")).agg(*totals)

    return (
        daily(bronze, PICKUP, rows("bronze_rows"))
        .join(
            daily(gold.fact_trips, "pickup_timestamp", rows("fact_rows"), revenue()),
            "pickup_date",
            "full",
        )
        .join(
            daily(demand, "hour_start", F.sum("trips").alias("demand_trips")),
            "pickup_date",
            "full",
        )
        .fillna(0, ["bronze_rows", "fact_rows", "demand_trips"])
        .withColumn("revenue", coalesce_to_zero("revenue"))
    )


def _replay_bronze(
    sandbox: Sandbox,
    job: Callable[..., StreamingQuery],
    *arguments: object,
    columns: Sequence[str] = BRONZE.names,
) -> None:
    """Run ``job(stream, *arguments, checkpoint)`` over all bronze rows, with the days of each load dealt to waves.

    Only the ``columns`` that the job reads are copied into the waves.
    """
    waiting, inbox, checkpoint = (
        sandbox.root / name for name in ("waiting", "inbox", "checkpoint")
    )
    wave = pmod(
        xxhash64("ingestion_timestamp", date_of(DROPOFF)), lit(_BRONZE_REPLAY_BATCHES)
    )
    sandbox.data.bronze().select(*columns, wave.alias("wave")).write.partitionBy(
        "wave"
    ).parquet(str(waiting))
    waves = [[folder] for folder in waiting.children()]
    _replay_file_batches(
        waves,
        waiting,
        inbox,
        lambda: job(read_bronze(sandbox.spark, inbox), *arguments, checkpoint),
    )


def _replay_file_batches(
    waves: Sequence[Sequence[Location]],
    waiting: Location,
    inbox: Location,
    start: Callable[[], StreamingQuery],
) -> None:
    inbox.make_folder()
    for wave in waves:
        for item in wave:
            item.move(inbox / item.path.removeprefix(f"{waiting}/"))
        start().awaitTermination()
