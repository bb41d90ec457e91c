"""Streaming versions of the bronze and gold loads, and streaming trip deduplication."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, regexp_extract, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.digests import fingerprint
from flagfall.functions.measures import trips
from flagfall.functions.times import SECONDS_PER_HOUR
from flagfall.jobs.bronze import validate_paths_not_nested, ingest
from flagfall.jobs.gold import merge_dates
from flagfall.operators.facts import to_facts
from flagfall.operators.rowsets import null_safe_join
from flagfall.quality.audits import reconcile
from flagfall.schemas import PICKUP, TRIP
from flagfall.sources.deliveries import FILE_PATTERN, Landing
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import (
    DEFAULT_FILES_PER_MONTH,
    FileLimit,
    by_month,
    is_in_months,
    timestamp_month_sql,
    parse_month_sql,
)
from flagfall.sources.scratch import materialize
from flagfall.sources.storage import Location, PathLike
from flagfall.sources.tables import Months, Table
from flagfall.streaming.batches import (
    Batch,
    BronzeStream,
    for_each_batch,
    for_each_change,
    watch_files,
)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maximum batch size, in rows, for broadcasting pickup times (about 50 MB as a hash table).
SMALL_BATCH = 500_000


def follow_landing(
    landing: Landing,
    bronze: Bronze,
    checkpoint: PathLike,
    every: str | None = None,
    limit: FileLimit = FileLimit(),
) -> StreamingQuery:
    """Ingest monthly files as they arrive, and re-ingest them when they are republished.

    A stream has a fixed schema but the file schemas vary, so this streams only the paths and passes their months to
    the batch ingestion. That overwrites whole months, which makes replays idempotent. Spark reports each path only
    once, so the sizes and modification times of ingested files are fingerprinted and compared in every batch.
    """
    validate_paths_not_nested(landing, bronze)
    spark = landing.spark
    state_dir = Location(landing.spark, checkpoint) / "editions"

    def ingest_changes(batch: Batch) -> None:
        batch_months = [
            row.month for row in batch.rows.distinct().collect() if row.month
        ]
        state_files = state_dir.children()
        ingested_hashes = state_files[-1].read_json() if state_files else {}
        current_hashes = _fingerprint_month_files(
            landing, {*batch_months, *ingested_hashes}
        )
        if changed_months := [
            month
            for month, digest in current_hashes.items()
            if ingested_hashes.get(month) != digest
        ]:
            ingest(landing, bronze, changed_months, limit=limit)
            (state_dir / f"{len(state_files):08d}.json").write_json(
                ingested_hashes | current_hashes
            )

    months_df = (
        watch_files(spark, _FILE_LISTING_SCHEMA)
        .format("binaryFile")
        .load(str(landing.location))
        .select(_file_month())
    )
    # Overwriting a file doesn't trigger a batch, so add a heartbeat source that always has a new row.
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        months_df.union(heartbeat_df.selectExpr("'' AS month")),
        ingest_changes,
        checkpoint,
        every,
    )


def follow_bronze(
    bronze: BronzeStream, gold: Gold, checkpoint: PathLike, every: str | None = None
) -> StreamingQuery:
    """Merge each batch's new dates into the date dimension, then append its facts to the fact table exactly once.

    A month replaced in bronze is also replaced in the fact table, unless its facts are unchanged, as after a
    compaction. Unchanged months keep their files and IDs.
    """
    table = gold.fact_trips.unshuffled()

    def load_batch(batch: Batch, replaced_months: Months) -> None:
        facts_df = to_facts(batch.rows)
        add_dates = partial(merge_dates, batch.rows, gold.dim_date)
        is_reloaded = is_in_months(parse_month_sql("ingestion_month"), replaced_months)
        table.append_once(facts_df.filter(~is_reloaded), batch.token, after=[add_dates])
        if replaced_months:
            reconciliation_df = reconcile(
                table.read(replaced_months), facts_df.filter(is_reloaded)
            )
            changed_months = table.months_of(reconciliation_df.filter("status != 'ok'"))
            is_changed = is_in_months(
                parse_month_sql("ingestion_month"), changed_months
            )
            table.rewrite(
                changed_months,
                lambda _existing_df: facts_df.filter(is_changed),
                f"{batch.token}-reloaded",
            )

    return for_each_change(
        bronze, [*TRIP.names, "ingestion_month"], load_batch, checkpoint, every
    )


def unique_trips_table(spark: SparkSession, path: PathLike) -> Table:
    layout = by_month(
        timestamp_month_sql(PICKUP),
        cluster_by=[PICKUP],
        gather_into=DEFAULT_FILES_PER_MONTH,
    )
    return Table(spark, path, TRIP, layout)


def keep_unique_trips(
    bronze: BronzeStream, unique: Table, checkpoint: PathLike, every: str | None = None
) -> StreamingQuery:
    """Deduplicate trips into a :func:`unique_trips_table`, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` would have to keep every trip ever seen in the state store. The table already holds
    them, so each batch is anti-joined against the fingerprints of stored trips from the same pickup hours. This also
    makes replays idempotent. Trips picked up in a replaced month are reloaded from bronze.
    """

    def append_new_trips(batch: Batch, replaced_months: Months) -> None:
        if replaced_months:
            current_df = bronze.table.read().filter(
                is_in_months(timestamp_month_sql(PICKUP), replaced_months)
            )
            unique.replace_months(
                current_df.select(TRIP.names).distinct(), replaced_months
            )
        existing_hashes_df = _read_duplicate_candidates(batch.rows, unique).select(
            fingerprint(TRIP.names)
        )
        incoming_df = batch.rows.select("*", *fingerprint(TRIP.names)).dropDuplicates(
            existing_hashes_df.columns
        )
        unique.append(
            incoming_df.join(
                existing_hashes_df, existing_hashes_df.columns, "left_anti"
            )
        )

    return for_each_change(bronze, TRIP.names, append_new_trips, checkpoint, every)


def _file_month() -> Column:
    """Extract the month from the file or part-file directory name in ``path``; empty if the name doesn't match."""
    return regexp_extract("path", f"/{FILE_PATTERN}(?:/[^/]+)?$", 1).alias("month")


def _fingerprint_month_files(
    landing: Landing, months: Collection[str]
) -> dict[str, int]:
    """Hash the file paths, sizes and modification times for each of ``months`` that has files. No file is opened."""
    if not months:
        return {}
    files_df = landing.spark.read.load(
        str(landing.location), format="binaryFile", recursiveFileLookup=True
    )
    hashes_df = files_df.groupBy(_file_month()).agg(
        expr("bit_xor(xxhash64(path, length, modificationTime))")
    )
    return {month: digest for month, digest in hashes_df.collect() if month in months}


def _read_duplicate_candidates(batch_df: DataFrame, unique: Table) -> DataFrame:
    """Read the stored trips to deduplicate a batch against: at most those with the same pickup hours."""
    hour_sql = f"timestamp_seconds(floor(unix_seconds({PICKUP}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR}) AS hour"
    hourly_counts_df = materialize(batch_df.groupBy(expr(hour_sql)).agg(trips()))
    epoch_seconds = unix_seconds("hour")
    month_stats = (
        hourly_counts_df.groupBy(expr(timestamp_month_sql("hour")).alias("month"))
        .agg(
            F.sum("trips").alias("trips"),
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
        )
        .collect()
    )
    # Files are sorted by pickup time, so a per-month range predicate skips most of a month with only a few late rows.
    range_predicates = [
        f"{PICKUP} >= timestamp_seconds({stats.first}) AND {PICKUP} < timestamp_seconds({stats.last + SECONDS_PER_HOUR})"
        for stats in month_stats
        if stats.month
    ]
    existing_df = unique.read([stats.month for stats in month_stats]).filter(
        " OR ".join([f"{PICKUP} IS NULL", *range_predicates])
    )
    if sum(stats.trips for stats in month_stats) <= SMALL_BATCH:
        return null_safe_join(
            existing_df, broadcast(batch_df.select(PICKUP)), [PICKUP], "left_semi"
        )
    return null_safe_join(
        existing_df.selectExpr("*", hour_sql),
        hourly_counts_df.select("hour"),
        ["hour"],
        "left_semi",
    )
