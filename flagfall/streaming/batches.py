"""Shared streaming utilities: the bronze source, and a ``foreachBatch`` sink for writing micro-batches to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.schemas import BRONZE
from flagfall.session import configure_session
from flagfall.sources.layers import Bronze
from flagfall.sources.storage import Location, PathLike

# A large backlog is processed in batches of this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 256 * 2**30


def watch_files(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a streaming reader that recursively discovers new files in a directory."""
    # By default Spark ignores files more than a week older than the newest, such as a load that was moved in late.
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
    )


@dataclass(frozen=True)
class BronzeStream:
    """A bronze ``table`` and the streaming DataFrame ``rows`` that reads its files as they arrive."""

    rows: DataFrame
    table: Bronze


@dataclass(frozen=True)
class Batch:
    """A micro-batch of ``rows``. Its ``number`` and globally unique idempotency ``token`` are stable across replays."""

    rows: DataFrame
    number: int
    token: str


def read_bronze(
    spark: SparkSession, path: PathLike, max_bytes: int = MAX_BATCH_BYTES
) -> BronzeStream:
    """Stream the bronze files under ``path``, with a soft limit of ``max_bytes`` per batch."""
    # A file deleted before it is read has been replaced, and a later batch picks up the replacement files.
    reader = watch_files(spark, BRONZE).options(
        maxBytesPerTrigger=max_bytes, ignoreMissingFiles=True
    )
    return BronzeStream(reader.parquet(str(path)), Bronze(spark, path))


def for_each_batch(
    stream: DataFrame,
    sink: Callable[[Batch], None],
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``sink`` for each micro-batch.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes the available data and stops.
    """
    checkpoint = Location(stream.sparkSession, checkpoint)

    def write_batch(batch_df: DataFrame, number: int) -> None:
        # Batch numbers restart with a new checkpoint, so the token also includes the query ID stored in the checkpoint.
        sink(
            Batch(
                batch_df,
                number,
                f"{(checkpoint / 'metadata').read_json()['id']}-{number}",
            )
        )

    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def for_each_change(
    bronze: BronzeStream,
    columns: Sequence[str],
    sink: Callable[[Batch, list[str | None]], None],
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that selects ``columns`` and calls ``sink(batch, replaced_months)`` for each batch.

    ``replaced_months`` lists the bronze months reloaded, repaired, compacted or truncated since the previous batch.
    Rows from those months in earlier batches are stale; this batch and later ones deliver their current contents.
    """
    state_dir = Location(bronze.table.spark, checkpoint) / "months"

    def write_change(batch: Batch) -> None:
        sink(batch, _detect_replaced_months(bronze.table, state_dir, batch.number))

    return for_each_batch(bronze.rows.select(*columns), write_change, checkpoint, every)


def _detect_replaced_months(
    bronze: Bronze, state_dir: Location, number: int
) -> list[str | None]:
    """Return the bronze months replaced since the previous batch.

    A month's files are always deleted together, so it is enough to check whether one sentinel file per month still
    exists. The result is persisted before the batch is written, which makes replays deterministic.
    """
    state_file = state_dir / f"{number}.json"
    previous_state_file = state_dir / f"{number - 1}.json"
    if not state_file.exists():
        # List before checking, so a month swapped between the two steps is reported twice rather than missed.
        files = [
            (partition.month, partition.location.any_child())
            for partition in bronze.month_folders()
        ]
        sentinels = {
            month: file.path.removeprefix(f"{bronze.location}/")
            for month, file in files
            if file
        }
        previous_sentinels = (
            dict(previous_state_file.read_json()["witnesses"])
            if previous_state_file.exists()
            else {}
        )
        replaced_months = [
            month
            for month, file in previous_sentinels.items()
            if not (bronze.location / file).exists()
        ]
        state_file.write_json(
            {"witnesses": list(sentinels.items()), "replaced": replaced_months}
        )
    return state_file.read_json()["replaced"]
