"""Resumable backfill of the bronze and gold layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star
from flagfall.months import validate_months
from flagfall.sources.deliveries import Source
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import FileLimit
from flagfall.sources.storage import Location, PathLike
from flagfall.sources.tables import WriteMode


class BackfillCheckpoint:
    """Tracks backfill progress with one marker file per completed layer and month under ``path``."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.location = Location(spark, path)

    def begin_attempt(self, months: Sequence[str]) -> int:
        """Record the start of an attempt and return its 1-based number."""
        attempt = len((self.location / "attempts").children()) + 1
        (self.location / "attempts" / f"{attempt:04d}.json").write_json(
            {"months": list(months)}
        )
        (self.location / "finished").make_folder()
        return attempt

    def pending(self, layer: str, months: Sequence[str]) -> list[str]:
        finished = {marker.name for marker in (self.location / "finished").children()}
        return [month for month in months if f"{layer}-{month}.json" not in finished]

    def finish(self, layer: str, month: str, attempt: int) -> None:
        record = {"layer": layer, "month": month, "attempt": attempt}
        (self.location / "finished" / f"{layer}-{month}.json").write_json(record)

    def read(self) -> DataFrame:
        """Return each completed ``layer`` and ``month`` with the ``attempt`` that completed it."""
        return self.spark.read.json(
            str(self.location / "finished"), "layer string, month string, attempt int"
        )


def backfill(
    source: Source,
    zones: DataFrame,
    bronze: Bronze,
    gold: Gold,
    months: Sequence[str],
    progress: BackfillCheckpoint,
    ingest_step: int = 12,
    load_step: int = 6,
    limit: FileLimit = FileLimit(),
) -> int:
    """Load the months still pending in ``progress`` into bronze and gold, and return the attempt number.

    Bronze ingestion uses batches of ``ingest_step`` months, and the more expensive gold load uses batches of
    ``load_step``. Larger batches improve cluster utilization; smaller ones lose less work on failure. Each month is
    checkpointed only after it is written, and is always overwritten, which clears partial output from a failed attempt.
    """
    months = validate_months(months)
    if min(ingest_step, load_step) < 1:
        raise ValueError("a step needs at least one month")
    attempt = progress.begin_attempt(months)
    to_ingest = progress.pending("bronze", months)
    to_load = progress.pending("gold", months)
    for start in range(0, len(to_load), load_step):
        load_batch = to_load[start : start + load_step]
        while to_ingest and to_ingest[0] <= load_batch[-1]:
            ingest_batch = to_ingest[:ingest_step]
            to_ingest = to_ingest[ingest_step:]
            ingest(source, bronze, ingest_batch, WriteMode.REPLACE_MONTHS, limit=limit)
            for month in ingest_batch:
                progress.finish("bronze", month, attempt)
        load_star(
            bronze.read(load_batch),
            zones if start == 0 else None,
            gold,
            load_batch,
            WriteMode.REPLACE_MONTHS,
        )
        for month in load_batch:
            progress.finish("gold", month, attempt)
    return attempt
