"""Scratch space that outlives any executor: folders under the cluster's ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flagfall.sources.storage import Location, OwnedFolder

_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_intermediates: ContextVar[list[OwnedFolder]] = ContextVar("intermediates")


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty shared directory. It is kept until the application exits, as lazy DataFrames may read from it."""
    scratch_dir = OwnedFolder(Location(spark, _shared_root(spark)), f"flagfall-{label}")
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates lineage, freezes non-deterministic values, and gives the planner accurate size statistics, so that
    it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, "rows")
    _intermediates.get([]).append(scratch_dir)
    rows.write.parquet(str(scratch_dir / "rows"))
    materialized_df = spark.read.schema(rows.schema).parquet(str(scratch_dir / "rows"))
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute numeric aggregates in the same pass. Null or missing metrics default to 0."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = observation.get
    return materialized_df, {name: metric_values.get(name) or 0 for name in metrics}


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Run :func:`materialize` on the result of ``compute``, then delete the intermediates that ``compute`` wrote."""
    intermediate_dirs: list[OwnedFolder] = []
    context_token = _intermediates.set(intermediate_dirs)
    try:
        result_df = compute()
    finally:
        _intermediates.reset(context_token)
    materialized_df = materialize(result_df)
    for scratch_dir in intermediate_dirs:
        scratch_dir.remove()
    return materialized_df


def discard_materialized(rows: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result, which must not be read again. No-op for other DataFrames."""
    if scratch_dir := _folders.pop(rows, None):
        scratch_dir.remove()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flagfall-"))
    return sc.getCheckpointDir()
