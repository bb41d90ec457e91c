"""Parquet tables with a declared schema, required columns and write modes for monthly partitions.

Existing rows are only deleted by Spark's own overwrite, and only after the job that writes the new rows has succeeded,
so a failed or rejected write leaves them intact. A table supports one writer at a time; for concurrent loads see
:mod:`flagfall.sources.releases`.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import replace
from enum import StrEnum
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.functions.casts import quote_identifier
from flagfall.session import run_concurrently, configure_session
from flagfall.sources.constraints import Constraints
from flagfall.sources.journal import Journal
from flagfall.sources.layouts import Layout, rebalance_by_key, is_in_months
from flagfall.sources.storage import Location, PathLike

# None represents the partition of rows whose month is null or malformed.
Months = Collection[str | None]
Transform = Callable[[DataFrame], DataFrame]

# Spark's placeholder for a null partition value in a path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Recorded in the journal instead of a list of months when an unpartitioned table is overwritten.
_WHOLE_TABLE = "whole table"


class WriteMode(StrEnum):
    """How a write handles existing rows. ``WriteMode(text)`` raises ``ValueError`` for an unknown mode."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    REPLACE_MONTHS = "replace_months"


class MonthPartition(NamedTuple):
    """A leaf partition directory and its partition column values."""

    month: str | None
    location: Location
    values: dict[str, str]


class Table:
    """A Parquet table at ``path``. Reads return no rows until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType,
        layout: Layout | None = None,
    ):
        self.spark = configure_session(spark)
        self.location = Location(spark, path)
        self.schema = schema
        self.layout = layout or Layout()

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the given months, or the whole table. Files in other months are neither opened nor listed."""
        if months is None:
            return self.scan().drop(*self.layout.folders)
        # The filter is redundant; it only makes the partition pruning visible in the query plan.
        month_filter = is_in_months(self.layout.month_sql, months)
        return (
            self.scan(self._folders_of(months))
            .filter(month_filter)
            .drop(*self.layout.folders)
        )

    def scan(self, partition_dirs: Sequence[Location] | None = None) -> DataFrame:
        """Read the given leaf partition directories, or the whole table, including the partition columns."""
        read_schema = schemas.schema(
            self.schema, **dict.fromkeys(self.layout.folders, schemas.STRING)
        )
        if not self.layout.folders and (
            staging_dir := self._journal.unfinished(_WHOLE_TABLE)
        ):
            return self.spark.read.schema(read_schema).parquet(str(staging_dir))
        if partition_dirs is None:
            partition_dirs = [self.location] if self.location.exists() else []
        if not partition_dirs:
            return _create_empty_df(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", str(self.location))
            .parquet(*map(str, partition_dirs))
        )

    def month_folders(self) -> list[MonthPartition]:
        """List the leaf partitions, sorted by path."""
        self._check_partitioned()
        partitions = []
        for directory in self.location.glob(self.layout.folder_pattern):
            values = dict(
                segment.split("=", 1)
                for segment in directory.path.split("/")[-len(self.layout.folders) :]
            )
            month = "-".join(values[column] for column in self.layout.month)
            partitions.append(
                MonthPartition(
                    None if _NULL_PARTITION in month else month, directory, values
                )
            )
        return partitions

    def month_sizes(self, df: DataFrame) -> dict[str | None, int]:
        """Count the rows of ``df`` per target month. The number of months is bounded, so collecting is safe."""
        month_columns = [
            expr(f"{self.layout.folders[name]} AS {name}") for name in self.layout.month
        ]
        return dict(
            df.groupBy(*month_columns)
            .count()
            .selectExpr(self.layout.month_sql, "count")
            .collect()
        )

    def months_of(self, df: DataFrame) -> list[str | None]:
        """Return the months that ``df`` would be written to."""
        return list(self.month_sizes(df))

    def unshuffled(self) -> Self:
        """Return a copy of this table for input already partitioned by month, such as rows read directly from bronze.

        Each task writes its own rows, which avoids a shuffle and any skew from hot keys.
        """
        table = copy(self)
        table.layout = replace(self.layout, gather_into=0)
        return table

    def write(self, df: DataFrame, mode: WriteMode | str, months: Months = ()) -> None:
        """Write ``df`` using ``mode``. ``months`` lists the months to replace in ``replace_months`` mode."""
        match WriteMode(mode):
            case WriteMode.APPEND:
                self.append(df)
            case WriteMode.OVERWRITE:
                self.overwrite(df)
            case WriteMode.REPLACE_MONTHS:
                self.replace_months(df, months)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.recover()
        self._save(df, self.location, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.recover()
        if self.layout.folders:
            self._overwrite_months(
                df, {partition.month for partition in self.month_folders()}
            )
        elif self.location.exists():
            # Spark truncates an unpartitioned table before writing, so the new rows must be staged first.
            self._journal.write(
                partial(self._save, df, mode="error"), self._take_in, _WHOLE_TABLE
            )
        else:
            self._save(df, self.location, "overwrite")

    def replace_months(self, df: DataFrame, months: Months = ()) -> None:
        """Overwrite every partition present in ``df``, and truncate the remaining partitions of ``months``."""
        self.recover()
        self._overwrite_months(df, months)

    def clear(self, months: Months) -> None:
        """Delete all rows in the given months."""
        self.recover()
        self._empty(self._folders_of(months))

    def append_once(
        self, df: DataFrame, token: str, after: Sequence[Callable[[], None]] = ()
    ) -> None:
        """Append ``df`` unless a write with this idempotency ``token`` was already fully or partially applied.

        The ``after`` callbacks run concurrently with staging and must finish before the rows become visible.
        """

        def stage(path: str) -> None:
            run_concurrently(
                self.spark, [partial(self._save, df, path, "error"), *after]
            )

        self.recover()
        self._journal.write(stage, self._take_in, None, token)

    def rewrite(
        self,
        months: Months,
        transform: Transform,
        token: str | None = None,
        distribute: Transform | None = None,
    ) -> None:
        """Rewrite ``months`` by applying ``transform`` to their rows. Crash-safe, and idempotent given a ``token``.

        Rows derived from the table itself can't be recomputed once a partition swap has begun, so they are staged via
        the :mod:`~flagfall.sources.journal`. They are written once, and the staged files are moved into the table.
        ``distribute`` receives the rows with their partition columns and overrides the layout's repartitioning.
        """

        def stage(path: str) -> None:
            self._save(transform(self.read(months)), path, "error", distribute)

        self.recover()
        if months:
            self._journal.write(stage, self._take_in, list(months), token)

    def recover(self) -> None:
        """Complete an interrupted journaled write. Called at the start of every write."""
        self._journal.recover(self._take_in)

    @property
    def _constraints(self) -> Constraints:
        return Constraints(str(self.location), self.schema, self.layout.defaults)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.location)

    def _take_in(self, staging_dir: Location, replaced_months: Months | None) -> None:
        if replaced_months is None:
            staging_dir.move_files(self.location, depth=len(self.layout.folders))
        elif replaced_months == _WHOLE_TABLE:
            self.spark.read.schema(self.schema).parquet(str(staging_dir)).write.parquet(
                str(self.location), "overwrite"
            )
        elif staging_dir.glob("part-*.parquet"):
            # Earlier versions staged rewrites unpartitioned, and may have left one incomplete.
            self._overwrite_months(
                self.spark.read.schema(self.schema).parquet(str(staging_dir)),
                replaced_months,
            )
        else:
            self._swap_in(staging_dir, replaced_months)

    def _swap_in(self, staging_dir: Location, months: Months) -> None:
        """Replace partitions with their staged files, and truncate the other partitions of ``months``. Safe to retry."""

        def swap_partition(source: Location, target: Location) -> None:
            # Once this marker exists, any file in the target is new and is the only copy.
            truncated_marker = source / "_emptied.json"
            if not truncated_marker.exists():
                if target.exists():
                    # An empty partitioned write creates no data file, unlike an unpartitioned one.
                    empty_writer = self.scan([]).write.option(
                        "partitionOverwriteMode", "static"
                    )
                    empty_writer.parquet(
                        str(target), "overwrite", partitionBy=list(self.layout.folders)
                    )
                truncated_marker.write_json(True)
            source.move_files(target, depth=0)

        sources = staging_dir.glob(self.layout.folder_pattern)
        targets = [
            self.location / source.path.removeprefix(f"{staging_dir}/")
            for source in sources
        ]
        run_concurrently(
            self.spark,
            [
                partial(swap_partition, *pair)
                for pair in zip(sources, targets, strict=True)
            ],
        )
        swapped_paths = {target.path for target in targets}
        self._empty(
            [
                directory
                for directory in self._folders_of(months)
                if directory.path not in swapped_paths
            ]
        )

    def _overwrite_months(self, df: DataFrame, months: Months) -> None:
        self._check_partitioned()
        # Dynamic overwrite skips partitions that receive no rows. Detect them by checking whether an old file remains.
        old_files = [
            (directory, directory.any_child()) for directory in self._folders_of(months)
        ]
        self._save(df, self.location, "overwrite")
        self._empty(
            [directory for directory, file in old_files if file and file.exists()]
        )

    def _save(
        self,
        df: DataFrame,
        path: PathLike,
        mode: str,
        distribute: Transform | None = None,
    ) -> None:
        layout = self.layout
        partition_columns = list(self.layout.folders)
        df = layout.with_folders(df)
        if distribute:
            df = distribute(df)
        elif layout.gather_into:
            df = rebalance_by_key(df, partition_columns, layout.gather_into)
        if layout.cluster_by:
            df = df.sortWithinPartitions(*partition_columns, *layout.cluster_by)
        options = layout.parquet_options | {
            "partitionOverwriteMode": "dynamic",
            # With the default attempt ID of 0, an append would also commit the completed tasks of a killed append.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        }
        with self._constraints.enforcing():
            writer = self._constraints.guard(df, also=partition_columns).write.options(
                **options
            )
            writer.parquet(str(path), mode, partitionBy=partition_columns)

    def _folders_of(self, months: Months) -> list[Location]:
        return (
            [
                partition.location
                for partition in self.month_folders()
                if partition.month in months
            ]
            if months
            else []
        )

    def _empty(self, partition_dirs: Collection[Location]) -> None:
        def truncate_partition(directory: Location) -> None:
            _create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
                str(directory)
            )

        run_concurrently(
            self.spark,
            [partial(truncate_partition, directory) for directory in partition_dirs],
        )

    def _check_partitioned(self) -> None:
        if not self.layout.month:
            raise ValueError(f"{self.location} is not partitioned by month")


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
