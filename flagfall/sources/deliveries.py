"""Sources for published trip files, each read with its own schema.

Schemas drift from month to month, and Parquet can't merge a column that is a long in one file and a double or string
in the next. Sources therefore return *deliveries*: single-schema DataFrames that are conformed before being unioned.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, substring, when
from pyspark.sql.types import StructType

from flagfall.functions.casts import anchor_pattern
from flagfall.months import MONTH_PATTERN
from flagfall.session import run_concurrently, configure_session
from flagfall.sources.storage import Location, PathLike

log = logging.getLogger(__name__)

# Naming convention for published monthly files. Files with any other name are ignored.
FILE_NAME_TEMPLATE = "yellow_tripdata_{month}.parquet"
FILE_PATTERN = FILE_NAME_TEMPLATE.replace(".", "[.]").format(month=f"({MONTH_PATTERN})")

# Metadata columns that identify each row's source file.
FILE_COLUMNS = ("file_name", "file_month")


@dataclass(frozen=True)
class Delivery:
    """Rows from files that follow the naming convention and share a schema.

    Attributes:
        origin: the name of the source feed directory or archive table.
        rows: the unmodified source columns plus :data:`FILE_COLUMNS`.
        location: the path of the source file or table.
    """

    origin: str
    rows: DataFrame
    location: Location

    @property
    def published(self) -> StructType:
        """The source schema, excluding the file metadata columns."""
        return StructType(
            [field for field in self.rows.schema if field.name not in FILE_COLUMNS]
        )

    def row_bytes(self) -> float:
        """Return the average on-disk row size in bytes, based on file sizes and Parquet footers."""
        return self.location.size() / max(
            self.rows.sparkSession.read.parquet(str(self.location)).count(), 1
        )


class Source(Protocol):
    def deliveries(self, months: Sequence[str] | None = None) -> list[Delivery]:
        """Return deliveries for the given months, or by default for all files that follow the naming convention."""


def parse_file_month(file_name: str) -> str | None:
    """Extract the month from a file name, or return ``None`` if it doesn't match :data:`FILE_PATTERN`."""
    match = re.fullmatch(FILE_PATTERN, file_name)
    return match[1] if match else None


class FileListSource:
    """An explicit list of monthly files. A large month may be a directory of part files with the same name."""

    def __init__(self, spark: SparkSession, paths: Iterable[PathLike]):
        self.spark = configure_session(spark)
        self.files = [Location(spark, path) for path in paths]

    def deliveries(self, months: Sequence[str] | None = None) -> list[Delivery]:
        file_months = [(file, parse_file_month(file.name)) for file in self.files]
        selected = [
            (file, month)
            for file, month in file_months
            if month and (months is None or month in months)
        ]
        deliveries = run_concurrently(
            self.spark, [partial(self._open, file, month) for file, month in selected]
        )
        return [delivery for delivery in deliveries if delivery]

    def _open(self, file: Location, month: str) -> Delivery | None:
        if not file.size():
            log.warning("%s has no bytes and is skipped", file)
            return None
        raw_df = self.spark.read.parquet(str(file))
        delivery_df = raw_df.withColumns(
            {"file_name": lit(file.name), "file_month": lit(month)}
        )
        return Delivery(file.parent.name, delivery_df, file)


class Landing:
    """A landing directory with monthly files at its root or in one subdirectory per feed. Files are read in place."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.location = Location(spark, path)

    def deliveries(self, months: Sequence[str] | None = None) -> list[Delivery]:
        if not self.location.exists():
            raise FileNotFoundError(f"there is no landing folder {self.location}")
        entries = self.location.children()
        feeds = [
            entry
            for entry in entries
            if ".parquet" not in entry.name and entry.is_folder()
        ]
        return FileListSource(
            self.spark, entries + [file for feed in feeds for file in feed.children()]
        ).deliveries(months)


class ArchiveSource:
    """Published files archived as one table per schema, with each row's source file in the ``file_name`` column."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, PathLike]):
        self.spark = configure_session(spark)
        self.tables = {name: Location(spark, path) for name, path in tables.items()}

    def deliveries(self, months: Sequence[str] | None = None) -> list[Delivery]:
        return run_concurrently(
            self.spark, [partial(self._open, name, months) for name in self.tables]
        )

    def restore(
        self, landing: Landing, months: Sequence[str] | None = None
    ) -> list[Location]:
        """Restore the files for ``months``, or all files regardless of name, to new feed directories in ``landing``."""
        landing.location.make_folder()
        actions = [
            partial(self._restore, name, landing.location / name, months)
            for name in self.tables
        ]
        return [
            file for files in run_concurrently(self.spark, actions) for file in files
        ]

    def _read(self, table_name: str, months: Sequence[str] | None) -> DataFrame:
        df = self.spark.read.parquet(str(self.tables[table_name]))
        if months is None:
            return df
        return df.filter(
            col("file_name").isin(
                [FILE_NAME_TEMPLATE.format(month=month) for month in months]
            )
        )

    def _open(self, table_name: str, months: Sequence[str] | None) -> Delivery:
        df = self._read(table_name, months)
        if months is None:
            df = df.filter(col("file_name").rlike(anchor_pattern(FILE_PATTERN)))
        df = df.withColumn(
            "file_month",
            substring("file_name", FILE_NAME_TEMPLATE.index("{") + 1, len("YYYY-MM")),
        )
        return Delivery(table_name, df, self.tables[table_name])

    def _restore(
        self, table_name: str, feed_dir: Location, months: Sequence[str] | None
    ) -> list[Location]:
        return write_feed_files(self._read(table_name, months), feed_dir)


def write_feed_files(df: DataFrame, feed_dir: Location) -> list[Location]:
    """Write ``df`` to a new feed directory, one output per ``file_name`` value, and return the output paths."""
    # File names come from the data. Replace unsafe ones with their MD5 hash to prevent path traversal and hidden files.
    is_safe_name = col("file_name").rlike(
        anchor_pattern("[A-Za-z0-9][A-Za-z0-9._-]{0,199}")
    )
    sanitized_name = when(is_safe_name, col("file_name")).otherwise(md5("file_name"))
    df.withColumn("file_name", sanitized_name).write.partitionBy("file_name").parquet(
        str(feed_dir)
    )
    for partition_dir in feed_dir.children():
        partition_dir.move(feed_dir / partition_dir.name.removeprefix("file_name="))
    return feed_dir.children()
