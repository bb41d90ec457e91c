"""Physical table layout: partitioning, clustering and file sizing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.casts import anchor_pattern
from flagfall.functions.times import date_sql, month_sql
from flagfall.months import MONTH_PATTERN
from flagfall.sources.storage import Location

DEFAULT_FILES_PER_MONTH = 4
TARGET_FILE_BYTES = 128 * 2**20
# Each row group is read by a single task, so a large file splits into small tasks only if its row groups are small.
ROW_GROUP_BYTES = 8 * 2**20
ROWS_PER_RUN = 65_536
# Each split of a month's files adds a separate scan to the query plan, and too many would make planning slow.
MAX_SPLITS = 16


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table. Unpartitioned by default.

    Attributes:
        folders: partition columns, outermost first, mapped to the SQL expressions that derive them. They exist only
            in paths, so their source columns are stored unchanged.
        month: the partition columns that, joined by ``-``, form the month used to read and overwrite rows.
        cluster_by: sort columns within each file, so that filters on them can skip row groups and pages.
        gather_into: the number of splits per table partition that a write passes to :func:`rebalance_by_key`, to
            avoid one small file per task and partition. With 0, rows are written without a shuffle.
        defaults: SQL expressions for columns that the input may omit. Evaluated last, in the write task.
        nearly_unique: high-cardinality columns that skip dictionary encoding, which would fall back in every file.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    month: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    gather_into: int = 0
    defaults: Mapping[str, str] = field(default_factory=dict)
    nearly_unique: Sequence[str] = ()

    @property
    def month_sql(self) -> str:
        """The SQL expression that derives a row's month from its partition columns."""
        return " || '-' || ".join(self.month)

    @property
    def folder_pattern(self) -> str:
        """The glob pattern for leaf partition directories."""
        return "/".join(f"{column}=*" for column in self.folders)

    @property
    def parquet_options(self) -> dict[str, bool | int]:
        """Writer options that cap row group size and disable unneeded features. Spark never reads size statistics."""
        disabled = [
            "size.statistics.enabled",
            *(f"enable.dictionary#{column}" for column in self.nearly_unique),
        ]
        return {f"parquet.{option}": False for option in disabled} | {
            "parquet.block.size": ROW_GROUP_BYTES
        }

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in self.folders.items())
        )


def parse_month_sql(column: str) -> str:
    """Return SQL that parses a month string. Null and malformed values yield null, so they share one partition."""
    return f"if({column} RLIKE r'{anchor_pattern(MONTH_PATTERN)}', {column}, NULL)"


def timestamp_month_sql(column: str) -> str:
    """Return SQL that extracts the month from a timestamp column."""
    return month_sql(date_sql(column))


def is_in_months(month: str, months: Iterable[str | None]) -> Column:
    """Check whether the SQL expression ``month`` is in ``months``. ``None`` matches null; the result is never null."""
    return F.expr(f"coalesce({month}, '?')").isin([value or "?" for value in months])


def by_month(
    month: str, cluster_by: Sequence[str] = (), gather_into: int = 1
) -> Layout:
    """Return a layout partitioned as ``part_month=YYYY-MM``, derived from the SQL expression ``month``."""
    return Layout({"part_month": month}, ["part_month"], cluster_by, gather_into)


def by_year_and_month(month: str) -> Layout:
    """Return a layout partitioned as ``year=YYYY/month=MM``, derived from the SQL expression ``month``."""
    partition_exprs = {
        "year": f"substring_index({month}, '-', 1)",
        "month": f"substring_index({month}, '-', -1)",
    }
    return Layout(partition_exprs, list(partition_exprs))


def rebalance_by_key(
    df: DataFrame, keys: Sequence[str], shares: int = DEFAULT_FILES_PER_MONTH
) -> DataFrame:
    """Rebalance ``df`` into up to ``shares`` splits per key. Spark subdivides any that are too large for one task."""
    if shares == 1:
        return df.hint("rebalance", *keys)
    salted_df = df.withColumn("_share", F.expr(f"spark_partition_id() % {shares}"))
    return salted_df.hint("rebalance", *keys, "_share").drop("_share")


def deal_out(
    df: DataFrame, month: str, file_limits: Mapping[str | None, int]
) -> DataFrame:
    """Repartition each month into one partition per allowed file, assigning runs of consecutive rows round-robin.

    This is a shuffle, so the upstream read and conversion keep the parallelism of the source.
    """

    def month_lookup_sql(values: Iterable[int]) -> str:
        entries = ", ".join(
            f"'{key or ''}', {value}"
            for key, value in zip(file_limits, values, strict=True)
        )
        return f"map({entries})[coalesce({month}, '')]"

    run_index = f"(spark_partition_id() + monotonically_increasing_id() % {1 << 33} div {ROWS_PER_RUN})"
    partition_id = F.expr(
        f"int({month_lookup_sql(accumulate(file_limits.values()))} - 1 - {run_index} % {month_lookup_sql(file_limits.values())})"
    )
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(sum(file_limits.values()), "_task")
        .drop("_task")
    )


def bin_pack_files(
    row_counts: Mapping[Location, int], limit: int
) -> list[list[Location]]:
    """Pack files into up to ``limit`` bins, each capped at the larger of :data:`ROWS_PER_RUN` and twice an even split.

    Return an empty list if a single file's row count exceeds that cap, or if ``limit`` exceeds :data:`MAX_SPLITS`.
    """
    if limit > MAX_SPLITS or max(row_counts.values()) > max(
        ROWS_PER_RUN, 2 * sum(row_counts.values()) / limit
    ):
        return []
    bins = [[] for _ in range(limit)]
    bin_sizes = [0] * limit
    for file in sorted(row_counts, key=row_counts.get, reverse=True):
        smallest_bin = bin_sizes.index(min(bin_sizes))
        bins[smallest_bin].append(file)
        bin_sizes[smallest_bin] += row_counts[file]
    return [files for files in bins if files]


@dataclass(frozen=True)
class FileLimit:
    """The limit on output files per month: ``max_files``, regardless of data size or source.

    Each file is written by a single task. On a cluster, set the target file size ``file_bytes`` instead, so that the
    file count scales with the size of each month.
    """

    max_files: int = DEFAULT_FILES_PER_MONTH
    file_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.max_files < 1 or (self.file_bytes is not None and self.file_bytes < 1):
            raise ValueError(
                f"a month needs at least one file of at least one byte, got {self}"
            )

    def for_size(self, size: float) -> int:
        return (
            max(math.ceil(size / self.file_bytes), 1)
            if self.file_bytes
            else self.max_files
        )

    def for_rows(self, row_count: int, size: float) -> int:
        """Return :meth:`for_size`, capped at the number of row runs available to :func:`deal_out`."""
        return min(self.for_size(size), math.ceil(row_count / ROWS_PER_RUN))
