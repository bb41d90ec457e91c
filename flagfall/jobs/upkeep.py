"""Jobs that rearrange a table's files and leave its rows as they are. A stop at any point loses none."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.months import validate_months
from flagfall.operators.rowsets import union_all
from flagfall.sources.layers import FactTable
from flagfall.sources.layouts import (
    TARGET_FILE_BYTES,
    FileLimit,
    deal_out,
    bin_pack_files,
)
from flagfall.sources.tables import Table


def compact(table: Table, limit: FileLimit = FileLimit()) -> list[str | None]:
    """Rewrite the months that have more files in a folder than ``limit`` allows, and return those months."""
    table.recover()
    limits: dict[str | None, int] = {}
    for folder in table.month_folders():
        files = limit.for_size(folder.location.size())
        if folder.location.count_children() > files:
            limits[folder.month] = min(files, limits.get(folder.month, files))
    table.rewrite(
        list(limits),
        lambda _stored: _read_for_compaction(table, limits),
        distribute=_identity,
    )
    return list(limits)


def recluster(
    facts: FactTable, months: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Sort whole months by route and vendor, so that each file holds its own range and a lookup opens only a few.

    This is the shuffle that loads avoid, and it pays for months that are looked up often. ``trip_id`` is the last
    sort key, so even a route with a third of all facts is cut into files of about ``file_bytes``.
    """
    months = validate_months(months)
    facts.recover()
    size = sum(
        folder.location.size()
        for folder in facts.month_folders()
        if folder.month in months
    )
    order = [*facts.layout.folders, *facts.layout.cluster_by, "trip_id"]

    def in_ranges(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(math.ceil(size / file_bytes), *order)

    if size:
        facts.rewrite(months, _identity, distribute=in_ranges)


def _read_for_compaction(table: Table, limits: Mapping[str | None, int]) -> DataFrame:
    """The rows of the months in ``limits``, in one partition for each file that they may have.

    Each partition reads its own share of the old files. Only months whose files can't be shared out are shuffled.
    """
    layout = table.layout
    folders = [folder for folder in table.month_folders() if folder.month in limits]
    stored = table.scan([folder.location for folder in folders])
    counts = stored.groupBy(expr(layout.month_sql), "_metadata.file_name").count()
    rows = {(month, name): count for month, name, count in counts.collect()}

    parts, dealt = [], {}
    for month, limit in limits.items():
        files = [
            file
            for folder in folders
            if folder.month == month
            for file in folder.location.children()
        ]
        if shares := bin_pack_files(
            {file: rows.get((month, file.name), 0) for file in files}, limit
        ):
            parts += map(table.scan, shares)
        else:
            dealt[month] = limit
    shuffled = (
        [deal_out(layout.with_folders(table.read(dealt)), layout.month_sql, dealt)]
        if dealt
        else []
    )
    return union_all([*(part.coalesce(1) for part in parts), *shuffled]).drop(
        *layout.folders
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows
