"""Detection of near-duplicate trips resent by meters with clock drift."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
)

from flagfall.functions.digests import fingerprint, row_hash
from flagfall.functions.measures import rows
from flagfall.functions.money import coalesce_to_zero
from flagfall.operators.graphs import connected_components
from flagfall.schemas import ROUTE
from flagfall.sources.scratch import materialize

_RIDE_MATCH_KEY = ["vendor_id", *ROUTE, "total_amount"]
_GRID_COLUMNS_PER_BUCKET = 256


def resent_groups(facts: DataFrame, drift: int = 15) -> DataFrame:
    """Cluster facts with the same vendor, route and total, linking those within ``drift`` seconds at both ends.

    Each fact is a point (pickup second, dropoff second) on a grid of cells ``drift + 1`` wide. All facts in a cell
    match each other, and other matches can only be in adjacent cells. Duplicates are therefore aggregated per cell
    before the shuffle, each cell probes at most four neighbours, and clusters are the cells' connected components.
    """
    cell_width = drift + 1
    points_sql = "filter(sequence(lowest, highest), point -> bit_get(bitmap[int(point / 64)], point % 64) = 1)"
    candidates = _drop_isolated_facts(_build_grid_cells(facts, cell_width)).withColumn(
        "points", expr(points_sql)
    )
    cells = materialize(
        candidates.drop("bitmap").withColumn("node", monotonically_increasing_id())
    )
    clusters = cells.join(
        connected_components(materialize(_build_cell_edges(cells, cell_width))),
        "node",
        "left",
    )
    clusters = clusters.filter("component IS NOT NULL OR copies > 1")
    totals = clusters.groupBy(
        *_RIDE_MATCH_KEY, coalesce("component", "node").alias("component")
    ).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("copies").alias("copies"),
    )
    excess_revenue = coalesce_to_zero(expr("total_amount * (copies - 1)"))
    return (
        totals.filter("copies > 1")
        .withColumn("excess_revenue", excess_revenue)
        .drop("component")
    )


def _build_grid_cells(facts: DataFrame, cell_width: int) -> DataFrame:
    """Aggregate facts to one row per match key and cell (``x``, ``y``), with a fixed-size ``bitmap`` of its points."""
    pickup_sql = "unix_seconds(pickup_timestamp)"
    dropoff_sql = "unix_seconds(dropoff_timestamp)"
    grid_points = facts.selectExpr(
        *_RIDE_MATCH_KEY,
        "pickup_timestamp",
        f"floor({pickup_sql} / {cell_width}) AS x",
        f"floor({dropoff_sql} / {cell_width}) AS y",
        f"int(pmod({pickup_sql}, {cell_width}) * {cell_width} + pmod({dropoff_sql}, {cell_width})) AS point",
    )
    bitmap_words = [
        expr(f"bit_or(if(point div 64 = {word_index}, shiftleft(1L, point % 64), 0L))")
        for word_index in range(math.ceil(cell_width * cell_width / 64))
    ]
    return grid_points.groupBy(*_RIDE_MATCH_KEY, "x", "y").agg(
        rows("copies"),
        F.min("pickup_timestamp").alias("first_pickup"),
        F.max("pickup_timestamp").alias("last_pickup"),
        array(bitmap_words).alias("bitmap"),
        F.min("point").alias("lowest"),
        F.max("point").alias("highest"),
    )


def _drop_isolated_facts(cells: DataFrame) -> DataFrame:
    """Drop single-fact cells with no neighbour along the pickup axis, which prunes nearly all of them.

    The check runs per match key and bucket of grid columns, and always keeps a bucket's boundary columns. The window
    is partitioned by a hash because it sorts fast; a hash collision would only keep a few extra cells.
    """
    bucket_window = Window.partitionBy(
        row_hash([*_RIDE_MATCH_KEY, f"floor(x / {_GRID_COLUMNS_PER_BUCKET})"])
    ).orderBy("x")
    with_neighbours = cells.withColumns(
        {
            "x_before": lag("x").over(bucket_window),
            "x_after": lead("x").over(bucket_window),
        }
    )
    on_boundary_sql = f"pmod(x + 1, {_GRID_COLUMNS_PER_BUCKET}) < 2"
    return with_neighbours.filter(
        f"copies > 1 OR {on_boundary_sql} OR x - x_before <= 1 OR x_after - x <= 1"
    ).select(cells.columns)


def _build_cell_edges(cells: DataFrame, cell_width: int) -> DataFrame:
    """Build edges between adjacent cells that have a pair of points less than ``cell_width`` apart on both axes."""
    targets = cells.select(
        *fingerprint([*_RIDE_MATCH_KEY, "x", "y"]),
        expr("node AS dst"),
        expr("points AS theirs"),
    )
    probes = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (dx, dy)"
    ).select(
        *fingerprint([*_RIDE_MATCH_KEY, "x + dx", "y + dy"]),
        expr("node AS src"),
        expr("points AS ours"),
        "dx",
        "dy",
    )
    adjacent = probes.join(targets, targets.columns[:2])
    within_tolerance_sql = (
        f"abs(dx * {cell_width} + b div {cell_width} - a div {cell_width}) < {cell_width} "
        f"AND abs(dy * {cell_width} + b % {cell_width} - a % {cell_width}) < {cell_width}"
    )
    return adjacent.filter(
        f"exists(ours, a -> exists(theirs, b -> {within_tolerance_sql}))"
    ).select("src", "dst")
