"""Shards as runs of a Hilbert curve through several metadata dimensions.

Rows that are close on the curve are close in every dimension. Each shard therefore covers a small box of values, and a
filter on any dimension can skip most files by their minima and maxima.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    row_number,
    size,
)

from flagfall.llm.frames import broadcast_if_small, row_struct
from flagfall.llm.prefix_sums import with_prefix_sums
from flagfall.sources.scratch import materialize, materialize_with_metrics

# The steps of an axis are constants in the plan, so it can't have very many.
MAX_AXIS_BITS = 10
MAX_CURVE_BITS = 40
# The rows of a cell are spread over blocks with numbers of this many bits, so no task has to sort a crowded cell.
BLOCK_BITS = 16
_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def stored_size(text: Column) -> Column:
    """The bytes that a document takes: its text in UTF-8, if any, and 8 for its id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 8


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[Column],
    shards: int,
    *,
    weight: Column,
    key: Column,
    bits: int = 6,
) -> DataFrame:
    """Add each row's ``curve_index``, its ``shard`` from 0, and its ``slot`` in the shard, gapless from 0.

    Each dimension, of any ordered type, is quantised to ``bits`` bits. The curve is cut into runs of equal total
    ``weight``, a whole number such as the row's bytes, or 1. No shard is further from the mean than the heaviest row
    weighs, and a row that outweighs a shard may leave one empty. ``key`` orders the rows within a cell of the curve.

    Null comes first in a dimension, and a weight that is null or below 1 counts as 1. Repeated rows get consecutive
    slots. All columns stay, except that the three new ones replace any of the same name. No rows give no rows.
    """
    if (
        shards < 1
        or bits > MAX_AXIS_BITS
        or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS
    ):
        raise ValueError(
            f"give a shard or more, and 1 to {MAX_AXIS_BITS} bits a dimension, {MAX_CURVE_BITS} in all"
        )
    axes = [f"axis_{number}" for number in range(len(dimensions))]
    rows = rows.select(
        row_struct(rows, without=_ADDED_COLUMNS),
        greatest(weight.cast("long"), lit(1)).alias("weight"),
        key.alias("key"),
        *(
            dimension.alias(axis)
            for dimension, axis in zip(dimensions, axes, strict=True)
        ),
    ).withColumn("block", expr(f"pmod(xxhash64(key), {1 << BLOCK_BITS})"))
    # All planning is done on a copy without the rows' own columns. Those are read again and shuffled once.
    outline, total = materialize_with_metrics(rows.drop("row"), weight=F.sum("weight"))
    curve = _curve_index([_quantise_axis(outline, axis, bits) for axis in axes], bits)
    outline = outline.withColumn("curve_index", curve)
    blocks = _compute_block_offsets(outline, bits * len(axes))
    starts = (
        _assign_positions_and_shards(outline, blocks, shards, total["weight"])
        .groupBy("shard")
        .agg(F.min("position").alias("start"))
    )
    placed = _assign_positions_and_shards(
        rows.withColumn("curve_index", curve), blocks, shards, total["weight"]
    )
    slotted = placed.join(broadcast_if_small(materialize(starts), shards), "shard")
    return slotted.selectExpr(
        "row.*", "curve_index", "shard", "position - start AS slot"
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Sort :func:`hilbert_shards` for writing: every file then holds one stretch of the curve.

    Write the result with ``partitionBy("shard")`` for a folder per shard. Many tasks share a large one.
    """
    return sharded.orderBy("shard", "slot")


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """The points' places on the curve (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in axes:
            # Turn the finer levels into the frame of this sub-cube: mirror the first axis, or swap it with this one.
            is_upper = (axis >> level) & 1
            swapped = (axes[0] ^ axis) & (finer * (1 - is_upper))
            axis ^= swapped
            axes[0] ^= swapped | (finer * is_upper)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, which a running parity decodes.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    @arrow_udf("long")
    def on_curve(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    # Known not to be null, it isn't computed a second time for the null filter of a join.
    return coalesce(on_curve(*coordinates), lit(0))


def _quantise_axis(outline: DataFrame, axis: str, bits: int) -> Column:
    """A coordinate below ``2 ** bits`` that never falls as the value rises.

    The steps lie at values drawn, always alike, in proportion to their counts over all rows. So they follow skewed
    numbers and strings equally well, and a dimension with few values gets a step for each.
    """
    counts = outline.dropna(subset=axis).groupBy(axis).count()
    draw = expr(f"-ln((pmod(xxhash64({axis}), {1 << 40}) + 1) / {1 << 40}) / count")
    steps = [
        row[axis] for row in counts.orderBy(draw, axis).limit((1 << bits) - 1).collect()
    ]
    kind = outline.schema[axis].dataType
    passed = size(
        F.filter(
            array(*(lit(step).cast(kind) for step in steps)),
            lambda step: step <= col(axis),
        )
    )
    return floor(passed * (1 << bits) / (len(steps) + 1))


def _compute_block_offsets(outline: DataFrame, curve_bits: int) -> DataFrame:
    """For every block, the ``rows_before`` and the ``weight_before`` it along the curve."""
    sizes = outline.groupBy("curve_index", "block").agg(
        count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    position = f"shiftleft(curve_index, {BLOCK_BITS}) + block"
    totals = ["rows", "weight"]
    offsets = with_prefix_sums(
        materialize(sizes), [], position, curve_bits + BLOCK_BITS, totals
    )
    return materialize(offsets.drop(*totals))


def _assign_positions_and_shards(
    rows: DataFrame, blocks: DataFrame, shards: int, total_weight: int
) -> DataFrame:
    """Add each row's ``position`` along the curve, and the ``shard`` in which the middle of its weight lies."""
    block = ["curve_index", "block"]
    so_far = (
        Window.partitionBy(*block)
        .orderBy("key", "weight")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = rows.join(blocks, block).withColumns(
        {
            "position": col("rows_before") + row_number().over(so_far),
            "weight_so_far": (col("weight_before") + F.sum("weight").over(so_far)).cast(
                "decimal(20)"
            ),
        }
    )
    return placed.withColumn(
        "shard",
        expr(f"int((2 * weight_so_far - weight) * {shards} div {2 * total_weight})"),
    )
