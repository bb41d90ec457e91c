"""Running totals, row numbers and exact percentiles for groups too large for one task.

A window sends its whole partition to one task. These operators cut each group into *blocks*, run the window inside
each block, and add the totals of the blocks before it. Only one row per block ever meets the rest of its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flagfall.functions.measures import rows

VALUES_PER_BLOCK = 65_536
_NUM_SALT_BUCKETS = 4_096


def linear_blocks(value: str, step: float = 1) -> Column:
    """Blocks for values that are multiples of ``step``, such as seconds or cents."""
    return expr(f"floor(double({value}) / {VALUES_PER_BLOCK * step}D)")


def log_blocks(value: str) -> Column:
    """Blocks for finite, non-negative values of any precision; each spans 0.4% of ``1 + value``."""
    return expr(f"floor(log1p({value}) * 256)")


def with_running_count(
    frame: DataFrame, keys: Sequence[str], block: Column, order: str, count: str
) -> DataFrame:
    """Add ``before``, the sum of ``count`` over the group's earlier rows, and ``total``, its sum over the group.

    Rows are taken in the order of ``block``, then ``order``, which must not be null.
    """
    blocked = frame.withColumn("_block", block)
    blocks = blocked.groupBy(*keys, "_block").agg(F.sum(count).alias("_size"))
    group = Window.partitionBy(*keys).orderBy("_block")
    # Each block gets a header row that counts for all blocks before it. Its order is null, so it comes first.
    headers = blocks.select(
        *keys,
        "_block",
        F.sum("_size")
        .over(group.rowsBetween(Window.unboundedPreceding, -1))
        .alias(count),
        F.sum("_size")
        .over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("total"),
    )
    so_far = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = blocked.unionByName(headers, allowMissingColumns=True).withColumns(
        {
            "before": F.sum(count).over(so_far) - col(count),
            "total": F.max("total").over(so_far),
        }
    )
    return counted.dropna(subset=order).drop("_block")


def compute_distribution(
    frame: DataFrame, keys: Sequence[str], value: str, block: Column
) -> DataFrame:
    """Each group's distinct values. A value's ``copies`` hold positions ``before + 1`` on, out of ``total``.

    Equal values are merged on the map side, so a popular one costs one row. ``block`` must not fall as the value rises.
    """
    return with_running_count(
        frame.groupBy(*keys, value).agg(rows("copies")), keys, block, value, "copies"
    )


def value_at(value: str, position: str) -> Column:
    """Aggregate over a :func:`distribution`: the value at a position, counted from 1 and given as SQL on ``total``."""
    return expr(f"min(if(before + copies >= {position}, {value}, NULL))")


def percentile_aggregates(value: str, percents: Mapping[str, int]) -> list[Column]:
    """Aggregates over a :func:`distribution`: its ``total``, and the value at each named percent."""
    picks = [
        value_at(value, f"(total * {percent} + 99) div 100").alias(name)
        for name, percent in percents.items()
    ]
    return [F.max("total").alias("total"), *picks]


def exact_percentiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    percents: Mapping[str, int],
) -> DataFrame:
    """Per group its ``total`` rows and, for each named percent p, the value at position ``ceil(total * p / 100)``."""
    return (
        compute_distribution(frame, keys, value, block)
        .groupBy(*keys)
        .agg(*percentile_aggregates(value, percents))
    )


def number_rows(frame: DataFrame, keys: Sequence[str], unique: str) -> DataFrame:
    """Add ``position``: 1, 2, 3, ... within each group, in a fixed but arbitrary order given by a unique column."""
    salt = expr(f"pmod(xxhash64({unique}), {_NUM_SALT_BUCKETS})")
    counted = with_running_count(
        frame.withColumn("_one", lit(1)), keys, salt, unique, "_one"
    )
    return counted.withColumn("position", expr("before + 1")).drop(
        "_one", "before", "total"
    )


def expand_copies(frame: DataFrame, copies: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in ``copy_number``.

    A row with more than ``chunk`` copies is first cut into chunks that are spread over the cluster, so that
    neither one array nor one task has to hold all its copies. The other rows are expanded where they are.
    """
    few = frame.filter(f"{copies} BETWEEN 1 AND {chunk}").withColumn(
        "_first", expr("1L")
    )
    starts = expr(f"explode(sequence(1L, {copies}, {chunk}L))")
    many = frame.filter(f"{copies} > {chunk}").withColumn("_first", starts)
    spread = many.repartition(
        frame.sparkSession.sparkContext.defaultParallelism, *many.columns
    )
    numbers = expr(f"explode(sequence(_first, least({copies}, _first + {chunk - 1})))")
    return (
        few.unionByName(spread)
        .withColumn("copy_number", numbers)
        .drop("_first", copies)
    )
