"""Distributed prefix sums over groups of any size, without processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

_LEVEL_BITS = 8


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_expr: str,
    bits: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each of ``sum_cols``, add ``<name>_before``: its sum over preceding rows with the same non-null ``keys``.

    ``position_expr`` is a SQL expression for a number below ``2 ** bits`` that is unique within each group. Rows are
    aggregated recursively into buckets of 256 positions, so a window partition never holds more than 256 rows.
    """
    bucketed_df = df.withColumn("_position", expr(position_expr)).withColumn(
        "_run", shiftright("_position", _LEVEL_BITS)
    )
    bucket_keys = [*keys, "_run"]
    output_cols = {f"{name}_before": name for name in sum_cols}
    if bits > _LEVEL_BITS:
        totals_df = (
            bucketed_df.groupBy(*bucket_keys)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .toDF(*keys, "run", *sum_cols)
        )
        offsets_df = with_prefix_sums(
            totals_df, keys, "run", bits - _LEVEL_BITS, sum_cols
        )
        bucketed_df = bucketed_df.join(
            offsets_df.select(*keys, col("run").alias("_run"), *output_cols),
            bucket_keys,
        )
    else:
        bucketed_df = bucketed_df.withColumns(dict.fromkeys(output_cols, lit(0)))
    window = Window.partitionBy(*bucket_keys).orderBy("_position")
    sums = {
        output: col(output) + F.sum(name).over(window) - col(name)
        for output, name in output_cols.items()
    }
    return bucketed_df.withColumns(sums).drop("_position", "_run")
