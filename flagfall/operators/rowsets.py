"""Set operations on DataFrames without a primary key. Comparisons are null-safe, NaN equals NaN, and 0 equals -0."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, xxhash64

from flagfall.sources.scratch import materialize_with_metrics

# Maximum number of 64-bit hashes to broadcast.
BROADCAST_HASHES = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name. A balanced union tree keeps planning fast for hundreds of files."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no files or tables to read")
    middle = len(dfs) // 2
    return (
        union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
        if middle
        else dfs[0]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the given keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_other_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"{name} <=> {right_aliases[name]}" for name in on)
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def compare_row_counts(
    old_df: DataFrame, new_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``old_copies`` and ``new_copies`` of each distinct row, using one shuffle with partial aggregation."""
    combined_df = old_df.selectExpr(*on, "true AS _is_old").union(
        new_df.selectExpr(*on, "false")
    )
    return combined_df.groupBy(*on).agg(
        expr("count_if(_is_old) old_copies"), expr("count_if(NOT _is_old) new_copies")
    )


def find_new_rows(
    existing_df: DataFrame, candidates_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return candidates that match no existing row on the given columns, whose types must match on both sides.

    A plain anti join can only broadcast the existing side, so it would shuffle the whole table to look up a few
    rows. Instead, the table is prefiltered by candidate hash in the scan stage, and only the matches are compared
    in full. If there are too many hashes to broadcast, a hash-only shuffle first reduces them to those present in
    the table. Materialize ``candidates_df`` before calling, since it is read several times.
    """
    hashed_df = existing_df.select(*on, xxhash64(*on).alias("_hash"))
    hashes_df = candidates_df.select(xxhash64(*on).alias("_hash"))
    hash_count = candidates_df.count()
    if hash_count > BROADCAST_HASHES:
        common_hashes_df = hashes_df.join(
            hashed_df.select("_hash"), "_hash", "left_semi"
        )
        hashes_df, metrics = materialize_with_metrics(
            common_hashes_df, hashes=count("*")
        )
        hash_count = metrics["hashes"]
    prefiltered_df = hashed_df.join(
        broadcast(hashes_df) if hash_count <= BROADCAST_HASHES else hashes_df,
        "_hash",
        "left_semi",
    )
    return null_safe_join(
        candidates_df, prefiltered_df.select(*on).distinct(), on, "left_anti"
    )
