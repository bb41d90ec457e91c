"""Mix sources to target weights by sampling whole documents to meet each source's token budget.

Each source is first repeated for as many full epochs as its target allows. To fill the remainder, its documents are
counted by exact length, a knapsack solver sets a quota for each length, and a seeded ordering selects the documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from flagfall.llm.frames import row_struct
from flagfall.llm.knapsack import fit_budget
from flagfall.llm.prefix_sums import with_prefix_sums
from flagfall.sources.scratch import materialize

# Bits in a block id. Documents of the same source and length are hashed into blocks so no single task ranks them all.
BLOCK_BITS = 16
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, ordered by source name with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), rank % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    size: Column,
    key: Column,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weight`` is an expression on ``source``, such as a map lookup or :func:`cycling_weights`. ``budget`` tokens are
    allocated to sources by weight; the default is the total token count. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources. ``size`` is a document's token count.
    ``key`` and ``seed`` determine which documents of each length are sampled, regardless of row order or partitioning.

    Documents with a null source form their own source. A null or negative weight or size is treated as 0, and documents
    of size 0 are included only in full epochs. Duplicate rows count as separate documents. All input columns are
    preserved, except that the four added columns replace any of the same name. Empty input returns an empty DataFrame.
    """
    if max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError("max_epochs must be positive, and budget must not be negative")
    # Wrap the source in a struct to get a null-safe join key.
    rows = docs.select(
        row_struct(docs, without=_ADDED_COLUMNS),
        expr("named_struct('source', string(source)) AS pool"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), key).alias("draw"),
    ).withColumn("block", pmod("draw", lit(1 << BLOCK_BITS)))
    block_keys = ["pool", "size", "block"]
    block_counts = materialize(
        rows.groupBy(*block_keys).agg(count("*").alias("documents"))
    )

    lengths = block_counts.groupBy("pool", "size").agg(
        F.sum("documents").alias("documents")
    )
    sources = lengths.groupBy("pool").agg(expr("sum(size * documents) AS source_size"))
    weighted = sources.select("*", "pool.source").withColumn(
        "weight", greatest(weight.cast("double"), lit(0))
    )
    lengths = lengths.join(
        _compute_source_targets(weighted, budget, max_epochs), "pool"
    )
    # A source of n tokens has fewer than sqrt(2 n) + 1 distinct lengths, so groups stay small even for a huge source.
    quotas = lengths.groupBy("pool").applyInArrow(
        _allocate_source_quotas,
        StructType([*lengths.schema, *StructType.fromDDL("epochs long, quota long")]),
    )

    block_counts = with_prefix_sums(
        block_counts, ["pool", "size"], "block", BLOCK_BITS, ["documents"]
    )
    plan = block_counts.join(materialize(quotas.drop("documents")), ["pool", "size"])
    is_sampled = row_number().over(
        Window.partitionBy(*block_keys).orderBy("draw")
    ) <= expr("quota - documents_before")
    planned = rows.join(materialize(plan), block_keys).withColumn(
        "copies", col("epochs") + is_sampled.cast("long")
    )
    return planned.select("row.*", *_ADDED_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    size: Column,
    key: Column,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all columns unchanged, as many times as :func:`plan_mix` specifies."""
    packed = docs.select(
        row_struct(docs), "source", size.alias("tokens"), key.alias("key")
    )
    plan = plan_mix(
        packed,
        weight,
        size=col("tokens"),
        key=col("key"),
        budget=budget,
        max_epochs=max_epochs,
        seed=seed,
    )
    return (
        plan.filter("copies > 0")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def _compute_source_targets(
    sources: DataFrame, budget: int | None, max_epochs: float
) -> DataFrame:
    """Compute each source's token ``target`` by water-filling, given one row per source.

    As the level (tokens per unit of weight) rises, sources hit their ceilings in order of ceiling / weight. Each source
    yields a candidate level by assuming that all preceding sources are capped. No candidate exceeds the true level and
    one equals it, so the maximum is used.
    """
    sources = sources.withColumn(
        "ceiling", expr(f"if(weight > 0, source_size * {float(max_epochs)}D, 0D)")
    )
    saturation_order = Window.orderBy(try_divide("ceiling", "weight"), "pool")
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_tokens = (
        F.sum("source_size").over(all_rows) if budget is None else lit(budget)
    )
    remaining_tokens = total_tokens - coalesce(
        F.sum("ceiling").over(preceding_rows), lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - coalesce(
        F.sum("weight").over(preceding_rows), lit(0)
    )
    levels = sources.withColumn("level", try_divide(remaining_tokens, remaining_weight))
    target = least("ceiling", col("weight") * F.max("level").over(all_rows))
    return levels.select("pool", "source_size", target.alias("target"))


def _allocate_source_quotas(lengths: pa.Table) -> pa.Table:
    """Add a source's number of full ``epochs`` and the ``quota`` of additional documents to sample per length."""
    lengths = lengths.sort_by("size")
    sizes = lengths["size"].to_numpy()
    doc_counts = lengths["documents"].to_numpy()
    epochs, remainder = divmod(
        round(lengths["target"][0].as_py()), max(lengths["source_size"][0].as_py(), 1)
    )
    quotas = np.zeros_like(doc_counts)
    quotas[sizes > 0] = fit_budget(sizes[sizes > 0], doc_counts[sizes > 0], remainder)
    return lengths.append_column(
        "epochs", [np.full_like(quotas, epochs)]
    ).append_column("quota", [quotas])
