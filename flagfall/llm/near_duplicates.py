"""Near-duplicate grouping: MinHash LSH finds candidate pairs, BayesLSH prunes them, and exact Jaccard verifies them.

A group needs only enough edges to be connected, so no bucket is ever expanded into all its pairs:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is compared with the most central node in each of its buckets, and joins the *cluster* (the ``star``
   column) of the most central one it matches. This resolves nearly all of a large group at a cost linear in its size.
3. An oversized bucket that still spans several clusters is split by its members' rarest shingles, losing no matches.
4. Nodes in different clusters that still share a bucket are compared until a match merges their clusters or no pairs
   remain.

Aggregates are materialized before they are joined back to their rows. Spark can then broadcast them if they are small,
and otherwise split skewed partitions, which it cannot do for a join directly on top of an aggregate.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from flagfall.llm.frames import (
    broadcast_if_small,
    doc_id,
    is_broadcastable,
    map_texts,
    row_struct,
    sanitized_text,
)
from flagfall.llm.minhash import MinHashConfig
from flagfall.operators.graphs import connected_components
from flagfall.sources.scratch import materialize, materialize_with_metrics

# Buckets with more nodes than this are oversized. This affects how pairs are generated, not which pairs match.
CROWDED = 16
# Nodes that still share a blocking key are joined in tiles of about this many nodes per side.
TILE = 1_024
# Partners compared per node and blocking key before the first cluster merge. Later batches grow geometrically.
FIRST_PARTNERS = 128
_PARTNER_BATCH_GROWTH = 32


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it is the row's own
    id. Shingles are compared as 64-bit hashes. A null, empty or blank text has no shingles and matches nothing. Texts
    are never truncated. Duplicate rows produce duplicate results, and rows that share only their id are separate
    documents. Null ids sort last. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_groups(docs, minhash).selectExpr(
        "origin.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "origin.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the first document of each group from :func:`find_near_duplicate_groups`.

    All columns are preserved, regardless of their names. If that document's row is duplicated, one copy is kept.
    """
    keep_keys = (
        _assign_groups(docs, minhash).filter("origin = first").groupBy("origin").count()
    )
    keep_keys, metrics = materialize_with_metrics(
        keep_keys, count=count("*"), repeated=expr("count_if(count > 1)")
    )
    result = docs.select(_document_key(), row_struct(docs)).join(
        broadcast_if_small(keep_keys, metrics["count"]), "origin"
    )
    if metrics["repeated"]:
        deduplicated = (
            result.filter("count > 1")
            .groupBy("origin")
            .agg(expr("min_by(row, string(row)) AS row"))
        )
        result = result.filter("count = 1").drop("count").unionByName(deduplicated)
    return result.select("row.*")


def _document_key() -> Column:
    """Build the ``origin`` key that identifies and orders documents, even if ids are null or duplicated."""
    fields = (
        isnull("doc_id").alias("nameless"),
        doc_id(),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )
    return struct(*fields).alias("origin")


def _assign_groups(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return each row's ``origin`` key, its shingle set ``size``, and the smallest key in its group as ``first``."""
    texts = docs.select(_document_key(), sanitized_text())
    sketches = map_texts(
        texts, "size long, digest binary, buckets array<long>", minhash.sketch
    )
    rows = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    first_doc = F.min(struct("origin", "node", "size", "buckets")).alias("earliest")
    nodes = materialize(
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "earliest.*")
    )

    members = _find_shared_buckets(nodes)
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
    candidates = nodes.select("node", "origin", "size").join(centrality, "node")
    candidates, metrics = materialize_with_metrics(candidates, count=count("*"))
    candidate_keys = broadcast_if_small(
        candidates.select("origin", "node"), metrics["count"]
    )
    candidate_texts = (
        texts.join(candidate_keys, "origin").select("node", "text").distinct()
    )
    profiles = materialize(
        map_texts(candidate_texts, "signature binary, shingles binary", minhash.profile)
    )

    verify = partial(_confirm, profiles, minhash)
    edges = verify(_pair_with_centres(members, candidates))
    centres = edges.groupBy("node").agg(
        expr("max_by(other, struct(centrality, other)) AS star")
    )
    clusters = materialize(
        candidates.join(centres, "node", "left").withColumn(
            "star", coalesce("star", "node")
        )
    )
    blocks = _build_candidate_blocks(
        _get_unresolved_blocking_keys(members, clusters, profiles, minhash)
    )

    representatives = _get_group_representatives(
        nodes, _merge_clusters(clusters, edges.select("node", "other"), blocks, verify)
    )
    return rows.join(representatives, "digest", "left").selectExpr(
        "origin", "size", "coalesce(first, origin) AS first"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket size (``crowd``) for buckets with at least two nodes."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize(members.join(bucket_sizes, "bucket"))


def _pair_with_centres(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``other`` node that has the highest ``centrality`` in each of its buckets.

    An original text shares the most buckets with its edited copies, so most bands choose it as their centre.
    """
    scored = members.join(candidates.select("node", "centrality"), "node")
    centres = materialize(
        scored.groupBy("bucket").agg(
            expr("max(struct(centrality, node AS other)) AS centre")
        )
    )
    return (
        members.join(centres, "bucket")
        .select("node", "centre.*")
        .filter("node != other")
        .distinct()
    )


def _confirm(
    profiles: DataFrame, minhash: MinHashConfig, pairs: DataFrame
) -> DataFrame:
    """Return the matching pairs. Shingle sets are joined only for pairs whose signatures pass the Bayesian test."""
    signatures = profiles.select("node", "signature")
    candidates = _filter_pairs(pairs, signatures, signatures, minhash.may_link)
    candidates, metrics = materialize_with_metrics(candidates, count=count("*"))
    shingle_sets = [
        profiles.select("node", "shingles").toDF(join_key, "shingles")
        for join_key in ("node", "other")
    ]
    if is_broadcastable(metrics["count"]):
        # A broadcast semi join keeps unneeded shingle sets out of the shuffle.
        shingle_sets = [
            side.join(broadcast(candidates), side.columns[0], "semi")
            for side in shingle_sets
        ]
    return materialize(_filter_pairs(candidates, *shingle_sets, minhash.links))


def _filter_pairs(
    pairs: DataFrame,
    left_df: DataFrame,
    right_df: DataFrame,
    predicate: Callable[[pa.Array, pa.Array], np.ndarray],
) -> DataFrame:
    """Return the pairs whose values, looked up in ``left_df`` and ``right_df``, satisfy ``predicate``."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["left", "right"]).filter(
                predicate(batch["left"], batch["right"])
            )

    joined = pairs.join(left_df.toDF("node", "left"), "node").join(
        right_df.toDF("other", "right"), "other"
    )
    return joined.select(*pairs.columns, "left", "right").mapInArrow(
        filter_batches, pairs.schema
    )


def _get_unresolved_blocking_keys(
    members: DataFrame, clusters: DataFrame, profiles: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Assign blocking keys to nodes in buckets that span clusters: the bucket itself, or shingles if it is oversized.

    Returns ``key``, ``node``, ``star``, ``size`` and ``reach``, the largest set size the node can match on that key.
    """
    numerator, denominator = minhash.ratio
    clustered = materialize(
        members.join(clusters.select("node", "star", "size"), "node")
    )
    bucket_flags = clustered.groupBy("bucket").agg(
        expr("min(star) < max(star) AS spans_stars")
    )
    unresolved = clustered.join(
        materialize(bucket_flags.filter("spans_stars").select("bucket")), "bucket"
    )
    small = unresolved.filter(f"crowd <= {CROWDED}").selectExpr(
        "bucket AS key", "node", "star", "size", "size AS room"
    )
    oversized = (
        unresolved.filter(f"crowd > {CROWDED}")
        .select("node", "star", "size")
        .distinct()
    )
    keyed_nodes = small.unionByName(
        _rank_shingles_by_rarity(
            oversized.join(profiles.select("node", "shingles"), "node")
        )
    )
    max_match_size = expr(f"room * {numerator + denominator} div {numerator} - size")
    eligible = keyed_nodes.filter(f"room * {denominator} >= size * {numerator}")
    return materialize(eligible.withColumn("reach", max_match_size).drop("room"))


def _rank_shingles_by_rarity(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per node and shingle (``key``) for shingles that also occur in another cluster.

    ``room`` counts the node's shingles that are at least as frequent. Its value at the rarest shingle two sets share is
    an upper bound on their overlap, so a passage common to many texts is pruned unless it makes up most of the text.
    These are the prefix and position filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in packed],
            pa.list_(pa.int64()),
        )

    postings = shingle_sets.select(
        "node", "star", "size", explode_outer(unpack_shingles("shingles")).alias("key")
    )
    stats = postings.groupBy("key").agg(
        count("*").alias("holders"), expr("min(star) < max(star) AS spans_stars")
    )
    shared = materialize(stats.filter("spans_stars").drop("spans_stars"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "key")
    return (
        postings.join(shared, "key")
        .withColumn("room", row_number().over(frequency_window))
        .drop("holders")
    )


def _build_candidate_blocks(keyed_nodes: DataFrame) -> DataFrame:
    """Add block statistics and a comparison order to the nodes of each blocking key that spans clusters.

    ``crowd`` is the block size. ``home`` is its largest cluster, whose nodes never need to be compared with each other,
    and ``outsiders`` counts the remaining nodes. ``turn`` is the order in which each node is compared against those:
    pseudorandom, except that the node with the largest ``reach`` goes first.
    """
    cluster_stats = keyed_nodes.groupBy("key", "star").agg(
        expr("count(*) AS nodes"),
        expr("min(size) AS smallest"),
        expr("max(struct(reach, node)) AS best"),
    )
    block_stats = cluster_stats.groupBy("key").agg(
        expr("sum(nodes) AS crowd"),
        expr("sum(nodes) - max(nodes) AS outsiders"),
        expr("max_by(star, struct(nodes, star)) AS home"),
        expr("min(smallest) AS smallest"),
        expr("max(best).node AS best"),
    )
    eligible = keyed_nodes.join(
        materialize(block_stats.filter("outsiders > 0")), "key"
    ).filter("reach >= smallest")
    # Hashing only the node puts the same partners first under every key, so the resulting pairs deduplicate.
    order_expr = f"if(node = best, 0, floor(pmod(xxhash64(node), {1 << 40}) / {1 << 40} * crowd))"
    return eligible.withColumn("turn", expr(order_expr)).drop("smallest", "best")


def _merge_clusters(
    clusters: DataFrame,
    edges: DataFrame,
    blocks: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``clusters`` into complete groups, using the known ``edges`` and any matches found within ``blocks``.

    Nodes outside a block's ``home`` cluster are compared with partners in batches of increasing size, until they
    merge into that cluster or have been compared with every partner.
    """
    max_pending_size = expr("max(if(star != home, crowd, 0))")
    blocks, metrics = materialize_with_metrics(blocks, turns=max_pending_size)
    turns = range(FIRST_PARTNERS)
    while True:
        components = _find_cluster_components(
            clusters, edges.unionByName(verify(_get_cross_cluster_pairs(blocks, turns)))
        )
        clusters = materialize(_relabel_by_component(clusters, "star", components))
        if metrics["turns"] > turns.stop:
            pending = _relabel_by_component(
                blocks.filter(col("crowd") > turns.stop), "star", components
            )
            blocks, metrics = materialize_with_metrics(
                _relabel_by_component(pending, "home", components),
                turns=max_pending_size,
            )
        if metrics["turns"] <= turns.stop:
            return clusters
        edges = edges.limit(0)
        turns = range(turns.stop, turns.stop * _PARTNER_BATCH_GROWTH)


def _get_cross_cluster_pairs(blocks: DataFrame, turns: range) -> DataFrame:
    """Pair nodes outside each block's ``home`` cluster with the partners whose ``turn`` is in ``turns``.

    The two nodes must be in different clusters, and neither's ``size`` may exceed the other's ``reach``.
    """
    num_tile_rows = f"ceil(outsiders / {TILE})"
    last_tile_col = f"(least(crowd, {turns.stop}) - 1) div {TILE}"
    probe_nodes = blocks.filter("star != home").selectExpr(
        "*",
        f"pmod(xxhash64(node), {num_tile_rows}) AS down",
        f"explode(sequence({turns.start // TILE}L, {last_tile_col})) AS across",
    )
    partners = blocks.filter(
        f"turn >= {turns.start} AND turn < {turns.stop}"
    ).selectExpr(
        "*",
        f"explode(sequence(0L, {num_tile_rows} - 1)) AS down",
        f"turn div {TILE} AS across",
    )
    joined = probe_nodes.alias("a").join(partners.alias("b"), ["key", "down", "across"])
    candidates = joined.filter(
        "a.star != b.star AND a.size <= b.reach AND b.size <= a.reach"
    )
    return candidates.selectExpr(
        "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS other"
    ).distinct()


def _find_cluster_components(clusters: DataFrame, node_edges: DataFrame) -> DataFrame:
    """Return the connected components of the clusters that have an edge to another cluster."""
    edges = node_edges.join(clusters.selectExpr("node", "star AS src"), "node")
    edges = edges.join(
        clusters.selectExpr("node AS other", "star AS dst"), "other"
    ).filter("src != dst")
    edges = materialize(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    return materialize(connected_components(edges))


def _relabel_by_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    joined = df.join(components.toDF(column, "component"), column, "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _get_group_representatives(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each node's ``digest`` to its group's smallest ``origin`` (``first``), or its own if never a candidate."""
    representatives = materialize(
        groups.groupBy("star").agg(F.min("origin").alias("first"))
    )
    mapping = groups.join(representatives, "star").select("node", "first")
    return materialize(
        nodes.join(mapping, "node", "left").selectExpr(
            "digest", "coalesce(first, origin) AS first"
        )
    )
