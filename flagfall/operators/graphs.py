"""Graph algorithms on edge tables with integer columns ``src`` and ``dst``.

Each algorithm iterates to convergence regardless of graph diameter. State is checkpointed to shared scratch space
every few iterations, which truncates lineage and allows recovery from executor loss.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from flagfall.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_with_metrics,
)

# PageRank needs dozens of iterations to converge; shortest paths need only one per hop of the longest path.
_RANK_STEPS_PER_JOB = 8
_PATH_STEPS_PER_JOB = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge. A component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    every node merges into the lowest-hash node among itself and its neighbours, rehashing on each iteration. Each
    iteration removes a constant fraction of the nodes, so even a single long chain takes O(log n) iterations.
    """
    leader_mappings = []
    for iteration in itertools.count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        src_hash = f"xxhash64({iteration}, src)"
        dst_hash = f"xxhash64({iteration}, dst)"
        leader_sql = f"min_by(if({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash}))"
        # Materialize first: joining the aggregate directly would prevent skew join handling for high-degree nodes.
        leaders = materialize(
            symmetric_edges.groupBy("src").agg(
                expr(f"{leader_sql} a"), expr("count(*) = 1 a_is_leaf")
            )
        )
        # Assign each leaf its only neighbour's leader, so a star contracts in one iteration.
        edges_with_leaders, metrics = materialize_with_metrics(
            edges.join(leaders, "src")
            .join(leaders.toDF("dst", "b", "b_is_leaf"), "dst")
            .selectExpr(
                "src",
                "dst",
                "if(a_is_leaf, b, a) AS src_leader",
                "if(b_is_leaf, a, b) AS dst_leader",
            ),
            left=expr("count_if(src_leader != dst_leader)"),
        )
        discard_materialized(leaders)
        leader_mappings.append(
            edges_with_leaders.selectExpr(
                "stack(2, src, src_leader, dst, dst_leader) AS (node, leader)"
            ).distinct()
        )
        if not metrics["left"]:
            break
        endpoint_exprs = (
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        edges = (
            edges_with_leaders.filter("src_leader != dst_leader")
            .selectExpr(*endpoint_exprs)
            .distinct()
        )

    components = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = mapping.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges with a positive ``weight``, within L1 error ``tolerance``.

    Teleportation and dangling nodes distribute rank uniformly over all nodes. That adds the same term to every
    score, and its magnitude only scales the solution, so iterations need no global sum. The term is recomputed
    between jobs only to speed up convergence.
    """
    # Add a zero-weight self-loop to every node to retain nodes without in-edges and carry the previous score.
    with_self_loops = edges.selectExpr(
        "stack(3, src, dst, double(weight), src, src, 0D, dst, dst, 0D) AS (src, dst, weight)"
    )
    edge_weights = with_self_loops.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    out_weights = edge_weights.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions, graph_metrics = materialize_with_metrics(
        edge_weights.join(out_weights, "src").selectExpr(
            "src AS node",
            "dst",
            "if(outflow > 0, weight / outflow, 0D) AS share",
            "outflow = 0 AS is_dead_end",
        ),
        nodes=expr("count_if(node = dst)"),
        dead_ends=expr("count_if(is_dead_end)"),
    )
    scores = transitions.filter("node = dst").selectExpr("node", "1D AS score")
    if not graph_metrics["nodes"]:
        return scores

    score_metrics = {
        "total": graph_metrics["nodes"],
        "stuck": graph_metrics["dead_ends"],
    }
    while True:
        teleport = (
            (1 - damping) * score_metrics["total"] + damping * score_metrics["stuck"]
        ) / graph_metrics["nodes"]
        agg_exprs = [
            expr(f"{teleport!r}D + {damping!r}D * sum(share * score) AS score"),
            expr("max(if(node = dst, score, NULL)) AS previous"),
            expr("bool_or(is_dead_end) AS is_stuck"),
        ]
        previous_scores = scores
        for _ in range(_RANK_STEPS_PER_JOB):
            # Scores are already partitioned by the next join key, so an iteration needs one shuffle and no broadcast.
            contributions = transitions.join(
                scores.selectExpr("node", "score").hint("shuffle_hash"), "node"
            )
            scores = contributions.groupBy(expr("dst AS node")).agg(*agg_exprs)
        scores, score_metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            stuck=expr("sum(if(is_stuck, score, 0))"),
            change=expr("sum(abs(score - previous))"),
        )
        discard_materialized(previous_scores)
        # Each iteration shrinks the error by the damping factor, and normalising can at most double it.
        if (
            2 * score_metrics["change"] * damping / (1 - damping)
            <= tolerance * score_metrics["total"]
        ):
            return scores.select(
                "node", (col("score") / score_metrics["total"]).alias("score")
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between distinct nodes. Edges must be unique, with a positive integer ``cost``.

    Returns ``src``, ``dst``, ``cost``, the fewest ``legs`` at that cost, and ``direct_cost`` (null without an edge).

    All sources are relaxed at once, and only paths that have just improved are extended. Paths stay partitioned by
    source, so as long as the edges are small enough for Spark to broadcast, iterations within a job need no shuffle.
    """
    edges, graph_metrics = materialize_with_metrics(
        edges.select("src", "dst", "cost"), edges=count("src")
    )
    # Pack cost and hop count into one integer, so min() breaks cost ties by hop count.
    scale = graph_metrics["edges"] + 2
    hops = edges.selectExpr("src AS via", "dst AS next", f"cost * {scale}L + 1 AS hop")
    paths = hops.selectExpr(
        "via AS src", "next AS dst", "hop AS length", "true AS improved"
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        previous_paths = paths
        paths = paths.repartition(num_partitions, "src")
        for _ in range(_PATH_STEPS_PER_JOB):
            # Keep each existing path (null via) and, if it has just improved, also extend it from its destination.
            expanded = paths.withColumn(
                "via", expr("explode(if(improved, array(NULL, dst), array(NULL)))")
            )
            candidates = expanded.join(hops, "via", "left").filter(
                "via IS NULL OR next != src"
            )
            paths = candidates.groupBy("src", coalesce("next", "dst").alias("dst")).agg(
                expr("min(length + coalesce(hop, 0)) AS best"),
                expr("min(if(via IS NULL, length, NULL)) AS known"),
            )
            paths = paths.selectExpr(
                "src", "dst", "best AS length", "NOT best <=> known AS improved"
            )
        paths, path_metrics = materialize_with_metrics(
            paths, improved=count_if("improved")
        )
        discard_materialized(previous_paths)
        if not path_metrics["improved"]:
            break
    unpacked = paths.selectExpr(
        "src", "dst", f"length div {scale} AS cost", f"int(length % {scale}) AS legs"
    )
    return unpacked.join(
        edges.withColumnRenamed("cost", "direct_cost"), ["src", "dst"], "left"
    )


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve each ``src`` to its terminal ``dst``, or null if it reaches a cycle. Requires one ``dst`` per ``src``.

    Uses pointer jumping: each iteration doubles the distance covered, and the edge count bounds the chain length.
    """
    pointers, graph_metrics = materialize_with_metrics(
        edges.select("src", "dst"), edges=count("src")
    )
    for _ in range(graph_metrics["edges"].bit_length()):
        joined = pointers.join(pointers.toDF("dst", "further"), "dst", "left")
        pointers = materialize(
            joined.selectExpr("src", "coalesce(further, dst) AS dst")
        )
    joined = pointers.join(pointers.toDF("dst", "further"), "dst", "left")
    return joined.selectExpr("src", "if(further IS NULL, dst, NULL) AS dst")
