"""Text scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

Tokens are ASCII-lowercased words, plus one end-of-text token per text. The root of the tree is a unigram model of the
full vocabulary with add-one smoothing. Every other node is a context, retained because its next-token distribution
diverges from that of its *parent*, the same context without its oldest word. Each token is predicted from the longest
suffix of its history that is in the tree.

Rare words map to a single symbol in contexts. Their probability has two factors: that of the rare symbol, and that of
the word given the symbol and the context. Any word that follows a context at least ``min_count`` times therefore has
its own probability in that context.

The vocabulary and the distributions grow with the corpus, so they stay in Spark tables. Only the alphabet and the
contexts are held in memory: each has a relative frequency of at least ``min_share``, so there are at most
``1 / min_share`` of each length.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from flagfall.llm.frames import (
    broadcast_if_small,
    doc_id,
    map_texts,
    slices,
    small_batches,
    sanitized_text,
)
from flagfall.llm.lookups import HotKeyLookup, split_hot_keys
from flagfall.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    sum_packed_counts,
    pack_counts,
    estimate_num_partitions,
)
from flagfall.llm.words import Ragged, hash_words, lengths_to_offsets
from flagfall.sources.scratch import materialize, materialize_with_metrics

_END_WORD = 0
_RARE, _END = 0, 1
# Number of tokens a task buffers and pre-aggregates before emitting partial counts.
_TOKENS_PER_TALLY = 1 << 22


@dataclass(frozen=True)
class ContextIndex:
    """Maps symbols and contexts to integer IDs.

    Symbol ``i + 1`` is the word ``alphabet[i]``. A *step* is a transition from a context on its next symbol, encoded as
    ``node * symbols + symbol``. Node 0 is the root, and node ``i + 1`` is the context that ``steps[i]`` leads to.
    """

    alphabet: pd.Index
    steps: pd.Index

    @property
    def symbols(self) -> int:
        return len(self.alphabet) + 1

    def encode(self, tokens: Ragged) -> np.ndarray:
        return self.alphabet.get_indexer(tokens.values) + 1

    def walk(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For lengths 1, 2, ..., yield the positions that have a context of that length, and their transitions.

        A text's first context is the previous text's end-of-text token. Transitions on that token are never extended,
        so no context includes words from the previous text.
        """
        positions = np.arange(len(symbols))
        nodes = np.roll(symbols, 1) + 1
        while True:
            steps = nodes * self.symbols + symbols[positions]
            yield positions, steps
            next_nodes = self.steps.get_indexer(steps) + 1
            positions = positions[next_nodes > 0] + 1
            nodes = next_nodes[next_nodes > 0]


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    A symbol's log10 probability at a node is its log10 probability at the parent, plus the node's ``backoff``, plus the
    transition's ``gain`` if it is in ``continuations``. A word's probability given the rare symbol is computed the same
    way, from ``rare_backoff`` and the ``gain`` keyed by the step XOR the word's hash.

    Attributes:
        vocabulary: each hashed training ``word`` and its ``count``.
        tokens, distinct_tokens: total and distinct token counts of the training data.
        depth: the length of the longest candidate context.
        contexts: all candidate contexts. ``in_tree`` marks the retained ones; it and both backoff arrays are indexed
            by node.
        continuations: ``step``, ``count`` and ``gain`` for the nodes in the tree.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    depth: int
    contexts: ContextIndex
    in_tree: np.ndarray
    backoff: np.ndarray
    rare_backoff: np.ndarray
    continuations: DataFrame


def learn_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_share: float = 1e-6,
    min_count: int = 8,
    smoothing: float = 16,
    penalty: float = 0.5,
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row in ``docs``.

    Makes one pass for the vocabulary, one per depth and one for the rare words.

    Args:
        max_depth: maximum number of words in a context.
        min_share: minimum share of all tokens for a word or sequence to be a candidate context. Candidates also need
            ``min_count`` occurrences. This doesn't limit which words are predicted.
        min_count: words that follow a context less often than this are pooled and weighted by the parent distribution.
        smoothing: weight, in pseudo-counts, of the parent distribution when interpolated with a context's counts.
        penalty: a context seen ``n`` times is retained if ``n`` times its Kullback-Leibler divergence from its parent
            exceeds ``penalty * ln(n)`` per added parameter, over either the symbols or the rare words. Ancestors of
            retained contexts are also retained.

    A null text is treated as empty and contributes only an end-of-text token. Rows are not deduplicated, and other
    columns are ignored. With empty input, every token maps to the single unknown word and has probability 1.
    """
    if max_depth < 1 or min_count < 1 or min_share <= 0 or smoothing <= 0:
        raise ValueError(
            "max_depth, min_share, min_count and smoothing must be positive"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    with small_batches(spark):
        vocabulary, metrics = materialize_with_metrics(
            _count_words(texts), tokens=F.sum("count"), distinct=count("*")
        )
    min_support = max(min_count, math.ceil(min_share * metrics["tokens"]))
    contexts, symbol_counts = _build_alphabet(
        vocabulary, min_support, metrics["tokens"]
    )

    root_probs = (symbol_counts + 1) / (metrics["tokens"] + metrics["distinct"] + 1)
    root_probs[_RARE] = 1 - root_probs[_RARE + 1 :].sum()
    levels = [
        spark.createDataFrame(
            pa.table({"step": contexts.steps.to_numpy(), "probability": root_probs})
        )
    ]
    nodes = pa.table(
        {
            "node": contexts.steps + 1,
            "parent": np.zeros_like(symbol_counts),
            "total": symbol_counts,
        }
    )
    node_stats = []
    for depth in range(1, max_depth + 1):
        counts_df = _count_transitions(
            texts,
            _make_transition_extractor(contexts, depth),
            estimate_num_partitions(metrics["tokens"]),
            min_count,
        )
        nodes_df = broadcast_if_small(spark.createDataFrame(nodes), len(nodes))
        with small_batches(spark):
            levels.append(
                materialize(
                    _with_smoothed_probabilities(
                        counts_df, nodes_df, levels[-1], contexts.symbols, smoothing
                    )
                )
            )
        node_stats.append(
            _evaluate_divergence(levels[-1], smoothing, penalty).toArrow()
        )
        if depth < max_depth:
            contexts, nodes = _extend_contexts(levels[-1], contexts, min_support)
        if not len(nodes):
            break

    rare_levels = []
    if min_support > min_count:
        rare_weight = root_probs[_RARE] * (metrics["tokens"] + metrics["distinct"] + 1)
        rare_words = vocabulary.filter(
            f"count >= {min_count} AND count < {min_support}"
        )
        rare_words = rare_words.select(
            "word", ((col("count") + 1) / float(rare_weight)).alias("probability")
        )
        rare_levels = _estimate_rare_word_probabilities(
            texts, contexts, levels[1:], rare_words, min_count, smoothing
        )
    rare_node_stats = [
        _evaluate_divergence(level, smoothing, penalty).toArrow()
        for level in rare_levels
    ]

    in_tree, backoff = _select_retained_nodes(node_stats, len(contexts.steps) + 1)
    rare_in_tree, rare_backoff = _select_retained_nodes(rare_node_stats, len(in_tree))
    in_tree |= rare_in_tree
    retained = {
        "node": np.flatnonzero(in_tree),
        "backoff": backoff[in_tree],
        "rare_backoff": rare_backoff[in_tree],
    }
    retained = broadcast_if_small(
        spark.createDataFrame(pa.table(retained)), in_tree.sum()
    )
    columns = "node", "count", "log10(probability / inherited) AS ratio"
    steps = [
        level.selectExpr("step", "false AS is_rare", *columns) for level in levels[1:]
    ]
    steps += [
        level.selectExpr("step ^ word AS step", "true AS is_rare", *columns)
        for level in rare_levels
    ]
    steps = reduce(lambda acc, df: acc.unionByName(df), steps).join(retained, "node")
    continuations = steps.selectExpr(
        "step", "count", "ratio - if(is_rare, rare_backoff, backoff) AS gain"
    )
    return SuffixTree(
        vocabulary=vocabulary,
        tokens=metrics["tokens"],
        distinct_tokens=metrics["distinct"],
        depth=len(node_stats),
        contexts=contexts,
        in_tree=in_tree,
        backoff=backoff,
        rare_backoff=rare_backoff,
        continuations=continuations,
    )


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_rows: int = 1_500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    The scores are the log10 probability of the full ``text`` under the root alone and under the whole tree. The most
    frequent words and continuations, up to ``broadcast_rows`` of each, are broadcast to keep hot keys out of the
    shuffle. Any remaining keys that pass a Bloom filter are resolved by joins, which gives the same result.

    A null text is treated as empty. IDs may be null or duplicated, other columns are ignored, and empty input produces
    empty output.
    """
    word_lookup, cold_words = split_hot_keys(
        tree.vocabulary, "word", expr("log10(count + 1)"), broadcast_rows
    )
    gain_lookup, cold_steps = split_hot_keys(
        tree.continuations, "step", col("gain"), broadcast_rows
    )
    schema = "n_tokens long, n_known long, log_counts double, gain double, words array<long>, steps array<long>"
    tree_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            tree.contexts.alphabet,
            tree.contexts.steps,
            tree.in_tree,
            tree.backoff,
            tree.rare_backoff,
        )
    )
    scored = map_texts(
        docs.select(doc_id(), sanitized_text()),
        schema,
        _make_scorer(tree_broadcast, tree.depth, word_lookup, gain_lookup),
    )
    with small_batches(docs.sparkSession):
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    for broadcast_var in tree_broadcast, word_lookup.arrays, gain_lookup.arrays:
        broadcast_var.destroy()

    words = scored.select("row", explode("words").alias("key")).join(cold_words, "key")
    steps = scored.select("row", explode("steps").alias("key")).join(cold_steps, "key")
    terms = scored.drop("words", "steps")
    for cold_terms in words.selectExpr(
        "row", "1L n_known", "value log_counts"
    ), steps.selectExpr("row", "value gain"):
        terms = terms.unionByName(cold_terms, allowMissingColumns=True)
    sums = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "log_counts", "gain")
    )
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        tree.tokens + tree.distinct_tokens + 1
    )
    totals = (
        terms.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .withColumn("base_score", base_score)
    )
    return totals.selectExpr(
        "doc_id", "n_tokens", "n_known", "base_score", "base_score + gain AS score"
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    return Ragged(
        np.insert(words.values.view(np.int64), words.offsets[1:], _END_WORD),
        lengths_to_offsets(words.lengths + 1),
    )


def _iter_partial_counts(
    batches: Iterable[pa.RecordBatch], extract_keys: Callable[[Ragged], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer the keys extracted from a task's tokens, yielding the distinct keys and their counts on each flush."""

    def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        run_ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
        return keys[run_ends], np.diff(run_ends, prepend=-1)

    buffer = np.empty(_TOKENS_PER_TALLY, np.int64)
    num_buffered = 0
    for batch in slices(batches):
        keys = extract_keys(_tokenize(batch["text"]))
        while len(keys):
            chunk, keys = np.split(keys, [len(buffer) - num_buffered])
            buffer[num_buffered : num_buffered + len(chunk)] = chunk
            num_buffered = (num_buffered + len(chunk)) % len(buffer)
            if not num_buffered:
                yield count_keys(buffer)
    if num_buffered:
        yield count_keys(buffer[:num_buffered])


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` and its ``count`` across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _iter_partial_counts(
            batches, lambda tokens: tokens.values
        ):
            yield from pa.table({"word": words, "count": counts}).to_batches(
                max_chunksize=1 << 16
            )

    return (
        texts.mapInArrow(count_partition, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_transitions(
    texts: DataFrame,
    extract_transitions: Callable[[Ragged], np.ndarray],
    num_partitions: int,
    min_count: int,
) -> DataFrame:
    """Return the ``step`` and ``count`` of each transition that occurs at least ``min_count`` times across all texts.

    Few transitions repeat within a task, so they are shuffled as arrays: one row per transition would waste heap space.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for steps, counts in _iter_partial_counts(batches, extract_transitions):
            yield from pack_counts(steps, counts, num_partitions)

    return sum_packed_counts(
        texts.mapInArrow(count_partition, PACKED_COUNTS_SCHEMA), min_count
    ).toDF("step", "count")


def _make_transition_extractor(
    contexts: ContextIndex, depth: int
) -> Callable[[Ragged], np.ndarray]:
    return lambda tokens: next(
        itertools.islice(contexts.walk(contexts.encode(tokens)), depth - 1, None)
    )[1]


def _build_alphabet(
    vocabulary: DataFrame, min_support: int, num_tokens: int
) -> tuple[ContextIndex, np.ndarray]:
    """Return an index of the symbols, each of which is also a context, and the symbol counts."""
    words = (
        vocabulary.filter(f"count >= {min_support} OR word = {_END_WORD}")
        .toArrow()
        .to_pandas()
    )
    counts = words.sort_values(["count", "word"], ascending=False).set_index("word")[
        "count"
    ]
    alphabet = counts.index.drop(_END_WORD, errors="ignore").insert(0, _END_WORD)
    counts = counts.reindex(alphabet, fill_value=0).to_numpy()
    return ContextIndex(alphabet, pd.Index(np.arange(len(alphabet) + 1))), np.insert(
        counts, _RARE, num_tokens - counts.sum()
    )


def _with_smoothed_probabilities(
    counts_df: DataFrame,
    nodes_df: DataFrame,
    parent_level: DataFrame,
    num_symbols: int,
    smoothing: float,
) -> DataFrame:
    """Add each transition's smoothed ``probability`` and its probability at the parent, ``inherited``.

    A transition's count at the parent is at least as high, so the inner join to the parent level drops no rows.
    """
    steps = counts_df.selectExpr(
        "*", f"step div {num_symbols} AS node", f"step % {num_symbols} AS symbol"
    ).join(nodes_df, "node")
    steps = steps.withColumn("parent_step", expr(f"parent * {num_symbols} + symbol"))
    steps = steps.join(
        parent_level.selectExpr("step AS parent_step", "probability AS inherited"),
        "parent_step",
    )
    return _interpolate_with_parent(steps, smoothing)


def _interpolate_with_parent(steps: DataFrame, smoothing: float) -> DataFrame:
    return steps.withColumn(
        "probability",
        expr(f"(count + {smoothing}D * inherited) / (total + {smoothing}D)"),
    )


def _estimate_rare_word_probabilities(
    texts: DataFrame,
    contexts: ContextIndex,
    levels: list[DataFrame],
    root_probs: DataFrame,
    min_count: int,
    smoothing: float,
) -> list[DataFrame]:
    """Return, per depth, each rare word's ``probability`` conditional on a transition on the rare symbol."""
    depth = len(levels)

    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = _tokenize(batch["text"])
            symbols = contexts.encode(tokens)
            for positions, steps in itertools.islice(contexts.walk(symbols), depth):
                rare_idx = np.flatnonzero(symbols[positions] == _RARE)
                yield pa.record_batch(
                    {
                        "step": steps[rare_idx],
                        "word": tokens.values[positions[rare_idx]],
                    }
                )

    counts_df = (
        texts.mapInArrow(extract_rare_words, "step long, word long")
        .groupBy("step", "word")
        .count()
    )
    with small_batches(texts.sparkSession):
        counts_df = materialize(counts_df.filter(col("count") >= min_count))
    rare_levels = [root_probs.withColumn("step", lit(_RARE).cast("long"))]
    for level in levels:
        totals = level.filter(f"symbol = {_RARE}").selectExpr(
            "step", "node", "parent", "parent_step", "count AS total"
        )
        parent_level = rare_levels[-1].selectExpr(
            "step AS parent_step", "word", "probability AS inherited"
        )
        words = counts_df.join(
            broadcast_if_small(totals, len(contexts.steps)), "step"
        ).join(parent_level, ["parent_step", "word"])
        rare_levels.append(materialize(_interpolate_with_parent(words, smoothing)))
    return rare_levels[1:]


def _evaluate_divergence(
    steps: DataFrame, smoothing: float, penalty: float
) -> DataFrame:
    """Compute whether each node ``diverges`` from its parent, and the ``backoff`` that normalizes its distribution."""
    nodes = steps.groupBy("node", "parent", "total").agg(
        expr("count(*) AS listed"),
        expr("sum(count * ln(count / total / inherited)) AS evidence"),
        expr("total - sum(count) AS others"),
        expr("greatest(1 - sum(inherited), 1e-15) AS others_inherited"),
    )
    divergence_sql = (
        "evidence + if(others > 0, others * ln(others / total / others_inherited), 0)"
    )
    return nodes.selectExpr(
        "node",
        "parent",
        f"{divergence_sql} > {penalty}D * listed * ln(total) AS diverges",
        f"log10((others / others_inherited + {smoothing}D) / (total + {smoothing}D)) AS backoff",
    )


def _extend_contexts(
    steps: DataFrame, contexts: ContextIndex, min_support: int
) -> tuple[ContextIndex, pa.Table]:
    """Add frequent transitions as new candidate contexts.

    Returns the extended index and a table of ``node``, ``parent`` and ``total`` for the new candidates.
    """
    candidates = steps.filter(f"count >= {min_support} AND symbol != {_END}").select(
        "step", "parent_step", "count"
    )
    candidates = candidates.toArrow().sort_by("step")
    nodes = {
        "node": len(contexts.steps) + 1 + np.arange(len(candidates)),
        "parent": contexts.steps.get_indexer(candidates["parent_step"].to_numpy()) + 1,
        "total": candidates["count"],
    }
    return ContextIndex(
        contexts.alphabet,
        pd.Index(np.append(contexts.steps, candidates["step"].to_numpy())),
    ), pa.table(nodes)


def _select_retained_nodes(
    node_stats: list[pa.Table], num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two arrays indexed by node: whether the node or any descendant diverges, and its backoff weight."""
    in_tree = np.arange(num_nodes) == 0
    backoff = np.zeros(num_nodes)
    for level in reversed(node_stats):
        node, parent, diverges, level_backoff = (
            column.to_numpy() for column in level.columns
        )
        backoff[node] = level_backoff
        in_tree[node] |= diverges
        in_tree[parent[in_tree[node]]] = True
    return in_tree, backoff


def _make_scorer(
    tree_broadcast: Broadcast,
    depth: int,
    word_lookup: HotKeyLookup,
    gain_lookup: HotKeyLookup,
) -> Callable[[pa.Array], dict[str, Any]]:
    """Build a map-side scorer that returns partial scores and the unresolved ``words`` and ``steps`` to join on."""

    def score_batch(texts: pa.Array) -> dict[str, Any]:
        alphabet, context_steps, in_tree, backoff, rare_backoff = tree_broadcast.value
        contexts = ContextIndex(alphabet, context_steps)
        tokens = _tokenize(texts)
        log_counts, is_unresolved_word = word_lookup.look_up(tokens.values)
        gain = np.zeros(len(log_counts))
        unresolved_steps = np.zeros((len(log_counts), 2 * depth), np.int64)
        symbols = contexts.encode(tokens)
        # Summing from the shortest context to the longest one in the tree telescopes to the latter's log probability.
        for level, (positions, steps) in enumerate(
            itertools.islice(contexts.walk(symbols), depth)
        ):
            nodes = steps // contexts.symbols
            retained_idx = np.flatnonzero(in_tree[nodes])
            positions = positions[retained_idx]
            steps = steps[retained_idx]
            hot_gains, is_unresolved = gain_lookup.look_up(steps)
            gain[positions] += backoff[nodes[retained_idx]] + hot_gains
            unresolved_steps[positions[is_unresolved], level] = steps[is_unresolved]

            rare_idx = np.flatnonzero(symbols[positions] == _RARE)
            positions, steps = (
                positions[rare_idx],
                steps[rare_idx] ^ tokens.values[positions[rare_idx]],
            )
            hot_gains, is_unresolved = gain_lookup.look_up(steps)
            gain[positions] += rare_backoff[nodes[retained_idx[rare_idx]]] + hot_gains
            unresolved_steps[positions[is_unresolved], depth + level] = steps[
                is_unresolved
            ]
        starts = tokens.offsets[:-1]
        return {
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(log_counts > 0, starts, dtype=np.int64),
            "log_counts": np.add.reduceat(log_counts, starts),
            "gain": np.add.reduceat(gain, starts),
            "words": tokens.where(is_unresolved_word).to_arrow(),
            "steps": Ragged(unresolved_steps.ravel(), tokens.offsets * 2 * depth)
            .where(unresolved_steps.ravel() != 0)
            .to_arrow(),
        }

    return score_batch
