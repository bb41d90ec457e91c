import math
import random
from collections import Counter, defaultdict

import pytest

from flagfall.llm.frames import slices
from flagfall.llm.suffix_tree import learn_suffix_tree, score_texts
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_texts_df, with_clashing_columns, words_of

END, RARE, UNSEEN = " end", " rare", " unseen"
SETTINGS = {
    "max_depth": 3,
    "min_share": 1e-3,
    "min_count": 4,
    "smoothing": 16,
    "penalty": 0.5,
}


class ReferenceSuffixTree:
    """Pure-Python reference model over word tuples that predicts each token from the longest matching suffix."""

    def __init__(self, texts, max_depth, min_share, min_count, smoothing, penalty):
        self.max_depth = max_depth
        self.words = Counter(word for text in texts for word in [*words_of(text), END])
        min_support = max(min_count, math.ceil(min_share * self.words.total()))
        self.alphabet = {
            word for word, count in self.words.items() if count >= min_support
        } | {END}
        next_counts = defaultdict(Counter)
        next_rare_counts = defaultdict(Counter)
        for history, symbol, word in (
            event for text in texts for event in self.events(text)
        ):
            for start in range(len(history)):
                next_counts[history[start:]][symbol] += 1
                if symbol == RARE:
                    next_rare_counts[history[start:]][word] += 1

        root_probs = {word: self.unigram(word) for word in self.alphabet}
        self.next = {(): root_probs | {RARE: 1 - sum(root_probs.values())}}
        self.nodes = {()}
        rare_probs = {
            word: self.unigram(word) / self.next[()][RARE]
            for word in {*self.words, UNSEEN} - self.alphabet
        }
        self.next_rare = {(): rare_probs}
        contexts = [
            c
            for c in sorted(next_counts, key=len)
            if len(c) == 1 or next_counts[c].total() >= min_support
        ]
        self.estimate(self.next, next_counts, contexts, min_count, smoothing, penalty)
        self.estimate(
            self.next_rare, next_rare_counts, contexts, min_count, smoothing, penalty
        )

    def estimate(
        self, distributions, next_counts, contexts, min_count, smoothing, penalty
    ):
        for context in contexts:
            counts, total = next_counts[context], next_counts[context].total()
            parent = distributions[context[1:]]
            pooled = [symbol for symbol in parent if counts[symbol] < min_count]
            scale = sum(counts[symbol] for symbol in pooled) / (
                sum(parent[symbol] for symbol in pooled) or 1
            )
            adjusted_counts = {
                symbol: scale * parent[symbol] if symbol in pooled else counts[symbol]
                for symbol in parent
            }
            distributions[context] = {
                s: (adjusted_counts[s] + smoothing * parent[s]) / (total + smoothing)
                for s in parent
            }
            divergence = sum(
                count * math.log(count / total / parent[s])
                for s, count in adjusted_counts.items()
                if count
            )
            if len(pooled) < len(parent) and divergence > penalty * (
                len(parent) - len(pooled)
            ) * math.log(total):
                self.nodes |= {context[start:] for start in range(len(context))}

    def unigram(self, word):
        return (self.words[word] + 1) / (self.words.total() + len(self.words) + 1)

    def events(self, text):
        history = (END,)
        for word in [*words_of(text), END]:
            symbol = word if word in self.alphabet else RARE
            yield history, symbol, word
            history = (*history, symbol)[-self.max_depth :]

    def score(self, text):
        tokens, log_prob = [*words_of(text), END], 0
        for history, symbol, word in self.events(text):
            context = next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.nodes
            )
            log_prob += math.log10(self.next[context][symbol])
            if symbol == RARE:
                log_prob += math.log10(
                    self.next_rare[context][word if word in self.words else UNSEEN]
                )
        unigram_log_prob = sum(math.log10(self.unigram(word)) for word in tokens)
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            unigram_log_prob,
            log_prob,
        )


def chain_text(seed: int, words: int = 60) -> str:
    """Generate random text where "a" is usually followed by "b", "c d" by "e", and "f g h" by "a"."""
    rng, tokens = random.Random(seed), ["The"]
    rules = {("a",): "b", ("c", "d"): "e", ("f", "g", "h"): "a"}
    while len(tokens) < words:
        rule_word = next(
            (
                word
                for context, word in rules.items()
                if tuple(tokens[-len(context) :]) == context
            ),
            None,
        )
        random_word = (
            f"rare{rng.randrange(2_000)}"
            if rng.random() < 0.1
            else rng.choice("abcdefgh")
        )
        tokens.append(rule_word if rule_word and rng.random() < 0.9 else random_word)
    return " ".join(tokens)


TRAINING_TEXTS = [*map(chain_text, range(1_000)), None, "", chain_text(0)]


@pytest.fixture(scope="module")
def tree(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("flagfall.llm.suffix_tree._TOKENS_PER_TALLY", 1_000)
        return learn_suffix_tree(
            with_clashing_columns(make_texts_df(spark, enumerate(TRAINING_TEXTS))),
            **SETTINGS,
        )


@pytest.fixture(scope="module")
def plain():
    return ReferenceSuffixTree(TRAINING_TEXTS, **SETTINGS)


def test_tree_learns_generating_contexts_and_prunes_most_others(tree, plain):
    assert {("a",), ("c", "d"), ("f", "g", "h"), (END,)} <= plain.nodes
    assert tree.in_tree.sum() == len(plain.nodes) < len(tree.in_tree) / 20
    assert all(
        math.isclose(sum(distribution.values()), 1)
        for distribution in plain.next.values()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 20, 1_000_000])
def test_scores_match_reference_model_at_any_broadcast_limit(
    spark, tree, plain, broadcast_rows
):
    edge_cases = [
        (1, None),
        (1, None),
        (None, ""),
        (2, " \n"),
        (3, "UNSEEN A b É"),
        (4, chain_text(-1, 100_000)),
    ]
    rows = [*edge_cases, *((seed, chain_text(seed)) for seed in range(980, 1_040))]
    scored_df = score_texts(
        with_clashing_columns(make_texts_df(spark, rows)), tree, broadcast_rows
    )
    assert_same_rows(scored_df, [(doc_id, *plain.score(text)) for doc_id, text in rows])


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, tree):
    words = chain_text(5_000, 2_000).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = (
        score_texts(make_texts_df(spark, rows), tree).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score + 100 > shuffled.score + 200


def test_predicts_rare_words_excluded_from_contexts(spark):
    training = (
        ["a x", "b y", "c d x", "e d y"] * 20
        + ["a z", "d z"]
        + ["a", "b", "c d", "e d"] * 100
    )
    settings = SETTINGS | {"min_share": 0.05}
    tree = learn_suffix_tree(make_texts_df(spark, enumerate(training)), **settings)
    reference = ReferenceSuffixTree(training, **settings)
    assert not {"x", "y"} & reference.alphabet
    assert all(
        math.isclose(sum(distribution.values()), 1)
        for distribution in reference.next_rare.values()
    )
    rows = list(enumerate(["a x", "a y", "c d x", "c d y", "a z", "e d unseen"]))
    for broadcast_rows in (0, 1_000):
        scored_df = score_texts(make_texts_df(spark, rows), tree, broadcast_rows)
        scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
        assert scores[0] > scores[1] + 0.3 and scores[2] > scores[3] + 0.3
        assert_same_rows(
            scored_df, [(doc_id, *reference.score(text)) for doc_id, text in rows]
        )


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def slice_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from slices([batch])

    for module in ("frames", "suffix_tree"):
        monkeypatch.setattr(f"flagfall.llm.{module}.slices", slice_with_size_check)
    docs_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('somewhat lengthy ', 5000) AS text"
    )
    original_conf = spark.conf.getAll
    scored_df = score_texts(docs_df, learn_suffix_tree(docs_df, **SETTINGS))
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known"),
        [(i, 10_001, 10_001) for i in range(100)],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("training", [[], [None], ["a a a a"] * 20])
def test_tiny_and_empty_corpora(spark, training):
    tree = learn_suffix_tree(make_texts_df(spark, enumerate(training)), **SETTINGS)
    (row,) = score_texts(make_texts_df(spark, [(0, "a a b")]), tree).collect()
    assert row[1:] == pytest.approx(
        ReferenceSuffixTree(training, **SETTINGS).score("a a b")
        if training
        else (4, 0, 0, 0)
    )
    assert score_texts(make_texts_df(spark, []), tree).isEmpty()
