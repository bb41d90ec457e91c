"""Prefix-target expansion: a training example for every assistant turn, with all earlier turns as its context.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, ``<|`` is escaped by inserting a
backslash between its two characters, and sequences that already look escaped get one more. This prevents turn
injection, is reversible, and leaves other text unchanged. Roles are URL-encoded for the same reason.

This module uses only built-in DataFrame functions.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    last,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_PART_KEYS = ("conv_id", "part")


def escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_prefixes(
    turns_df: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``example`` (zero-based), ``n_examples``, ``part``, the conversation's ``n_parts``, ``text``,
    ``loss_start`` and ``loss_end``. The last two give the span of the target reply within ``text``, in code points,
    zero-based and end-exclusive.

    An example is a single row if its turn numbers are below ``turns_per_part``. A longer example spans several rows,
    to be concatenated in ``part`` order, and all but the last have an empty loss span. Conversations are therefore
    never truncated, and a row only has to hold ``turns_per_part`` turn numbers. With ``keep_unanswered``, a
    conversation that doesn't end in a reply gets a final example with all its turns and an empty loss span.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are sorted by
    number (null just before 0), then by role and text. Duplicate rows are kept as repeated turns. Other columns are
    ignored, and empty input produces empty output.
    """
    turn_number = col("turn").cast("long")
    turns_df = turns_df.select(
        "conv_id",
        floor(coalesce(turn_number, lit(0)) / turns_per_part).alias("part"),
        turn_number.alias("turn"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    parts_df = _render_parts(
        turns_df, _count_examples(turns_df, trained_role, keep_unanswered), trained_role
    )

    # A part is the final part of the examples for its own replies, and appears in full in all later examples.
    examples_df = parts_df.filter("first_example < n_examples").withColumn(
        "example", expr("explode(sequence(first_example, n_examples - 1))")
    )
    examples_df = examples_df.withColumn(
        "reply", expr("get(replies, int(example - first_example))")
    )
    examples_df = examples_df.withColumn(
        "text",
        expr("array_join(slice(rendered, 1, nvl(reply.position, size(rendered))), '')"),
    )
    examples_df = examples_df.withColumn(
        "loss_end", expr(f"if(reply IS NULL, 0, length(text) - {len(TURN_END)})")
    )
    return examples_df.selectExpr(
        "conv_id",
        "example",
        "n_examples",
        "part",
        "n_parts",
        "text",
        "loss_end - nvl(reply.length, 0) AS loss_start",
        "loss_end",
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(turn, "\n", 2)
        role = url_decode(substr(header_and_body[0], lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            unescape_special_tokens(header_and_body[1]).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that nothing was lost or trained on twice.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text and line feed per turn) describe the last example.
    ``loss_chars`` and ``loss_sha256`` describe the unescaped text of all loss spans, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.

    Single-part conversations are hashed in the partition that rendered them, so only multi-part conversations have
    their text shuffled again.
    """
    parsed_df = examples_df.select(
        "conv_id",
        "example",
        "part",
        expr("n_parts = 1 AS is_whole"),
        length("text").alias("chars"),
        when(expr("example = n_examples - 1"), parse_turns(col("text"))).alias("turns"),
        unescape_special_tokens(
            expr("substr(text, loss_start + 1, loss_end - loss_start)")
        ).alias("loss"),
    ).withColumn(
        "plain",
        expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
        ),
    )

    def concat_ordered(text_col: str, order_col: str, should_hash: Column) -> Column:
        non_empty = collect_list(when(col(text_col) != "", struct(order_col, text_col)))
        concatenated = array_join(sort_array(non_empty)[text_col], "")
        return when(should_hash, sha2(concatenated, 256)).otherwise(concatenated)

    is_single_part = col("is_whole")
    parts_df = parsed_df.groupBy(*_PART_KEYS, "is_whole").agg(
        F.sum(array_size("turns")).alias("n_turns"),
        concat_ordered("plain", "example", is_single_part).alias("plain"),
        F.sum(length("loss")).alias("loss_chars"),
        concat_ordered("loss", "example", is_single_part).alias("loss"),
        F.sum("chars").alias("chars"),
        F.max("example").alias("example"),
    )
    conversations_df = parts_df.groupBy("conv_id", "is_whole").agg(
        F.sum("n_turns").alias("n_turns"),
        concat_ordered("plain", "part", ~is_single_part).alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        concat_ordered("loss", "part", ~is_single_part).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        expr("max(example) + 1 AS n_examples"),
    )
    return conversations_df.drop("is_whole")


def _render_parts(
    turns_df: DataFrame, counts_df: DataFrame, trained_role: str
) -> DataFrame:
    """Return each part's counts, ``rendered`` turns and ``replies`` (the ``position`` and escaped ``length`` of each).

    The counts are unioned with the turns instead of joined, which keeps the result partitioned by conversation and
    part for downstream operations.
    """

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START),
            url_encode(turn.role),
            lit("\n"),
            escape_special_tokens(turn.text),
            lit(TURN_END),
        )

    def get_reply_metadata(turn: Column, index: Column) -> Column:
        metadata = struct(
            (index + 1).alias("position"),
            length(escape_special_tokens(turn.text)).alias("length"),
        )
        return when(turn.role == trained_role, metadata)

    turn_structs_df = turns_df.select(
        *_PART_KEYS, struct("turn", "role", "text").alias("said")
    )
    # Repartition first, since map-side aggregation of collect_list would not reduce the shuffle size.
    grouped = (
        turn_structs_df.unionByName(counts_df, allowMissingColumns=True)
        .repartition(*_PART_KEYS)
        .groupBy(*_PART_KEYS)
    )
    count_aggs = (
        F.max(name).alias(name) for name in counts_df.drop(*_PART_KEYS).columns
    )
    parts_df = grouped.agg(expr("sort_array(collect_list(said)) AS turns"), *count_aggs)
    return parts_df.select(
        *counts_df.columns,
        transform("turns", render_turn).alias("rendered"),
        array_compact(transform("turns", get_reply_metadata)).alias("replies"),
    )


def _count_examples(
    turns_df: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Compute each part's ``first_example`` and its conversation's ``n_examples`` and ``n_parts``. Reads no text."""
    parts_df = turns_df.groupBy(*_PART_KEYS).agg(
        count_if(col("role") == trained_role).alias("replies"),
        expr("max(struct(turn, role)).role AS last_role"),
    )
    running_window = Window.partitionBy("conv_id").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_extra_example = lit(keep_unanswered) & (
        last("last_role").over(full_window) != trained_role
    )
    return parts_df.select(
        *_PART_KEYS,
        count("*").over(full_window).alias("n_parts"),
        (F.sum("replies").over(running_window) - col("replies")).alias("first_example"),
        (F.sum("replies").over(full_window) + has_extra_example.cast("long")).alias(
            "n_examples"
        ),
    )
