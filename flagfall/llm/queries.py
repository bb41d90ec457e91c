"""Queries that run each operator with its production parameters on the tables in a snapshot directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2, struct

from flagfall.llm import neighbours
from flagfall.llm.decontamination import find_leaks
from flagfall.llm.language import identify_languages, learn_profiles
from flagfall.llm.mixing import cycling_weights, plan_mix
from flagfall.llm.near_duplicates import find_near_duplicate_groups
from flagfall.llm.secret_scan import RULES, scan_secrets
from flagfall.llm.sharding import assign_hilbert_shards, stored_size
from flagfall.llm.suffix_tree import learn_suffix_tree, score_texts
from flagfall.llm.words import word_count
from flagfall.sources.scratch import materialize

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size along a Hilbert curve over source, language and size."""
    text = col("text").cast("string")
    docs_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        stored_size(text).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
    )
    dimensions = [col(name) for name in ("source", "lang", "size")]
    sharded_df = assign_hilbert_shards(
        docs_df,
        dimensions,
        NUM_SHARDS,
        weight=col("size"),
        key=struct("doc_id", "text_crc32"),
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words ``taken`` per document, with source weights 5, 2, 1, 5, ... and at most 3 epochs per source."""
    size = word_count(col("text").cast("string"))
    sizes_df = materialize(
        read_table(spark, sf_dir, "documents").select(
            "doc_id", "source", size.alias("size")
        )
    )
    plan_df = plan_mix(
        sizes_df, cycling_weights(SOURCE_WEIGHTS), size=col("size"), key=col("doc_id")
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree and its root, trained on 6/7 of the documents."""
    docs_df = read_table(spark, sf_dir, "documents")
    is_held_out = _is_held_out(folds=7)
    tree = learn_suffix_tree(docs_df.filter(~is_held_out))
    scores_df = score_texts(docs_df, tree).withColumn(
        "train_tokens", lit(tree.tokens).cast("long")
    )
    return scores_df.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, along with the item and its position."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each row whose id is divisible by 20."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=20,
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the ``spans`` of plaintext and encoded secrets.

    A span covers the whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(secrets_col: str) -> Column:
        return expr(
            f"array_join(transform({secrets_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    rules = {kind: replace(rule, whole_match=True) for kind, rule in RULES.items()}
    secrets_df = scan_secrets(read_table(spark, sf_dir, "documents"), rules)
    return secrets_df.withColumn(
        "plain", expr("filter(secrets, s -> size(s.encodings) = 0)")
    ).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and a minimum similarity of 0.75."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the documents."""
    docs_df = read_table(spark, sf_dir, "documents")
    is_held_out = _is_held_out(folds=4)
    profiles = learn_profiles(docs_df.filter(~is_held_out))
    return identify_languages(docs_df, profiles).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the fold held out from training. A null id is never held out."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> 2").alias("held_out")
