"""From raw documents to training shards: language ID, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the session, the previous stage's output, and the input table directory. All stages process full
texts, pass through extra columns regardless of their names, and return an empty result for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.language import drop_unidentified, learn_cutoffs, learn_profiles
from flagfall.llm.mixing import cycling_weights, mix_sources
from flagfall.llm.near_duplicates import drop_near_duplicates
from flagfall.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_table
from flagfall.llm.sharding import assign_hilbert_shards, sort_by_shard, stored_size
from flagfall.llm.words import word_count
from flagfall.session import build_session
from flagfall.sources.scratch import discard_materialized, materialize_result
from flagfall.sources.storage import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``.

    Documents don't need a label to be kept, and duplicate rows are either all kept or all dropped.
    """
    profiles = learn_profiles(docs)
    return drop_unidentified(docs, profiles, learn_cutoffs(docs, profiles))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. A text without words forms its own group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to split the original word count across sources by weight.

    A null source is treated as its own source, and a null text counts as zero words.
    """
    return mix_sources(
        docs,
        cycling_weights(SOURCE_WEIGHTS),
        size=word_count(col("text")),
        key=_document_hash(),
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` along a Hilbert curve over source, language and size, then sort by shard and slot.

    Nulls sort first in each dimension, and each duplicate row gets its own slot.
    """
    size = stored_size(col("text"))
    dimensions = [col("source"), col("lang"), size]
    return sort_by_shard(
        assign_hilbert_shards(
            docs, dimensions, NUM_SHARDS, weight=size, key=_document_hash()
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in shared scratch space.

    After each stage, its scratch input and intermediate tables are deleted so copies of the corpus don't accumulate.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        discard_materialized(stage_input)
    return docs


def write_shards(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the :func:`run` result to the new directory ``output``, partitioned by shard, each file sorted by slot."""
    if Location(spark, output).exists():
        raise FileExistsError(f"{output} exists already; give a new folder")
    run(spark, sf_dir).sortWithinPartitions("shard", "slot").write.parquet(
        output, partitionBy="shard"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_shards(spark, args.tables, args.output)


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


if __name__ == "__main__":
    main()
