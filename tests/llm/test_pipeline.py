import random
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flagfall.llm.queries import read_table
from flagfall.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    replace_random_words,
    words_of,
    write_variant,
)


def test_each_stage_removes_only_its_injected_bad_rows(spark, snapshots):
    folder = str(snapshots / "sf0.001")
    source_df = read_table(spark, folder, "documents")
    benchmark_text = read_table(spark, folder, "benchmark").first().text
    # Synthetic clean corpus: shuffling each text's words eliminates duplicates and benchmark contamination.
    doc_words = {
        row.doc_id: row.text.split()
        for row in source_df.filter("n_chars > 1500").collect()
    }
    doc_words = {
        doc_id: random.Random(doc_id).sample(words, len(words))
        for doc_id, words in doc_words.items()
    }
    clean_rows = [
        (row.doc_id, " ".join(doc_words[row.doc_id]), *row[2:])
        for row in source_df.collect()
        if row.doc_id in doc_words
    ]
    first, second, third = (
        words for words, _ in zip(doc_words.values(), range(3), strict=False)
    )
    bad_texts = {
        "language_id": [
            None,
            "12 34 !?",
            "".join(random.Random(0).choices("αβγδεζηθικ  ", k=2_000)),
        ],
        "near_dedup": [" ".join(first), " ".join(replace_random_words(second, 0, 2))],
        "decontamination": [" ".join([*third[::-1], benchmark_text.upper()])],
    }
    bad_ids = {
        stage: range(1_000 * n, 1_000 * n + len(texts))
        for n, (stage, texts) in enumerate(bad_texts.items(), 1)
    }
    bad_rows = [
        (*row, None, "src0", 0)
        for stage in bad_texts
        for row in zip(bad_ids[stage], bad_texts[stage], strict=True)
    ]

    docs_df, results = (
        spark.createDataFrame(clean_rows + bad_rows, source_df.schema),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.collect()}
        results[name] = docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes[: len(source_df.columns)] == source_df.dtypes
        if name in bad_texts:
            assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
                input_ids - set(bad_ids[name])
            )

    mixed_counts = Counter(map(tuple, results["mixing"].collect()))
    assert set(mixed_counts) < set(clean_rows) and max(mixed_counts.values()) == 3
    word_totals = [
        sum(len(words_of(row[1])) for row in rows)
        for rows in (mixed_counts.elements(), clean_rows)
    ]
    assert word_totals[0] == pytest.approx(word_totals[1], rel=0.02)
    assert_same_rows(
        results["sharding"].select(source_df.columns), mixed_counts.elements()
    )
    assert (
        results["sharding"].select("shard", "slot").distinct().count()
        == mixed_counts.total()
    )


def test_language_filter_drops_junk_and_unlabelled_language_in_same_script(
    spark, snapshots
):
    folder = str(snapshots / "sf0.01")
    source_df = read_table(spark, folder, "documents").selectExpr(
        "text", "nullif(lang, 'de') AS lang", "lang AS truth"
    )
    # Synthetic junk: random letters, and a long text in another script with few distinct trigrams.
    junk = [
        "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=20_000)),
        "αλφα βητα " * 500,
    ]
    docs_df = source_df.union(
        spark.createDataFrame([(text, None, "junk") for text in junk], source_df.schema)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    counts_before, counts_after = (
        Counter(row.truth for row in df.collect()) for df in (docs_df, filtered_df)
    )
    assert counts_after["de"] < 0.1 * counts_before["de"] and not counts_after["junk"]
    assert all(counts_after[lang] == counts_before[lang] for lang in ("en", "es", "fr"))


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, snapshots, tmp_path, kind):
    rows = corpus_pipeline.run(
        spark, str(write_variant(snapshots / "sf0.001", tmp_path, kind))
    ).collect()
    assert bool(rows) == (kind == "awkward")
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CLASHING_COLUMNS
        if name != "Shard"
    )
    assert all(row.text and 0 <= row.shard < 24 for row in rows)


def test_write_shards_sorts_by_slot_and_rejects_existing_output(
    spark, tmp_path, monkeypatch
):
    df = spark.range(60, 0, -1, 2).selectExpr(
        "id AS doc_id", "int(id % 3) AS shard", "id div 3 AS slot"
    )
    run_calls, output_dir = [], tmp_path / "shards"
    monkeypatch.setattr(
        corpus_pipeline, "run", lambda _, folder: run_calls.append(folder) or df
    )
    corpus_pipeline.write_shards(spark, "first", str(output_dir))
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_shards(spark, "second", str(output_dir))
    assert run_calls == ["first"]
    assert_same_rows(spark.read.parquet(str(output_dir)).select(df.columns), df)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in output_dir.glob("shard=*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
