"""Synthetic text generators and reference implementations for the tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "origin",
        "node",
        "size",
        "count",
        "key",
        "weight",
        "block",
        "pool",
        "place",
        "part",
        "copies",
    ),
    *(
        "Shard",
        "score",
        "kept",
        "lang_pred",
        "secrets",
        "first",
        "segment",
        "pivots",
        "a.b",
        "back`tick",
    ),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(seed: int, num_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    rng, edited = random.Random(seed), list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"e{rng.randrange(50)}"
    return edited


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_variant(source_dir: Path, output_dir: Path, variant: str) -> Path:
    """Write an ``ordinary``, ``empty`` or ``awkward`` variant of a snapshot's corpus tables.

    The ``awkward`` variant injects nulls into every column, duplicates every fifth row and adds :data:`CLASHING_COLUMNS`.
    """
    for name in ("documents", "benchmark", "embeddings", "conversations"):
        table = pq.read_table(source_dir / f"{name}.parquet").slice(
            0, 0 if variant == "empty" else None
        )
        if variant == "awkward":
            row_indices = np.append(np.arange(len(table)), np.arange(0, len(table), 5))
            columns = {
                column: table[column].take(
                    pa.array(row_indices, mask=row_indices % 17 == i)
                )
                for i, column in enumerate(table.column_names)
            }
            table = pa.table(
                columns
                | {
                    column: [f"own {column}"] * len(row_indices)
                    for column in CLASHING_COLUMNS
                }
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
