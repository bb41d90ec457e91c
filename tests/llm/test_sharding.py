import itertools
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from flagfall.llm import sharding
from flagfall.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    sort_by_shard,
    stored_size,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sort_by_shard(sharded_df).collect():
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    curve_indices = [row.curve_index for rows in shards.values() for row in rows]
    assert curve_indices == sorted(curve_indices)
    return shards


def shard_documents(docs_df, num_shards: int):
    size = stored_size(col("text"))
    return assign_hilbert_shards(
        docs_df,
        [col("source"), col("lang"), size],
        num_shards,
        weight=size,
        key=col("doc_id"),
    )


@pytest.fixture
def points(spark):
    """Return skewed numeric, date and string columns where a third of the rows share the same coordinates."""
    seeds_df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS seed")
    return seeds_df.selectExpr(
        "id",
        "exp(pmod(hash(seed, 1), 1000) / 100) AS x",
        "date'2024-01-01' + pmod(hash(seed, 2), 365) AS day",
        "'site' || pmod(hash(seed, 3), 500) AS site",
        "1 + pmod(hash(id), 100) AS bytes",
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("block_bits", [1, 16])
def test_shards_are_contiguous_ranges_with_balanced_weights(
    points, monkeypatch, block_bits
):
    monkeypatch.setattr(sharding, "BLOCK_BITS", block_bits)
    dimensions = [points.x, points.day, points.site]
    shards = group_by_shard(
        assign_hilbert_shards(
            points, dimensions, 24, weight=points.bytes, key=points.id
        )
    )
    weights = np.array([sum(row.bytes for row in rows) for rows in shards.values()])
    assert list(shards) == list(range(24))
    assert np.abs(weights - weights.mean()).max() <= 100
    assert sorted(row.id for rows in shards.values() for row in rows) == list(
        range(6_000)
    )


def test_equal_weights_balance_row_counts_regardless_of_partitioning(points):
    baseline_df, repartitioned_df = (
        assign_hilbert_shards(
            df, [col("x"), col("day")], 7, weight=lit(1), key=col("id")
        )
        for df in (points, points.repartition(5))
    )
    assert {len(rows) for rows in group_by_shard(baseline_df).values()} == {857, 858}
    assert_same_rows(baseline_df, repartitioned_df)


def test_min_max_statistics_allow_file_skipping_on_either_dimension(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id", "exp(pmod(hash(id, 1), 1000) / 100) AS x", "pmod(hash(id), 1000) AS y"
    )
    sharded_df = assign_hilbert_shards(df, [df.x, df.y], 64, weight=lit(1), key=df.id)
    sort_by_shard(sharded_df).write.partitionBy("shard").parquet(
        str(tmp_path / "shards")
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("*.parquet")
    ]
    for column_index, value in ((1, 20.0), (1, 5_000.0), (2, 130), (2, 700)):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            <= len(row_groups) / 4
        )


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (None,) * 4,
        (None,) * 4,
        *[(1, "é", "en", "a")] * 3,
        (2, "", None, "b"),
        (3, "x" * 2_000_000, "de", None),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    sharded_df = shard_documents(docs_df, 4)
    assert set(group_by_shard(sharded_df)) <= set(range(4))
    assert_same_rows(
        sharded_df.drop("curve_index", "shard", "slot"), docs_df.drop("Shard")
    )

    by_lang_df = assign_hilbert_shards(
        docs_df, [col("lang")], 7, weight=lit(None), key=col("doc_id")
    )
    assert [rows[0].lang for rows in group_by_shard(by_lang_df).values()] == [
        None,
        None,
        None,
        "de",
        "en",
        "en",
        "en",
    ]


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(spark.createDataFrame([], DOCUMENT_SCHEMA), 24).isEmpty()
