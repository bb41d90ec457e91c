"""Tests for the operators that split large groups, using small block and chunk sizes to force splitting."""

import math
from collections import Counter
from random import Random

from pyspark.sql.functions import expr, spark_partition_id

from flagfall.operators.ranking import exact_percentiles, expand_copies, number_rows
from flagfall.schemas import BIGINT, INT, schema
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df

KEY_VALUE_SCHEMA = schema(key=INT, value=BIGINT)


def make_key_value_df(spark, groups):
    return make_df(
        spark,
        [
            {"key": key, "value": value}
            for key, values in groups.items()
            for value in values
        ],
        KEY_VALUE_SCHEMA,
    )


def test_percentiles_are_exact_across_blocks(spark):
    rng = Random(2)
    groups = {
        None: [5],
        1: [rng.randint(-50, 50) for _ in range(301)] + [7] * 150,
        2: [1, 100],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    actual_df = exact_percentiles(
        make_key_value_df(spark, groups),
        ["key"],
        "value",
        expr("floor(value / 8)"),
        percentiles,
    )
    assert_same_rows(actual_df, expected)


def test_row_numbers_are_consecutive_and_independent_of_input_order(spark):
    groups = {None: range(3), 1: range(3, 500)}
    numbered_df = number_rows(make_key_value_df(spark, groups), ["key"], "value")
    expected = [
        (key, position + 1)
        for key, values in groups.items()
        for position in range(len(values))
    ]
    assert_same_rows(numbered_df.select("key", "position"), expected)
    assert_same_rows(
        numbered_df,
        number_rows(make_key_value_df(spark, groups).repartition(5), ["key"], "value"),
    )


def test_expand_copies_distributes_hot_key_across_partitions(spark):
    copy_counts = {1: [1], 2: [10], 3: [11], 4: [1_000], 5: [0]}
    expanded_df = expand_copies(
        make_key_value_df(spark, copy_counts), "value", chunk=10
    ).withColumn("task", spark_partition_id())
    rows = collect_rows(expanded_df)
    assert Counter(row[:2] for row in rows) == {
        (key, n + 1): 1 for key, [count] in copy_counts.items() for n in range(count)
    }
    assert len({partition_id for key, _, partition_id in rows if key == 4}) > 1
