from flagfall.llm.prefix_sums import with_prefix_sums
from tests.comparing import assert_same_rows


def test_hierarchical_prefix_sums_match_window_sum(spark):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS key", "id * id AS place", "pmod(hash(id), 9) AS amount"
    )
    expected_df = df.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY key ORDER BY place) - amount"
    )
    assert_same_rows(
        with_prefix_sums(df, ["key"], "place", 24, ["amount"]), expected_df
    )
