import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from flagfall.llm.lookups import split_hot_keys


def test_hot_key_lookup_keeps_task_closure_and_memory_usage_small(spark):
    num_rows = 1_000_000
    hot_lookup, _ = split_hot_keys(
        spark.range(num_rows).withColumn("count", lit(1)), "id", col("id") / 2, num_rows
    )
    tracemalloc.start()
    try:
        values, _ = hot_lookup.look_up(np.array([7, num_rows - 1, num_rows]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert values.tolist() == [3.5, (num_rows - 1) / 2, 0]
    assert peak_bytes < 28 * num_rows
    assert len(cloudpickle.dumps(hot_lookup)) < 50_000


@pytest.mark.parametrize(
    ("limit", "least_common"), [(0, 5_000), (3_000, 0), (5_000, -5_000)]
)
def test_every_key_is_resolved_by_lookup_or_falls_back_to_join(
    spark, limit, least_common
):
    counts_df = spark.range(-5_000, 5_000, 2).selectExpr(
        "id", "if(id < 0, 1, 100) AS count"
    )
    hot_lookup, cold_df = split_hot_keys(counts_df, "id", col("id") + 0.5, limit)
    keys = np.arange(-6_000, 6_000)
    is_present = (keys % 2 == 0) & (keys >= -5_000) & (keys < 5_000)
    is_hot = is_present & (keys >= least_common)
    values, needs_join = hot_lookup.look_up(keys)
    assert (values == np.where(is_hot, keys + 0.5, 0)).all()
    assert needs_join[is_present & ~is_hot].all() and not needs_join[is_hot].any()
    assert (
        sorted(row.key for row in cold_df.collect())
        == keys[is_present & ~is_hot].tolist()
    )
