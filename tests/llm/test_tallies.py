from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import tallies
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("parts", [1, 256, 100_000])
def test_packed_counts_are_exact_for_any_partition_count(spark, monkeypatch, parts):
    monkeypatch.setattr(tallies, "_KEYS_PER_BATCH", 50)
    all_keys = np.random.default_rng(0).integers(-200, 200, (5, 300))
    batches = [
        batch
        for keys in all_keys
        for batch in tallies.pack_counts(*np.unique(keys, return_counts=True), parts)
    ]
    counts_df = tallies.sum_packed_counts(
        spark.createDataFrame(pa.Table.from_batches(batches)), min_count=4
    )
    assert_same_rows(
        counts_df,
        [item for item in Counter(all_keys.ravel().tolist()).items() if item[1] >= 4],
    )


@pytest.mark.parametrize("occurrences", [0, 10**9, 10**13])
def test_partition_size_stays_bounded_as_input_grows(occurrences):
    assert occurrences / tallies.estimate_num_partitions(occurrences) <= 1 << 20
