import numpy as np
import pytest

from flagfall.llm import bloom


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(bloom.MAX_WORDS, 0.02), (1_000, 1)]
)
def test_no_false_negatives_even_when_filter_is_over_capacity(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    bloom_filter = bloom.build_bloom_filter(spark.range(-50_000, 50_000, 2), 50_000)
    assert len(bloom_filter.words) <= max_words
    assert bloom_filter.may_hold(np.arange(-50_000, 50_000, 2)).all()
    assert bloom_filter.may_hold(np.arange(-49_999, 50_000, 2)).mean() < most_strangers


def test_empty_filter_rejects_all_keys(spark):
    assert (
        not bloom.build_bloom_filter(spark.range(0), 0).may_hold(np.arange(100)).any()
    )
