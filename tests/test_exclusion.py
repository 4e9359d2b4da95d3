"""Tests for excluding keys with a Bloom filter anti-join."""

import pytest

from tests.builders import row_multiset
from wirehouse.operators.exclusion import MAX_FILTER_WORDS, BloomAntiJoin


@pytest.mark.parametrize("max_words", [1, MAX_FILTER_WORDS])
def test_anti_join_is_exact_despite_bloom_filter_false_positives(spark, max_words):
    texts = [None, "", *map(str, range(600))]
    df = spark.createDataFrame([*enumerate(texts)] * 2, "id long, text string")
    excluded_df = spark.createDataFrame(zip(texts[::2] * 2), "text string")
    result_df = BloomAntiJoin(excluded_df, "text", max_words).remaining(df)
    assert result_df.columns == df.columns
    expected = [
        (row_id, text)
        for row_id, text in enumerate(texts)
        if row_id % 2 or text is None
    ]
    assert row_multiset(result_df, "id", "text") == dict.fromkeys(expected, 2)


def test_empty_exclusion_set_keeps_all_rows(spark):
    df = spark.createDataFrame([("a",), (None,)], "text string")
    result_df = BloomAntiJoin(df.limit(0), "text").remaining(df)
    assert row_multiset(result_df, "text") == row_multiset(df, "text")
