from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tunemill.operators.sieves import (
    BLOOM_FILTER_WORDS,
    find_duplicate_keys,
    split_by_bloom_filter,
)


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_or_dropped_rows_even_when_undersized(
    spark, words
):
    duplicate_keys = [(None,), *((n,) for n in range(30))]
    df = create_df(
        spark,
        "key long",
        [*duplicate_keys, *duplicate_keys, *((n,) for n in range(30, 500))],
    )
    key_cols = [F.col("key")]
    matched_df, unmatched_df = split_by_bloom_filter(
        df, key_cols, find_duplicate_keys(df, key_cols), words
    )
    unmatched_rows = collect_sorted_rows(unmatched_df)
    assert unmatched_rows and set(unmatched_rows).isdisjoint(duplicate_keys)
    assert collect_sorted_rows(matched_df.union(unmatched_df)) == collect_sorted_rows(
        df
    )
