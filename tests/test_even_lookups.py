from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, measure_max_task_shuffle_rows, collect_sorted_rows
from tunemill.operators.lookups import lookup_evenly


@pytest.mark.parametrize(
    "hot_from, limit", [(1, 0), (1, 3), (1, 10), (3, 10), (100, 10)]
)
def test_lookup_matches_left_join_for_any_hot_key_threshold(spark, hot_from, limit):
    keys = [1] * 5 + [None] * 4 + [99] * 3 + [2, 2, 3, 3, 4, 98]
    input_df = create_df(
        spark, "n int, key int", [(n % 2, key) for n, key in enumerate(keys)]
    )
    lookup_rows = [(None, 0), (1, 10), (2, None), (3, 30), (4, 40), (5, 50)]
    lookup_df = create_df(spark, "key int, value int", lookup_rows)
    actual_df = lookup_evenly(input_df, lookup_df, "key", hot_from, limit)
    expected_df = input_df.join(lookup_df, "key", "left")
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("common", [1, -1, None])
def test_lookup_avoids_skew_for_matched_unmatched_and_null_hot_keys(
    spark, settings, common
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_key = (
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(common).alias("key")
    )
    input_df = spark.range(20_000).select(skewed_key)
    lookup_df = spark.range(100).select("id", "id")
    joined_df = lookup_evenly(input_df, lookup_df.toDF("key", "value"), "key")
    assert 0 < measure_max_task_shuffle_rows(spark, joined_df.toArrow) < 3000
