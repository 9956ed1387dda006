"""Shuffle volume tests for building the marts from raw plays. All plays are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.support import create_df, collect_sorted_rows, measure_shuffle_bytes
from tests.test_shuffle_volume import NUM_PLAYS, TEXT_BYTES
from tunemill.days import utc
from tunemill.operators.lookups import lookup_in_place
from tunemill.storage.scratch import materialize


@pytest.mark.parametrize("limit", [0, 3, 10])
def test_lookup_matches_left_join_for_any_broadcast_limit(spark, limit):
    keys = [1] * 5 + [None] * 4 + [99] * 3 + [2, 2, 3, 98]
    fact_df = create_df(spark, "n int, key int", list(enumerate(keys)))
    lookup_df = create_df(
        spark, "key int, value int", [(None, 0), *((n, 10 * n) for n in range(1, 6))]
    )
    assert collect_sorted_rows(
        lookup_in_place(fact_df, lookup_df, "key", limit)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", "left"))


def test_hot_key_rows_are_not_shuffled_when_lookup_table_is_large(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("key")
    fact_df = materialize(
        spark.range(NUM_PLAYS).select(join_key, F.randstr(TEXT_BYTES, 1).alias("text"))
    )
    lookup_df = spark.range(NUM_PLAYS).select("id", "id").toDF("key", "value")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: lookup_in_place(fact_df, lookup_df, "key", 5).collect()
    )
    assert 0 < shuffle_bytes < 0.2 * NUM_PLAYS * TEXT_BYTES
