from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, measure_shuffle_bytes
from tunemill.operators.similarity import SimilarityThresholds, find_similar_sets


def test_shuffles_one_signature_per_set_when_sets_span_many_partitions(spark, settings):
    settings({"spark.sql.files.minPartitionNum": "40"})
    num_sets, set_size, actual = 300, 40, []
    set_id = F.col("id") % num_sets
    member = F.col("id") - (set_id == 1).cast("long")
    sets_df = spark.range(num_sets * set_size, numPartitions=set_size).select(
        set_id, member
    )

    def collect_similar_pairs() -> None:
        pairs_df = find_similar_sets(
            sets_df.toDF("set_id", "member"), SimilarityThresholds(Fraction(1, 2)), 0.01
        )
        actual.extend(collect_sorted_rows(pairs_df))

    assert 0 < measure_shuffle_bytes(spark, collect_similar_pairs) < num_sets * 15_000
    assert actual == [(0, 1, set_size, 1.0)]
