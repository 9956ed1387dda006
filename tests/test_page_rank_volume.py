from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import measure_shuffle_bytes
from tunemill.operators.graphs import page_rank


def test_additional_iterations_do_not_reshuffle_edges(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_nodes, edge_id = 400, F.col("id")
    nodes_df = spark.range(num_nodes).toDF("node")
    edges_df = spark.range(num_nodes * num_nodes).select(
        (edge_id % num_nodes).alias("origin"),
        F.floor(edge_id / num_nodes).alias("target"),
        (F.pmod(F.xxhash64(edge_id), 1000) + 1).alias("weight"),
    )
    one_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: page_rank(nodes_df, edges_df, tolerance=1)
    )
    assert (
        one_iteration_bytes
        < measure_shuffle_bytes(spark, lambda: page_rank(nodes_df, edges_df))
        < 1.5 * one_iteration_bytes
    )
