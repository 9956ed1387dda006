"""Compare members of arbitrarily large hash buckets without materialising all pairs.

Both near-duplicate searches work in two steps. First, each item is compared with one leader, which
groups many near-duplicates into one `cluster` at linear cost. Then only members of different
clusters are compared, in tiles of bounded size. No bucket is capped or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import lookup_join

TILE_ROWS = 512


def find_shared_buckets(members: DataFrame, weight: str | None = None) -> DataFrame:
    """Return rows (id, bucket, ...) in multi-member buckets, adding `bucket_size` and `leader`.

    The leader is chosen by highest value in the `weight` column, if given, then by lowest id.
    """
    sort_key = F.struct(-F.col(weight), "id") if weight else F.col("id")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"), F.min_by("id", sort_key).alias("leader")
    )
    return lookup_join(
        members, buckets.filter(F.col("bucket_size") > 1), "bucket", "inner"
    )


def select_most_frequent_leaders(members: DataFrame) -> DataFrame:
    """Return (id, leader) with each item's most frequent leader, breaking ties by lowest id."""
    return members.groupBy("id").agg(
        F.mode("leader", deterministic=True).alias("leader")
    )


def assign_tiles(members: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Assign rows (id, bucket, cluster, ...) to comparison tiles, adding `tile` and `side`.

    Any two bucket members from different clusters share exactly one tile where their `side` values
    sum to zero. A tile holds one or two chunks of about `tile_rows` members. Chunks of a bucket's
    largest cluster are not paired with each other, and single-cluster buckets produce no tiles.
    """
    cluster_sizes = members.groupBy("bucket", "cluster").count()
    bucket_sizes = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("total"),
        F.max(F.struct("count", "cluster")).alias("largest"),
    )
    rest_size = F.col("total") - F.col("largest.count")
    is_oversized = F.col("total") > tile_rows
    core_chunks = F.when(
        is_oversized, F.ceil(F.col("largest.count") / tile_rows)
    ).otherwise(0)
    layouts = bucket_sizes.filter(rest_size > 0).select(
        "bucket",
        F.when(is_oversized, F.col("largest.cluster")).alias("core"),
        core_chunks.alias("core_chunks"),
        F.ceil(rest_size / tile_rows).alias("rest_chunks"),
    )
    in_core = F.col("cluster") == F.col("core")
    id_hash = F.xxhash64("id")
    rest_chunks = F.col("rest_chunks")
    chunk = F.col("chunk")
    other_chunk = F.col("other")
    core_chunk_index = F.when(in_core, rest_chunks + F.pmod(id_hash, "core_chunks"))
    num_paired_chunks = F.when(in_core, rest_chunks).otherwise(
        rest_chunks + F.col("core_chunks")
    )
    replicated = lookup_join(members, layouts, "bucket", "inner").select(
        *members.columns,
        core_chunk_index.otherwise(F.pmod(id_hash, rest_chunks)).alias("chunk"),
        F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)).alias("other"),
    )
    return replicated.select(
        F.xxhash64(
            "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
        ).alias("tile"),
        F.signum(chunk - other_chunk).cast("byte").alias("side"),
        *(name for name in members.columns if name != "bucket"),
    )
