"""Detect near-duplicate vectors with multi-table random-hyperplane LSH and exact cosine similarity.

Candidates are generated from compact signatures. A full vector is shuffled only if it has a
candidate match.

Vectors within half the threshold angle of the same leader are all within the threshold of each
other. Edges inside such a cluster are counted rather than enumerated, so the cost of a large group
of near-duplicates is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.buckets import (
    TILE_ROWS,
    select_most_frequent_leaders,
    assign_tiles,
    find_shared_buckets,
)
from tunemill.llm.hyperplanes import (
    SIGNATURE_COLUMNS,
    LshTables,
    cosine_similarity,
    signature,
    normalize_rows,
)
from tunemill.llm.tasks import map_tiles
from tunemill.operators.graphs import connected_components
from tunemill.operators.joins import lookup_join
from tunemill.operators.ranking import top_per_group
from tunemill.storage.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_TILE_COLUMNS = ("tile", "side", "table", "id", "cluster", *SIGNATURE_COLUMNS)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 1e-3,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) vector.

    Two vectors match if their double-precision cosine similarity is at least `threshold`. They must
    have the same dimension and, if `within` names a column, the same non-null value in that column.
    There are no false positives. A pair exactly at the threshold is missed with probability
    `miss_rate` regardless of input size, and more similar pairs are missed far less often.
    `n_links` counts direct matches, `component_id` is the smallest id in the connected component,
    and `kept` is true for the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match.
    Rows are deduplicated by id, keeping the vector with the smallest hash, and rows with a null id
    are dropped. Empty input produces empty output; other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vectors = _prepare_scoped_vectors(embeddings, F.col(within) if within else F.lit(0))
    signatures = materialize(_compute_signatures(vectors, seed))
    # Deduplicate identical vectors before the search, using the smallest id as the representative.
    duplicate_groups = signatures.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "scope", *SIGNATURE_COLUMNS
    )
    points = materialize(
        duplicate_groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    max_scope_size = points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    tables = LshTables.for_search(max_scope_size, threshold, miss_rate, seed)

    oversized_members = materialize(
        _find_oversized_bucket_members(tables.members(points), tile_rows)
    )
    memberships = oversized_members.select(
        "id", "centrality", F.explode("crowded").alias("bucket")
    )
    leaders = materialize(
        select_most_frequent_leaders(
            find_shared_buckets(memberships, weight="centrality")
        )
    )
    assignments = _assign_to_leaders(
        leaders, _lookup_vectors(leaders, points, vectors), threshold
    )
    points = points.join(assignments, "id", "left").join(
        oversized_members.drop("centrality"), "id", "left"
    )
    points = materialize(points.withColumn("cluster", F.coalesce("cluster", "id")))

    candidates = materialize(_select_tile_candidates(points, tables, tile_rows))
    inter_cluster_edges = materialize(
        map_tiles(
            candidates.join(_lookup_vectors(candidates, points, vectors), "id"),
            lambda tile: _find_tile_edges(tile, tables, threshold),
            "id long, reached long, links long",
        )
    )
    component = F.coalesce("component", "id")
    return lookup_join(
        signatures, _compute_components(points, inter_cluster_edges), "digest"
    ).select(
        F.col("id").alias("vec_id"),
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _prepare_scoped_vectors(embeddings: DataFrame, group_key: Column) -> DataFrame:
    """Return (id, scope, digest, vector) rows. Vectors are only compared within the same scope."""
    vector = F.col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    scope = F.xxhash64(group_key, F.size(vector))
    return embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        scope.alias("scope"),
        F.struct(*(F.xxhash64(F.lit(salt), scope, vector) for salt in range(2))).alias(
            "digest"
        ),
        F.when(group_key.isNotNull(), vector).alias("vector"),
    )


def _compute_signatures(vectors: DataFrame, seed: int) -> DataFrame:
    """Replace vectors with signatures and deduplicate by id. Invalid vectors get a null digest."""
    signatures = vectors.withColumn("signs", signature("vector", seed))
    digest = F.when(F.col("signs").isNotNull(), F.col("digest"))
    signatures = signatures.select("id", "scope", digest.alias("digest"), "signs.*")
    return top_per_group(signatures, ["id"], ["digest"], 1).drop("rank")


def _lookup_vectors(
    requested_ids: DataFrame, points: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return one (id, copies, vector) row for each point whose id is in `requested_ids`."""
    selected_points = materialize(
        points.join(requested_ids, "id", "left_semi").select("id", "digest", "copies")
    )
    matched_vectors = top_per_group(
        vectors.join(selected_points, ["id", "digest"]), ["id", "digest"], ["copies"], 1
    )
    return matched_vectors.select("id", "copies", "vector")


def _find_oversized_bucket_members(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return (id, crowded, centrality) for each point in a bucket larger than `tile_rows`.

    `crowded` lists the point's oversized buckets, at most one per table, and `centrality` is their
    total size. Centrality peaks near the centre of a dense cluster, where the best leaders are.
    """
    bucket_sizes = members.groupBy("bucket").count()
    oversized_buckets = materialize(bucket_sizes.filter(F.col("count") > tile_rows))
    by_point = members.join(oversized_buckets, "bucket").groupBy("id")
    return by_point.agg(
        F.collect_list("bucket").alias("crowded"), F.sum("count").alias("centrality")
    )


def _assign_to_leaders(
    leaders: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, cluster) assignments for vectors within half the threshold angle of their leader."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    member_vectors = materialize(vectors.join(leaders, "id"))
    leader_vectors = member_vectors.select(
        F.col("id").alias("leader"), F.col("vector").alias("leading")
    )
    leader_vectors = leader_vectors.join(
        leaders.select("leader").distinct(), "leader", "left_semi"
    )
    pairs = lookup_join(member_vectors, leader_vectors, "leader", "inner")
    similar_pairs = pairs.filter(
        cosine_similarity("vector", "leading") >= half_angle_cosine
    )
    return similar_pairs.select("id", F.col("leader").alias("cluster"))


def _select_tile_candidates(
    points: DataFrame, tables: LshTables, tile_rows: int
) -> DataFrame:
    """Return the members of each tile whose signatures have a candidate match in that tile."""

    def select_candidates(tile: SimpleNamespace) -> Iterator[tuple]:
        indices = np.union1d(*tables.candidates(tile))
        return zip(*(getattr(tile, name)[indices].tolist() for name in _TILE_COLUMNS))

    members = tables.members(
        points.select("id", "cluster", "crowded", "scope", *SIGNATURE_COLUMNS)
    )
    is_oversized = F.col("crowded").isNotNull() & F.array_contains(
        "crowded", F.col("bucket")
    )
    split_buckets = assign_tiles(
        members.filter(is_oversized).drop("crowded"), tile_rows
    )
    small_buckets = (
        members.filter(~is_oversized)
        .drop("crowded")
        .withColumnRenamed("bucket", "tile")
    )
    tiles = split_buckets.unionByName(small_buckets.withColumn("side", F.lit(0)))
    return map_tiles(
        tiles, select_candidates, ", ".join(f"{name} long" for name in _TILE_COLUMNS)
    )


def _find_tile_edges(
    tile: SimpleNamespace, tables: LshTables, threshold: float
) -> Iterator[tuple]:
    """Yield (id, connected id, match count) for each member with a match in this tile."""
    unit_vectors, (a, b) = normalize_rows(np.stack(tile.vector)), tables.candidates(
        tile
    )
    adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
    adjacency[a, b] = adjacency[b, a] = (unit_vectors @ unit_vectors.T)[
        a, b
    ] >= threshold
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    labels = tile.cluster.copy()
    for row in matched_rows:
        labels_to_merge = np.append(labels[adjacency[row]], labels[row])
        if labels_to_merge.min() < labels_to_merge.max():
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    yield from zip(
        tile.id[matched_rows],
        labels[matched_rows],
        adjacency[matched_rows] @ tile.copies,
    )


def _compute_components(points: DataFrame, inter_cluster_edges: DataFrame) -> DataFrame:
    """Compute (digest, links, component) from intra-cluster and inter-cluster edges."""
    cluster_degrees = points.groupBy("cluster").agg(
        (F.sum("copies") - 1).alias("links")
    )
    intra_cluster_degrees = lookup_join(
        points, cluster_degrees.filter(F.col("links") > 0), "cluster", "inner"
    )
    # A singleton cluster's member still has an edge to its leader, which may be in another cluster.
    leader_edges = points.select("id", "cluster")
    components = connected_components(
        inter_cluster_edges.drop("links").union(leader_edges).toDF("a", "b")
    )
    degrees = inter_cluster_edges.select("id", "links").union(
        intra_cluster_degrees.select("id", "links")
    )
    return (
        points.join(
            degrees.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components.toDF("id", "component"), "id", "left")
        .select("digest", "links", F.coalesce("component", "id").alias("component"))
    )
