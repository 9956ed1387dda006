"""Connected components and PageRank as iterative joins, truncating lineage via shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.frames import cached, union_all
from tunemill.operators.joins import lookup_join
from tunemill.storage.scratch import materialize

_STEPS_PER_PASS = 5
_LINKS_PER_SHARD = 100_000
_TRANSITION_KEY = ["node", "shard"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b), omitting each component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains shrink geometrically, the edge count never grows, and
    a node's neighbours are only aggregated, never collected.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(links, min_neighbours, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(links, min_neighbours, "high")
        .select(node, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node linked to a smaller node has degree 1."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "high").alias("links_down"),
    )
    return degrees.filter(F.col("links_down") & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute weighted PageRank as (node, score) over links (origin, target, weight).

    The random walk follows a link with probability `damping`; otherwise, and always from a dangling
    node, it teleports. Both kinds of teleport are uniform, so scores are proportional to the
    solution of score = c + damping * inflow for any constant c. Each pass runs a few steps with c
    fixed, in one query, and then normalizes. Iteration stops when the L1 error bound is within
    `tolerance`.
    """
    outlink_stats = links.groupBy(F.col("origin").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / _LINKS_PER_SHARD).alias("shards"),
    )
    teleport_prob = F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    nodes = materialize(
        nodes.join(outlink_stats, "node", "left").withColumn("jumps", teleport_prob)
    )
    # Shard the links of high-degree nodes to avoid skewed join keys.
    transitions = materialize(
        links.join(nodes, F.col("origin") == F.col("node")).select(
            "node",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            "target",
            (damping * F.col("weight") / F.col("total")).alias("chance"),
        )
    )
    # Cache the transitions partitioned by join key, so they are shuffled once, not in every pass.
    with cached(
        transitions.repartition(*_TRANSITION_KEY).sortWithinPartitions(*_TRANSITION_KEY)
    ) as partitioned:
        return _iterate_until_converged(nodes, partitioned, damping, tolerance)


def _iterate_until_converged(
    nodes: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    node_count, teleport_mass = nodes.agg(F.count("*"), F.avg("jumps")).first()
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    score = F.col("score")
    contraction = damping**_STEPS_PER_PASS
    error_bound = 2.0 if node_count else 0.0
    while error_bound > tolerance:
        teleport_scores = scores.withColumns(
            {"previous": score, "score": F.lit(teleport_mass / node_count)}
        )
        for _ in range(_STEPS_PER_PASS):
            scores = _page_rank_step(scores, transitions, teleport_scores)
        scores = materialize(scores)
        total_mass, teleport_mass, l1_delta = scores.agg(
            F.sum(score),
            F.sum(score * F.col("jumps")) / F.sum(score),
            F.sum(F.abs(score - F.col("previous"))),
        ).first()
        scores = scores.withColumn("score", score / total_mass)
        error_bound = 2 * l1_delta * contraction / (1 - contraction) / total_mass
    return scores.select("node", "score")


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, landing: DataFrame
) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    contributions = (
        scores.select("node", "score", shard_ids.alias("shard"))
        .join(transitions, _TRANSITION_KEY)
        .select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("chance")).alias("score"),
        )
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in ("shards", "jumps", "previous")
    )
    return (
        union_all([landing, contributions])
        .groupBy("node")
        .agg(F.sum("score").alias("score"), *passthrough_aggs)
    )
