"""Similarity and graph analysis of songs, artists and listeners from playlists, follows and plays."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.times import to_time_bucket
from tunemill.operators.frames import union_all
from tunemill.operators.graphs import connected_components, page_rank
from tunemill.operators.joins import lookup_join
from tunemill.operators.overlaps import top_overlaps
from tunemill.operators.sets import as_sets, find_identical_sets, deduplicate_sets
from tunemill.operators.similarity import SimilarityThresholds, find_similar_sets
from tunemill.storage.scratch import materialize

MAX_RELATED_SONGS = 10

# Thresholds for matching listeners by played songs and artists by followers.
LISTENER_SIMILARITY = SimilarityThresholds(Fraction(3, 10), min_size=10)
AUDIENCE_SIMILARITY = SimilarityThresholds(Fraction(15, 100), min_shared=2)


def find_related_songs(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return each song's top ten co-occurring songs, requiring at least two shared playlists."""
    valid_entries = lookup_join(
        entries, playlists.select("playlist_id"), "playlist_id", "left_semi"
    )
    top_pairs = top_overlaps(
        as_sets(valid_entries, "song_id", "playlist_id"), MAX_RELATED_SONGS
    )
    return top_pairs.select("a", "rank", "b", "shared").toDF(
        "song_id", "related_rank", "related_song_id", "shared_playlists"
    )


def similar_listeners(plays: DataFrame, miss_rate: float = 0.005) -> DataFrame:
    """Find listener pairs with similar sets of played songs. A small fraction may be missed."""
    song_sets = as_sets(plays, "user_id", "song_id").distinct()
    pairs = find_similar_sets(song_sets, LISTENER_SIMILARITY, miss_rate)
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")


def cluster_artists_by_audience(follows: DataFrame) -> DataFrame:
    """Cluster artists into connected components of the follower similarity graph."""
    follower_sets = materialize(as_sets(follows, "artist_id", "user_id"))
    follower_counts = follower_sets.groupBy("set_id").agg(
        F.count("*").alias("followers")
    )
    # Artists with identical followers form a clique; a star gives the same component with fewer edges.
    eligible = follower_counts.filter(
        F.col("followers") >= AUDIENCE_SIMILARITY.min_shared
    )
    duplicate_pairs = materialize(
        find_identical_sets(follower_sets).join(eligible, "set_id", "left_semi")
    )
    edges = find_similar_sets(
        deduplicate_sets(follower_sets, duplicate_pairs), AUDIENCE_SIMILARITY
    )
    components = connected_components(edges.select("a", "b").union(duplicate_pairs))
    artists = follower_counts.join(
        components, F.col("set_id") == F.col("node"), "left"
    ).select(
        F.col("set_id").alias("artist_id"),
        "followers",
        F.coalesce("component", "set_id").alias("cluster_id"),
    )
    cluster_sizes = artists.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(artists, cluster_sizes, "cluster_id").select(
        *artists.columns, "cluster_size"
    )


def song_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions between consecutive songs (origin to target) within sessions.

    The origin is null for a session's first song and for self-transitions. Shared accounts can have
    very large sessions, so to avoid skew, plays are sorted within one-minute buckets and each
    bucket's first and last plays are then linked in a second pass.
    """
    distinct_plays = plays.select("session_id", "played_at", "song_id").distinct()
    minute_window = Window.partitionBy("session_id", "minute").orderBy(
        "played_at", "song_id"
    )
    bucketed = distinct_plays.withColumn(
        "minute", to_time_bucket("played_at", 60)
    ).withColumns(
        {
            "origin": F.lag("song_id").over(minute_window),
            "next": F.lead("song_id").over(minute_window),
        }
    )
    is_boundary = F.col("origin").isNull() | F.col("next").isNull()
    interior_minute = F.when(~is_boundary, F.col("minute"))
    boundary_window = Window.partitionBy("session_id", interior_minute).orderBy(
        "played_at", "song_id"
    )
    transitions = bucketed.withColumn(
        "origin", F.coalesce("origin", F.lag("song_id").over(boundary_window))
    )
    return transitions.groupBy(
        F.nullif(F.col("origin"), F.col("song_id")).alias("origin"),
        F.col("song_id").alias("target"),
    ).agg(F.count("*").alias("weight"))


def compute_song_pagerank(plays: DataFrame) -> DataFrame:
    """Compute PageRank over song transitions. Songs that sessions tend to reach score higher."""
    transitions = materialize(song_transitions(plays))
    edges = transitions.filter(F.col("origin").isNotNull())
    scores = page_rank(
        transitions.select(F.col("target").alias("node")).distinct(), edges
    )
    weights = union_all(
        edges.select(F.col(node_col).alias("node"), F.col("weight").alias(weight_col))
        for node_col, weight_col in (("target", "in_weight"), ("origin", "out_weight"))
    )
    weighted_degrees = weights.groupBy("node").agg(
        F.sum("in_weight").alias("in_weight"), F.sum("out_weight").alias("out_weight")
    )
    return (
        scores.join(weighted_degrees, "node", "left")
        .select(F.col("node").alias("song_id"), "in_weight", "out_weight", "score")
        .fillna(0)
    )
