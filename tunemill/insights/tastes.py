"""Per-user favourites and overall popularity rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero
from tunemill.functions.times import day_of
from tunemill.marts.recommendations import FAVOURITE_GENRES, hot_songs
from tunemill.operators.joins import lookup_join
from tunemill.operators.ranking import top_overall, top_per_group

# Maximum number of songs, genres and artists in a listener's profile.
FAVOURITE_LIMITS = {"song": 80, "genre": FAVOURITE_GENRES, "artist": 20}
TOP_FOLLOWED_LIMIT = 30


def get_user_favourites(
    plays: DataFrame, entity: str, limit: int | None = None
) -> DataFrame:
    """Return each user's most played songs, genres or artists, breaking ties by lowest id."""
    id_col = f"{entity}_id"
    rank_col = f"{entity}_rank"
    play_counts = (
        plays.filter(F.col(id_col).isNotNull())
        .groupBy("user_id", id_col)
        .agg(F.count("*").alias("plays"))
    )
    limit = FAVOURITE_LIMITS[entity] if limit is None else limit
    top_items = top_per_group(
        play_counts, ["user_id"], [F.desc("plays"), id_col], limit, rank_col
    )
    return top_items.select("user_id", rank_col, id_col, "plays")


def build_hot_song_lists(plays: DataFrame) -> DataFrame:
    """Group the most played songs overall into one ranked list per genre."""
    top_songs = hot_songs(
        plays.groupBy("song_id", "genre_id").agg(F.count("*").alias("song_plays"))
    )
    return top_songs.groupBy("genre_id").agg(
        F.sort_array(F.collect_list(F.struct("hot_rank", "song_id")))["song_id"].alias(
            "song_ids"
        ),
        F.count("*").cast("int").alias("song_count"),
        F.sum("song_plays").alias("plays"),
    )


def compute_plays_until_like(plays: DataFrame, likes: DataFrame) -> DataFrame:
    """Return each user's first play of each song, and the plays and days until they liked it."""
    join_keys = ["user_id", "song_id"]
    liked_at = F.col("liked_at")
    totals = (
        lookup_join(plays, likes.select(*join_keys, "liked_at"), join_keys)
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("plays"),
            F.min("played_at").alias("first_played_at"),
            F.min("liked_at").alias("liked_at"),
            F.sum((F.col("played_at") <= liked_at).cast("int")).alias(
                "plays_before_like"
            ),
        )
    )
    days_to_like = F.datediff(day_of("liked_at"), day_of("first_played_at"))
    return totals.withColumn("days_to_like", days_to_like)


def with_follower_counts(artists: DataFrame, follows: DataFrame) -> DataFrame:
    follower_counts = artists.join(
        follows.groupBy("artist_id").count(), "artist_id", "left"
    )
    return follower_counts.select(
        "artist_id", "name", count_or_zero("count").alias("followers")
    )


def get_most_followed_artists(
    artists: DataFrame, follows: DataFrame, limit: int = TOP_FOLLOWED_LIMIT
) -> DataFrame:
    follower_counts = with_follower_counts(artists, follows)
    top_artists = top_overall(
        follower_counts, [F.desc("followers"), "artist_id"], limit, "artist_rank"
    )
    return top_artists.select("artist_rank", *follower_counts.columns)
