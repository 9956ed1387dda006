"""Artist, song and account lists for the promotion, playlist and billing teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero, assign_tier
from tunemill.insights.tastes import with_follower_counts
from tunemill.operators.joins import lookup_join
from tunemill.operators.ordered import ranked
from tunemill.operators.ranking import top_overall

# Maps each artist tier's maximum rank to its label. All other artists get LOWEST_TIER.
ARTIST_TIERS = {10: "A", 30: "B", 60: "C"}
LOWEST_TIER = "D"


def assign_artist_tiers(
    artists: DataFrame, follows: DataFrame, albums: DataFrame
) -> DataFrame:
    """Assign tiers by follower rank. Only artists above the lowest tier need to be ranked."""
    follower_counts = with_follower_counts(artists, follows)
    top_artists = top_overall(
        follower_counts, [F.desc("followers"), "artist_id"], max(ARTIST_TIERS)
    )
    return (
        follower_counts.join(
            F.broadcast(top_artists.select("artist_id", "rank")), "artist_id", "left"
        )
        .join(albums.groupBy("artist_id").count(), "artist_id", "left")
        .select(
            *follower_counts.columns,
            count_or_zero("count").alias("albums"),
            assign_tier(F.col("rank"), ARTIST_TIERS, LOWEST_TIER).alias("tier"),
        )
    )


def build_genre_song_lists(songs: DataFrame, genres: DataFrame) -> DataFrame:
    """Rank each known genre's songs newest first, as rows because a genre is too big for an array."""
    genre_names = genres.select("genre_id", F.col("name").alias("genre_name"))
    genre_songs = lookup_join(songs, genre_names, "genre_id", "inner")
    genre_songs = genre_songs.select("genre_name", "song_id", "release_date")
    return ranked(
        genre_songs,
        ["genre_name"],
        [F.desc_nulls_last("release_date"), "song_id"],
        "place",
    )


def build_plan_audiences(users: DataFrame) -> DataFrame:
    """Assign active free users to ads and premium users to billing, excluding staff and creators.

    The email's MD5 hash is the match key for mailing tools. It does not anonymise users.
    """
    plan = F.col("plan")
    audience = F.when(plan == "free", "ads").when(plan == "premium", "billing")
    eligible_users = users.filter((F.col("role") == "user") & F.col("is_active"))
    return eligible_users.filter(audience.isNotNull()).select(
        "user_id", audience.alias("audience"), F.md5("email").alias("email_md5")
    )
