"""CSV exports of song weights and user segments for song selection and audience targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero, assign_tier
from tunemill.operators.ranking import top_overall
from tunemill.sources.csv import read_csv, write_csv

# Maps each popularity tier's maximum rank to its weight. All other songs get TAIL_WEIGHT.
WEIGHT_TIERS = {50: 100.0, 200: 30.0, 500: 8.0, 800: 2.0}
TAIL_WEIGHT = 0.5
# Songs released in this year or later have their weight multiplied by the boost.
NEW_RELEASE_YEAR = 2025
NEW_RELEASE_BOOST = 1.2


def compute_song_weights(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each song's popularity weight. Only songs within the tiers need to be ranked."""
    play_counts = songs.join(
        plays.groupBy("song_id").count(), "song_id", "left"
    ).select("song_id", count_or_zero("count").alias("plays"))
    top_songs = top_overall(
        play_counts, [F.desc("plays"), "song_id"], max(WEIGHT_TIERS)
    )
    base_weight = assign_tier(F.col("rank"), WEIGHT_TIERS, TAIL_WEIGHT)
    boost = F.when(
        F.year("release_date") >= NEW_RELEASE_YEAR, NEW_RELEASE_BOOST
    ).otherwise(1.0)
    return songs.join(F.broadcast(top_songs), "song_id", "left").select(
        "song_id", (base_weight * boost).alias("hot_weight")
    )


def export_song_weights(songs: DataFrame, plays: DataFrame, path: str) -> None:
    write_csv(compute_song_weights(songs, plays), path)


def read_song_weights(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, "song_id bigint, hot_weight double")


def export_segments(segments: DataFrame, profiles: DataFrame, path: str) -> None:
    """Write members as CSV partitioned by segment, so each segment can be read separately."""
    members = segments.join(profiles, "user_id", "left").select(
        "user_id", "segment", "country"
    )
    write_csv(members, path, partition_by=["segment"])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    members = read_csv(spark, path, "user_id bigint, segment string, country string")
    return members.select("user_id", "segment", "country")
