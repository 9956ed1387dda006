"""Queries that clean a data folder, write each silver table and its quarantine, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import RUN_TIME, open_silver, open_source
from tunemill.days import ALL_DATES, PROCESS_DATE
from tunemill.functions.times import day_of
from tunemill.operators.frames import union_all
from tunemill.silver.changes import snapshot_changes
from tunemill.silver.checks import REJECT_REASON
from tunemill.silver.cleaner import StagingCleaner
from tunemill.silver.store import SilverStore
from tunemill.sources.schemas import SOURCE_TABLES
from tunemill.storage.lake import Lake


def silver_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid play, with song attributes, completion metrics and a session ID."""
    return _read_published_table(spark, data_dir, "play_history")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid payment, with default currency and status filled in."""
    return _read_published_table(spark, data_dir, "payments")


def silver_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first like per user and song."""
    return _read_published_table(spark, data_dir, "likes")


def silver_ad_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid ad impression."""
    return _read_published_table(spark, data_dir, "ad_impressions")


def silver_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first follow per user and artist across all landed files."""
    return _read_published_table(spark, data_dir, "follows")


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's users, unique by ID and by email, without password hashes."""
    return _read_published_table(spark, data_dir, "users")


def silver_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user from the latest snapshot."""
    return _read_published_table(spark, data_dir, "user_profiles")


def silver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each subscription in the latest landed snapshot."""
    return _read_published_table(spark, data_dir, "subscriptions")


def silver_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each song."""
    return _read_published_table(spark, data_dir, "songs")


def silver_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each artist."""
    return _read_published_table(spark, data_dir, "artists")


def silver_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each album."""
    return _read_published_table(spark, data_dir, "albums")


def silver_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres, deduplicated by ID and by name."""
    return _read_published_table(spark, data_dir, "genres")


def silver_song_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct song-to-genre links in the latest landed snapshot."""
    return _read_published_table(spark, data_dir, "song_genres")


def silver_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each ad."""
    return _read_published_table(spark, data_dir, "ads")


def silver_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each playlist in the latest landed snapshot."""
    return _read_published_table(spark, data_dir, "playlists")


def silver_playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest entry per playlist and song in the latest landed snapshot."""
    return _read_published_table(spark, data_dir, "playlist_songs")


def rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the plays that fail validation or the song lookup, and read them back."""
    quarantine = Lake.temporary(spark).quarantine("play_history")
    rejected_df = open_silver(spark, data_dir).clean("play_history").rejected
    quarantine.replace_days(rejected_df, day_of("played_at"), ALL_DATES)
    return quarantine.read_or_empty(rejected_df.schema).select(rejected_df.columns)


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by table and reason across all sixteen source tables."""
    silver = open_silver(spark, data_dir)
    rejected_df = union_all(
        silver.clean(name).rejected.select(
            F.lit(name).alias("table_name"), REJECT_REASON
        )
        for name in SOURCE_TABLES
    )
    return rejected_df.groupBy("table_name", REJECT_REASON).agg(
        F.count("*").alias("rows_rejected")
    )


def catalog_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts, subscriptions, playlists and genre links changed in each snapshot."""
    return snapshot_changes(open_silver(spark, data_dir))


def _read_published_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = SilverStore(Lake.temporary(spark))
    store.publish(StagingCleaner(open_source(spark, data_dir), RUN_TIME), name)
    return store.read(name).drop(PROCESS_DATE)
