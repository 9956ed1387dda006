"""Entry points that run each report, maintenance job and export against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import read_plays, open_silver
from tunemill.insights import (
    audiences,
    exports,
    networks,
    rosters,
    sketches,
    subscriptions,
    tastes,
    upkeep,
)
from tunemill.marts.rollups import with_rollup_columns
from tunemill.operators.joins import lookup_join
from tunemill.storage.lake import Lake
from tunemill.storage.table import Table
from tunemill.warehouse.dimensions import build_user_history


def user_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 80 most played songs."""
    return tastes.get_user_favourites(read_plays(spark, data_dir), "song")


def user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's three most played genres."""
    return tastes.get_user_favourites(read_plays(spark, data_dir), "genre")


def user_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 20 most played artists."""
    return tastes.get_user_favourites(read_plays(spark, data_dir), "artist")


def hot_songs_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most played songs, grouped into one ranked list per genre."""
    return tastes.build_hot_song_lists(read_plays(spark, data_dir))


def first_play_to_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first play of each song, and the plays and days until they liked it."""
    silver = open_silver(spark, data_dir)
    return tastes.compute_plays_until_like(silver.plays(), silver.read("likes"))


def top_followed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most followed artists."""
    silver = open_silver(spark, data_dir)
    return tastes.get_most_followed_artists(
        silver.read("artists"), silver.read("follows")
    )


def artist_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's tier (A to D, by follower rank) and album count."""
    silver = open_silver(spark, data_dir)
    return rosters.assign_artist_tiers(
        *map(silver.read, ("artists", "follows", "albums"))
    )


def genre_song_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's songs by release date, newest first."""
    silver = open_silver(spark, data_dir)
    return rosters.build_genre_song_lists(silver.read("songs"), silver.read("genres"))


def plan_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign active regular users to the ads or billing audience by plan."""
    return rosters.build_plan_audiences(open_silver(spark, data_dir).read("users"))


def update_song_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return each song's stored play and like counts, flagging changed rows."""
    silver = open_silver(spark, data_dir)
    songs = _write_temp_table(silver.read("songs"), "songs")
    before = songs.read()
    upkeep.recount_songs(songs, silver.plays(), silver.read("likes"))
    return upkeep.flag_changed_rows(
        before, songs.read(), "song_id", upkeep.SONG_COUNTER_COLUMNS
    )


def update_playlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return each playlist's stored song count and duration, flagging changed rows."""
    silver = open_silver(spark, data_dir)
    playlists = _write_temp_table(silver.read("playlists"), "playlists")
    before = playlists.read()
    upkeep.retotal_playlists(
        playlists, silver.read("playlist_songs"), silver.read("songs")
    )
    return upkeep.flag_changed_rows(
        before, playlists.read(), "playlist_id", upkeep.PLAYLIST_TOTAL_COLUMNS
    )


def merge_song_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each song's main genre if missing and return all song-genre mappings."""
    silver = open_silver(spark, data_dir)
    song_genres = _write_temp_table(silver.read("song_genres"), "song_genres")
    genres = silver.read("genres")
    before = song_genres.read().withColumn("existed", F.lit(True))
    upkeep.link_main_genres(song_genres, silver.read("songs"), genres)
    after = song_genres.read().join(before, upkeep.SONG_GENRE_KEY, "left")
    genre_names = genres.select("genre_id", F.col("name").alias("genre_name"))
    return lookup_join(after, genre_names, "genre_id").select(
        *upkeep.SONG_GENRE_KEY,
        "genre_name",
        F.col("existed").isNull().alias("inserted"),
    )


def song_weights_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each song's popularity weight as CSV and read it back."""
    silver = open_silver(spark, data_dir)
    export_path = Lake.temporary(spark).path("song_weights")
    exports.export_song_weights(silver.read("songs"), silver.plays(), export_path)
    return exports.read_song_weights(spark, export_path)


def plays_by_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by month and by the user's plan and country as of the play date."""
    silver = open_silver(spark, data_dir)
    return audiences.aggregate_plays_by_plan(
        silver.plays(), build_user_history(silver.user_snapshots())
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listener retention for each sign-up month cohort."""
    silver = open_silver(spark, data_dir)
    return audiences.compute_cohort_retention(
        silver.plays(), build_user_history(silver.user_snapshots())
    )


def ad_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's reach, frequency, clicks, and off-schedule or premium-user impressions."""
    silver = open_silver(spark, data_dir)
    user_history = build_user_history(silver.user_snapshots())
    return audiences.build_campaign_report(
        silver.read("ads"), silver.read("ad_impressions"), user_history
    )


def payment_subscription_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each successful payment created a subscription of the expected duration."""
    silver = open_silver(spark, data_dir)
    return subscriptions.reconcile_payments(
        silver.read("payments"), silver.read("subscriptions")
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's continuous subscription periods."""
    return subscriptions.merge_subscription_periods(
        open_silver(spark, data_dir).read("subscriptions")
    )


def songs_listed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's top ten related songs by playlist co-occurrence."""
    silver = open_silver(spark, data_dir)
    return networks.find_related_songs(
        silver.read("playlist_songs"), silver.read("playlists")
    )


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs with similar song sets. All pairs are verified; about 1% are missed."""
    return networks.similar_listeners(read_plays(spark, data_dir))


def artist_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists by shared followers."""
    return networks.cluster_artists_by_audience(
        open_silver(spark, data_dir).read("follows")
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song transitions within listening sessions."""
    return networks.compute_song_pagerank(
        open_silver(spark, data_dir).read("play_history")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    daily_sketches = _write_temp_table(
        sketches.build_daily_user_sketches(read_plays(spark, data_dir)), "daily_users"
    )
    return sketches.estimate_active_users(daily_sketches.read())


def approx_listen_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration percentiles per month and genre."""
    return sketches.estimate_listen_percentiles(read_plays(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter songs with estimated play counts."""
    return sketches.estimate_monthly_hits(read_plays(spark, data_dir))


def _write_temp_table(df: DataFrame, name: str) -> Table:
    table = Lake.temporary(df.sparkSession).table(name)
    table.replace(df)
    return table
