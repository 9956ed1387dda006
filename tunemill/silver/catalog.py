"""Cleaning rules for the music catalog, ads and playlists.

An export may contain several records per id, so each table is deduplicated. Foreign keys are not
enforced, because the tables are exported at slightly different times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero, fill_null
from tunemill.functions.text import lower_or_default, title_case, trimmed
from tunemill.operators.ranking import keep_first, keep_latest
from tunemill.silver.checks import (
    CleaningResult,
    positive_rules,
    not_blank_rules,
    non_negative_rules,
    not_null_rules,
    validate,
)


def clean_songs(raw: DataFrame) -> CleaningResult:
    """Keep the latest valid record per song. Title, artist, duration and file URL are required."""
    checked, accepted = validate(
        raw,
        positive_rules("song_id", "artist_id")
        | non_negative_rules("duration")
        | not_blank_rules("title", "file_url"),
    )
    songs = accepted.select(
        "song_id",
        *_trim_columns("title"),
        "artist_id",
        "album_id",
        "genre_id",
        F.col("duration").cast("long"),
        *_trim_columns("file_url", "cover_url", "lyrics"),
        count_or_zero("play_count").alias("play_count"),
        count_or_zero("like_count").alias("like_count"),
        title_case("mood").alias("mood"),
        lower_or_default("language", "en").alias("language"),
        fill_null("is_active", True).alias("is_active"),
        "release_date",
        "created_at",
        "updated_at",
    )
    return CleaningResult(checked, keep_latest(songs, ["song_id"], "updated_at"))


def clean_artists(raw: DataFrame) -> CleaningResult:
    """Keep the latest valid record per artist. Names are required but need not be unique."""
    checked, accepted = validate(
        raw, positive_rules("artist_id") | not_blank_rules("name")
    )
    artists = accepted.select(
        "artist_id",
        *_trim_columns("name", "bio", "image_url"),
        title_case("country").alias("country"),
        fill_null("is_active", True).alias("is_active"),
        "created_at",
        "updated_at",
    )
    return CleaningResult(checked, keep_latest(artists, ["artist_id"], "updated_at"))


def clean_albums(raw: DataFrame) -> CleaningResult:
    """Keep the latest valid record per album. Title and artist are required."""
    checked, accepted = validate(
        raw, positive_rules("album_id", "artist_id") | not_blank_rules("title")
    )
    albums = accepted.select(
        "album_id",
        *_trim_columns("title"),
        "artist_id",
        *_trim_columns("cover_url"),
        "release_date",
        count_or_zero("total_tracks").alias("total_tracks"),
        *_trim_columns("description"),
        fill_null("is_active", True).alias("is_active"),
        "created_at",
        "updated_at",
    )
    return CleaningResult(checked, keep_latest(albums, ["album_id"], "updated_at"))


def clean_genres(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Deduplicate genres by id and then by name, keeping the earliest record each time."""
    genre_id = F.coalesce(*(name for name in ("genre_id", "id") if name in raw.columns))
    checked, accepted = validate(
        raw, {"genre_id": genre_id > 0} | not_blank_rules("name")
    )
    genres = accepted.select(
        genre_id.alias("genre_id"),
        title_case("name").alias("name"),
        *_trim_columns("description"),
        fill_null("created_at", run_time).alias("created_at"),
    )
    first_per_id = keep_first(genres, ["genre_id"], ["created_at"])
    return CleaningResult(
        checked, keep_first(first_per_id, ["name"], ["created_at", "genre_id"])
    )


def clean_song_genres(raw: DataFrame) -> CleaningResult:
    """Keep the distinct valid (song_id, genre_id) pairs."""
    checked, accepted = validate(raw, positive_rules("song_id", "genre_id"))
    return CleaningResult(checked, accepted.select("song_id", "genre_id").distinct())


def clean_ads(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Keep the last created record per ad. A null created_at defaults to `run_time`."""
    checked, accepted = validate(
        raw, positive_rules("ad_id") | not_blank_rules("title")
    )
    ads = accepted.select(
        "ad_id",
        *_trim_columns("title", "sponsor"),
        fill_null("is_active", True).alias("is_active"),
        "start_date",
        "end_date",
        fill_null("created_at", run_time).alias("created_at"),
    )
    return CleaningResult(checked, keep_latest(ads, ["ad_id"], "created_at"))


def clean_playlists(raw: DataFrame) -> CleaningResult:
    """Keep the latest valid record per playlist, private by default. Totals are not recomputed."""
    checked, accepted = validate(
        raw, positive_rules("playlist_id", "user_id") | not_blank_rules("name")
    )
    playlists = accepted.select(
        "playlist_id",
        "user_id",
        *_trim_columns("name", "description", "cover_url"),
        fill_null("is_public", False).alias("is_public"),
        count_or_zero("total_songs").alias("total_songs"),
        count_or_zero("total_duration").alias("total_duration"),
        "created_at",
        "updated_at",
    )
    return CleaningResult(
        checked, keep_latest(playlists, ["playlist_id"], "updated_at")
    )


def clean_playlist_songs(raw: DataFrame, run_time: datetime) -> CleaningResult:
    """Keep the first record per id in file order, then the earliest added per (playlist, song)."""
    checked, accepted = validate(
        raw, positive_rules("playlist_id", "song_id") | not_null_rules("position")
    )
    file_order = [name for name in ("file_path", "record_no") if name in raw.columns]
    entries = accepted.select(
        "id",
        "playlist_id",
        "song_id",
        "position",
        fill_null("added_at", run_time).alias("added_at"),
        *file_order,
    )
    # Rows with a null id use the second pass's key and ordering, which avoids skew on the null key.
    fallback_playlist_id, fallback_song_id, fallback_added_at = (
        F.when(F.col("id").isNull(), F.col(name))
        for name in ("playlist_id", "song_id", "added_at")
    )
    first_per_id = keep_first(
        entries,
        ["id", fallback_playlist_id, fallback_song_id],
        [fallback_added_at, *file_order],
    )
    first_added = keep_first(
        first_per_id, ["playlist_id", "song_id"], ["added_at", *file_order]
    )
    return CleaningResult(checked, first_added.drop(*file_order))


def _trim_columns(*columns: str) -> list[Column]:
    return [trimmed(name).alias(name) for name in columns]
