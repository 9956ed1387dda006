"""Maintenance jobs that recompute catalog values derived from other tables.

Each job is idempotent and returns the number of rows written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero
from tunemill.operators.joins import lookup_join
from tunemill.storage.table import Table

SONG_COUNTER_COLUMNS = ("play_count", "like_count")
PLAYLIST_TOTAL_COLUMNS = ("total_songs", "total_duration")
SONG_GENRE_KEY = ["song_id", "genre_id"]


def recount_songs(songs: Table, plays: DataFrame, likes: DataFrame) -> int:
    """Recompute each song's play and like counts. A counter with no events is left unchanged."""
    songs_df = songs.read()
    for counter_col, events in zip(SONG_COUNTER_COLUMNS, (plays, likes)):
        with_counts = songs_df.join(
            events.groupBy("song_id").count(), "song_id", "left"
        )
        songs_df = with_counts.withColumn(
            counter_col, F.coalesce("count", counter_col)
        ).select(songs_df.columns)
    return songs.replace(songs_df)


def retotal_playlists(playlists: Table, entries: DataFrame, songs: DataFrame) -> int:
    """Recompute each playlist's entry count and total duration. Unknown songs add no duration."""
    totals = (
        lookup_join(entries, songs.select("song_id", "duration"), "song_id")
        .groupBy("playlist_id")
        .agg(F.count("*").alias("entries"), F.sum("duration").alias("seconds"))
    )
    playlists_df = playlists.read()
    updated = playlists_df.join(totals, "playlist_id", "left").withColumns(
        {
            "total_songs": count_or_zero("entries"),
            "total_duration": count_or_zero("seconds"),
        }
    )
    return playlists.replace(updated.select(playlists_df.columns))


def link_main_genres(links: Table, songs: DataFrame, genres: DataFrame) -> int:
    """Insert missing mappings from songs to their main genre, skipping unknown genres."""
    candidates = lookup_join(
        songs.select(SONG_GENRE_KEY), genres.select("genre_id"), "genre_id", "left_semi"
    )
    candidates = candidates.select(SONG_GENRE_KEY)
    return links.append(
        candidates.join(
            links.read_or_empty(candidates.schema), SONG_GENRE_KEY, "left_anti"
        )
    )


def flag_changed_rows(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `key` and `columns` from `after`, flagging rows that differ from `before`."""
    old_values = before.select(key, F.struct(*columns).alias("old"))
    has_changed = ~F.struct(*columns).eqNullSafe(F.col("old"))
    return after.join(old_values, key, "left").select(
        key, *columns, has_changed.alias("changed")
    )
