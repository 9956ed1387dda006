"""Clean plays: validation, song lookup, completion metrics, deduplication and sessionization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.functions.numbers import round_to_four_decimals, all_positive
from tunemill.functions.text import lower_or_default, trimmed
from tunemill.functions.times import day_of, hour_of, weekday_of
from tunemill.operators.frames import unchanged
from tunemill.operators.joins import Key
from tunemill.operators.lookups import lookup_evenly, lookup_in_place
from tunemill.operators.ranking import keep_latest, top_per_group
from tunemill.operators.sessions import session_id, with_session_numbers
from tunemill.silver.checks import (
    REJECT_REASON,
    CleaningResult,
    UniqueConstraint,
    reject_reason_unless,
)

# Inclusive completion rate thresholds for completed and skipped plays. The flags reported by the
# player are unreliable, so they are recomputed.
COMPLETED_MIN_RATIO = 0.8
SKIPPED_MAX_RATIO = 0.3

INVALID_FIELDS = "invalid_fields"
SONG_LOOKUP_FAILED = "song_lookup_failed"
_ORIGIN_COLUMNS = ("source", "device_type")
PLAY_ORDER = ("user_id", "played_at", "song_id", "duration_played", *_ORIGIN_COLUMNS)

Materializer = Callable[[DataFrame], DataFrame]


class EmptySongCatalogError(ValueError):
    """An empty songs table would reject every play and suggests a failed upstream load."""


def require_songs(raw: DataFrame, raw_songs: DataFrame) -> None:
    if raw_songs.isEmpty() and not raw.isEmpty():
        raise EmptySongCatalogError(
            "The songs table is empty, so no play can be matched to its song"
        )


def play_key() -> Key:
    """Return the deduplication key: `play_id`, or user, song and timestamp if it is null."""
    fallback_key = F.struct("user_id", "song_id", "played_at")
    return ["play_id", F.when(F.col("play_id").isNull(), fallback_key)]


def check_plays(
    raw: DataFrame,
    raw_songs: DataFrame,
    materialize: Materializer = unchanged,
    evenly: bool = False,
) -> CleaningResult:
    """Validate plays and add their song's artist, genre and duration, without deduplicating.

    Songs are looked up in the raw catalog, so an invalid song title doesn't reject its plays.
    `materialize` can persist the joined rows, so that reusing the result doesn't repeat the join.
    The catalog is then materialized and broadcast; with `evenly`, only its hot keys are broadcast.
    """
    song_versions = raw_songs.select(
        "song_id", "duration", "artist_id", "genre_id", "updated_at"
    )
    songs = keep_latest(song_versions, ["song_id"], "updated_at").drop("updated_at")
    join_fn = lookup_evenly if evenly or materialize is unchanged else lookup_in_place
    joined_df = materialize(join_fn(raw, songs, "song_id"))
    is_valid = (
        all_positive("user_id", "song_id")
        & F.col("played_at").isNotNull()
        & (F.col("duration_played") >= 0)
    )
    has_song = F.col("duration") > 0
    reason = F.coalesce(
        reject_reason_unless(is_valid, INVALID_FIELDS),
        reject_reason_unless(has_song, SONG_LOOKUP_FAILED),
    )
    valid_df = joined_df.filter(is_valid & has_song).select(
        "play_id",
        "user_id",
        "song_id",
        "played_at",
        "duration_played",
        F.lower(trimmed("source")).alias("source"),
        lower_or_default("device_type", "web").alias("device_type"),
        "artist_id",
        "genre_id",
        "duration",
        day_of("played_at").alias(PROCESS_DATE),
    )
    return CleaningResult(
        joined_df.select(*raw.columns, reason.alias(REJECT_REASON)), valid_df
    )


def with_measures(plays: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add completion metrics, calendar columns and `extra_cols` to the rows from `check_plays`."""
    rate = round_to_four_decimals(
        F.least(F.col("duration_played") / F.col("duration"), F.lit(1.0))
    )
    return plays.select(
        "play_id",
        "user_id",
        "song_id",
        "played_at",
        F.col("duration_played").cast("long"),
        (rate >= COMPLETED_MIN_RATIO).alias("is_completed"),
        (rate <= SKIPPED_MAX_RATIO).alias("is_skipped"),
        "source",
        "device_type",
        "artist_id",
        "genre_id",
        F.col("duration").cast("long"),
        rate.alias("completion_rate"),
        hour_of("played_at").alias("hour_of_day"),
        weekday_of("played_at").alias("day_of_week"),
        PROCESS_DATE,
        *extra_cols,
    )


def deduplicate_plays(valid_df: DataFrame, with_origin: bool = True) -> DataFrame:
    """Deduplicate plays and add their measures.

    Source and device only break ties between otherwise equal rows. Reports that don't use them can
    set `with_origin=False` to get the same plays without reading, normalising and shuffling them.
    """
    excluded_cols = () if with_origin else _ORIGIN_COLUMNS
    order_by = [name for name in PLAY_ORDER if name not in excluded_cols]
    return with_measures(top_per_group(valid_df, play_key(), order_by, 1)).drop(
        *excluded_cols
    )


def clean_plays(
    raw: DataFrame, raw_songs: DataFrame, materialize: Materializer = unchanged
) -> CleaningResult:
    """Clean plays to one row per valid play, with song attributes, measures and a session ID."""
    validated = check_plays(raw, raw_songs, materialize)

    def sessionize(plays: DataFrame) -> DataFrame:
        # Rows dropped for a duplicate play_id still count as user activity for sessionization.
        return with_session_numbers(
            plays, validated.rows, stored=materialize is not unchanged
        )

    def add_derived_columns(plays: DataFrame) -> DataFrame:
        return with_measures(plays, session_id().alias("session_id"))

    return CleaningResult(
        validated.checked,
        validated.rows,
        [UniqueConstraint(play_key(), PLAY_ORDER)],
        sessionize,
        add_derived_columns,
    )
