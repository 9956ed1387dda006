"""Streaming jobs for play events."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.functions.numbers import all_positive
from tunemill.functions.times import day_of
from tunemill.gold.aggregates import is_listen
from tunemill.operators.frames import held_on_disk
from tunemill.operators.ranking import top_per_group
from tunemill.operators.sessions import half_hour_spans, merge_spans
from tunemill.operators.upserts import (
    append_distinct,
    refresh_changed_days,
    upsert_first,
)
from tunemill.silver.plays import (
    PLAY_ORDER,
    check_plays,
    play_key,
    require_songs,
    with_measures,
)
from tunemill.sources.base import Source
from tunemill.storage.lake import Lake
from tunemill.streaming.job import StreamJob

CHART_LENGTH = 10
CHART_WINDOW = "24 hours"
CHART_SLIDE = "6 hours"


class SilverPlays(StreamJob):
    """Cleans and deduplicates plays. A higher-ranked duplicate replaces the stored record."""

    name = "silver_plays"
    inputs = ("play_history",)

    def __init__(self, lake: Lake, catalog: Source):
        super().__init__(lake)
        self._catalog = catalog
        self.plays = self.table("plays")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        songs = self._catalog.read("songs")
        require_songs(batch_df, songs)
        # Materialize the cache so the lookup's concurrent scans don't each read the source files.
        batch_df.count()
        with ExitStack() as stack:
            validated = check_plays(
                batch_df,
                songs,
                lambda df: stack.enter_context(held_on_disk(df)),
                evenly=True,
            )
            self.lake.quarantine(self.name).set_aside(
                validated.rejected, f"batch_{batch_id}"
            )
            upsert_first(
                self.plays, with_measures(validated.rows), play_key(), PLAY_ORDER
            )

    def result(self) -> DataFrame:
        return self.plays.read().drop(PROCESS_DATE)


class TrendingSongs(StreamJob):
    """Ranks the top ten songs by listen count in each sliding 24-hour window."""

    name = "trending_songs"
    inputs = ("play_history",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.listens = self.table("listens")
        self.charts = self.table("charts")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return _select_play_events(plays, is_listen())

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        append_distinct(self.listens, batch_df)
        # Windows are partitioned by start date and can extend into the next day.
        refresh_changed_days(
            self.charts, self.listens, window_charts, reads_days=(0, 1)
        )

    def result(self) -> DataFrame:
        return self.charts.read().drop(PROCESS_DATE)


class ListeningSessions(StreamJob):
    """Sessionizes plays. A late-arriving play can start, extend or merge sessions.

    Stored sessions are split at midnight, so a late play only affects its own date partition.
    The partial sessions are merged on read.
    """

    name = "listening_sessions"
    inputs = ("play_history",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.plays = self.table("plays")
        self.parts = self.table("session_parts")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return _select_play_events(plays, F.col("duration_played") >= 0)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        append_distinct(self.plays, batch_df)
        refresh_changed_days(self.parts, self.plays, sessions_within_days)

    def result(self) -> DataFrame:
        return merge_spans(
            self.parts.read(), ["user_id"], F.sum("plays").alias("plays")
        )


def window_charts(listens: DataFrame) -> DataFrame:
    counts = listens.groupBy(
        F.window("played_at", CHART_WINDOW, CHART_SLIDE), "song_id"
    ).count()
    counts = counts.select(
        F.col("window.start").alias("window_start"),
        "song_id",
        F.col("count").alias("plays"),
    )
    order_by = [F.desc("plays"), "song_id"]
    return top_per_group(
        counts, ["window_start"], order_by, CHART_LENGTH, "song_rank"
    ).select(
        "window_start",
        "song_rank",
        "song_id",
        "plays",
        day_of("window_start").alias(PROCESS_DATE),
    )


def sessions_within_days(plays: DataFrame) -> DataFrame:
    spans = half_hour_spans(plays, F.count("*").alias("plays"))
    spans = spans.withColumn(PROCESS_DATE, day_of("session_start"))
    return merge_spans(spans, ["user_id", PROCESS_DATE], F.sum("plays").alias("plays"))


def _select_play_events(plays: DataFrame, duration_filter: Column) -> DataFrame:
    """Select the deduplication key (user, song, timestamp) and date of each valid play."""
    is_valid = (
        all_positive("user_id", "song_id")
        & F.col("played_at").isNotNull()
        & duration_filter
    )
    return plays.filter(is_valid).select(
        "user_id", "song_id", "played_at", day_of("played_at").alias(PROCESS_DATE)
    )
