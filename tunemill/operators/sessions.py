"""Sessionization: a session is a sequence of one user's plays with no gap over thirty minutes.

Two plays in the same half-hour bucket always share a session. Plays are therefore pre-aggregated
to one span per user and bucket, and only the spans are sorted. However active an account is, its
window partition has at most 48 rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.times import (
    MICROS_PER_SECOND,
    to_date_key,
    day_of,
    micros_between,
    to_time_bucket,
)
from tunemill.operators.frames import union_all
from tunemill.operators.sieves import split_by_bloom_filter
from tunemill.storage.scratch import materialize

GAP_SECONDS = 30 * 60


def half_hour_spans(
    plays: DataFrame, *measures: Column, within: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the first and last play time, plus any `measures`, per user and half-hour bucket.

    `within` adds grouping columns for longer periods that contain the bucket, such as its day.
    """
    return plays.groupBy(
        "user_id", *within, to_time_bucket("played_at", GAP_SECONDS).alias("slot")
    ).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        *measures,
    )


def assign_session_numbers(spans: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add `session_no` to non-overlapping spans, starting at 1 and incrementing after each gap."""
    window = Window.partitionBy(*group_by).orderBy("session_start")
    gap_micros = micros_between(F.lag("session_end").over(window), "session_start")
    flagged = spans.withColumn(
        "_after_gap", gap_micros > GAP_SECONDS * MICROS_PER_SECOND
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_count = F.count_if("_after_gap").over(cumulative_window)
    return flagged.withColumn("session_no", gap_count + 1).drop("_after_gap")


def merge_spans(
    spans: DataFrame, group_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Merge spans into sessions. The output rows are also spans, so they can be merged again."""
    sessions = assign_session_numbers(spans, group_by).groupBy(*group_by, "session_no")
    return sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *measures,
    ).drop("session_no")


def session_id() -> Column:
    """Build the session id u<user>_<yyyyMMdd>_s<n> for the output of `with_session_numbers`."""
    date_key = to_date_key(day_of("played_at"))
    return F.concat(
        F.lit("u"), "user_id", F.lit("_"), date_key, F.lit("_s"), "session_no"
    )


def with_session_numbers(
    plays: DataFrame, activity: DataFrame, stored: bool = False
) -> DataFrame:
    """Add `session_no` to `plays`, restarting the numbering on each UTC day.

    Gaps are measured in `activity`, which must include every play. Set `stored` if `plays` is
    materialized and cheap to scan twice, to avoid shuffling plays in a day's first session.
    """
    day = day_of("played_at")
    # A single shuffle of user ids and timestamps serves both the span aggregation and the window.
    play_times = activity.select("user_id", "played_at").repartition("user_id", day)
    spans = half_hour_spans(play_times, within=[day.alias("day")])
    # Most plays are in their day's first session, so only later sessions need a lookup.
    later_sessions = assign_session_numbers(spans, ["user_id", "day"]).filter(
        F.col("session_no") > 1
    )
    bucketed_plays = plays.withColumn("slot", to_time_bucket("played_at", GAP_SECONDS))
    join_key = ["user_id", "slot"]
    if stored:
        later_sessions = materialize(later_sessions.select(*join_key, "session_no"))
        candidates, first_session_plays = split_by_bloom_filter(
            bucketed_plays, join_key, later_sessions.select(join_key)
        )
        labelled = union_all(
            [candidates.join(later_sessions, join_key, "left"), first_session_plays]
        )
    else:
        labelled = bucketed_plays.join(later_sessions, join_key, "left")
    return labelled.select(
        *plays.columns, F.coalesce("session_no", F.lit(1)).alias("session_no")
    )
