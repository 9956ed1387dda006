"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every user."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import day_of, month_of
from tunemill.marts.activity import ACTIVE_PERIODS

# 2^14 HyperLogLog registers: at most 8 KiB a day, with a standard error of 0.8%.
USER_SKETCH_LG_K = 14

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error is at most 1/2000 of the group size.
PERCENTILE_ACCURACY = 2000

# With 8000 counters, a song's count error is below 0.05% of all plays. A 0.4% threshold
# therefore includes every song with at least 0.5% and none below 0.3%.
MIN_HIT_SHARE = 0.004
MAX_TRACKED_SONGS = 8000


def build_daily_user_sketches(plays: DataFrame) -> DataFrame:
    """Return each day's play count and a mergeable HyperLogLog sketch of its users."""
    return plays.groupBy(day_of("played_at").alias("activity_date")).agg(
        F.count("*").alias("plays"),
        F.hll_sketch_agg("user_id", USER_SKETCH_LG_K).alias("users"),
    )


def estimate_active_users(
    sketches: DataFrame, periods: Mapping[str, int] = ACTIVE_PERIODS
) -> DataFrame:
    """Estimate distinct users per trailing window using only `build_daily_user_sketches` output."""
    day_offset = F.col("age")
    day_offsets = F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("users")))
        ).alias(name)
        for name, days in periods.items()
    ]
    return (
        sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("activity_date", day_offset).alias("activity_date"))
        .agg(F.max(F.when(day_offset == 0, F.col("plays"))).alias("plays"), *estimates)
        .filter(F.col("plays").isNotNull())
    )


def estimate_listen_percentiles(plays: DataFrame) -> DataFrame:
    """Estimate play duration percentiles, in seconds, per month and genre."""
    estimates = F.percentile_approx(
        "duration_played", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        plays.filter(F.col("genre_id").isNotNull())
        .groupBy(month_of("played_at").alias("month_start"), "genre_id")
        .agg(F.count("*").alias("plays"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def estimate_monthly_hits(plays: DataFrame) -> DataFrame:
    """Find each month's heavy hitters by share of plays, using a frequent-items sketch."""
    max_candidates = 2 * int(1 / MIN_HIT_SHARE)
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("song_id"),
        F.lit(max_candidates),
        F.lit(MAX_TRACKED_SONGS),
    )
    monthly_stats = plays.groupBy(month_of("played_at").alias("month_start")).agg(
        F.count("*").alias("month_plays"), frequent_items.alias("frequent")
    )
    candidates = monthly_stats.select(
        "month_start",
        F.inline("frequent").alias("song_id", "estimated_plays"),
        "month_plays",
    )
    return candidates.filter(
        F.col("estimated_plays") >= MIN_HIT_SHARE * F.col("month_plays")
    )
