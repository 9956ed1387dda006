"""Per-listener play aggregates shared by several marts.

Most marts take rows of measures that represent one or more plays. `with_rollup_columns` converts
each play to that format without a shuffle, and `build_rollup` pre-aggregates those rows. A mart
gets the same result from either input, as long as it has the columns that the mart uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import BASIS_POINTS
from tunemill.functions.times import day_of, month_of

ROLLUPS = {
    "listener_days": ("user_id", "day", "month_start"),
    "listener_songs": ("user_id", "song_id", "artist_id", "genre_id", "month_start"),
    "listener_habits": ("user_id", "day_of_week", "hour_of_day", "source"),
}
_SUM_COLUMNS = ("plays", "total_duration", "completion_points", "completed", "skipped")
# A refresh persists the rollups to disk, so each has only the measures that its marts need.
_MEASURES = {
    "listener_days": {
        "plays": F.sum,
        "first_played_at": F.min,
        "last_played_at": F.max,
    },
    "listener_songs": dict.fromkeys(_SUM_COLUMNS, F.sum),
    "listener_habits": {"plays": F.sum},
}


def with_rollup_columns(plays: DataFrame) -> DataFrame:
    return plays.withColumns(
        {
            "day": day_of("played_at"),
            "month_start": month_of("played_at"),
            "plays": F.lit(1).cast("long"),
            "total_duration": F.col("duration_played"),
            # Sum rates as integers so that the mean is deterministic across runs.
            "completion_points": F.rint(F.col("completion_rate") * BASIS_POINTS).cast(
                "long"
            ),
            "completed": F.col("is_completed").cast("long"),
            "skipped": F.col("is_skipped").cast("long"),
            "first_played_at": F.col("played_at"),
            "last_played_at": F.col("played_at"),
        }
    )


def build_rollup(plays: DataFrame, name: str) -> DataFrame:
    """Aggregate plays by the grouping columns in `ROLLUPS[name]`."""
    grouped = with_rollup_columns(plays).groupBy(*ROLLUPS[name])
    return grouped.agg(
        *(agg_fn(column).alias(column) for column, agg_fn in _MEASURES[name].items())
    )
