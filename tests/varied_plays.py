"""Synthetic silver plays with enough variation for meaningful shuffle size comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE, utc
from tunemill.functions.times import SECONDS_PER_DAY, day_of
from tunemill.silver.plays import with_measures
from tunemill.storage.lake import Lake


def write_varied_plays(
    lake: Lake, num_plays: int = 30_000, num_users: int = 3000
) -> DataFrame:
    def pseudo_random_int(max_value: int, seed: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), max_value) + 1

    song_id = pseudo_random_int(200, "song")
    played_at = F.timestamp_seconds(
        int(utc("2025-02-01").timestamp())
        + pseudo_random_int(2 * SECONDS_PER_DAY, "at")
    )
    columns = {
        "play_id": F.col("id"),
        "user_id": pseudo_random_int(num_users, "user"),
        "song_id": song_id,
        "played_at": played_at,
        "duration_played": pseudo_random_int(300, "heard"),
        "source": F.element_at(
            F.lit(["home", "radio"]), pseudo_random_int(2, "source").cast("int")
        ),
        "device_type": F.lit("web"),
        "artist_id": song_id % 50 + 1,
        "genre_id": song_id % 7 + 1,
        "duration": song_id + 100,
        PROCESS_DATE: day_of(played_at),
    }
    table = lake.silver("play_history")
    table.replace(with_measures(lake.spark.range(num_plays).withColumns(columns)))
    return table.read()
