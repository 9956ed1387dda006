"""Measure the late-arriving events a watermark misses, and restate aggregates to include them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.functions.times import SECONDS_PER_HOUR, day_of, add_seconds, start_of_day
from tunemill.gold.aggregates import AGGREGATES
from tunemill.operators.frames import union_all
from tunemill.operators.upserts import refresh_changed_days, upsert_first
from tunemill.silver.plays import PLAY_ORDER, check_plays, play_key, with_measures
from tunemill.sources.schemas import SOURCE_TABLES
from tunemill.storage.lake import Lake

LOOKBACK_HOURS = 72


def missed_by_daily_extraction(
    events: Mapping[str, DataFrame], lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Count the due, missed and recoverable rows for each raw table and midnight run.

    A row is due in the first run at or after its event time, and missed if it arrives after that
    run. Later runs only pick it up with a lookback window, so it counts as recoverable if it
    arrives within `lookback_hours` of the run that missed it.
    """
    event_times = union_all(
        df.select(
            F.lit(table_name).alias("source_table"),
            F.col(SOURCE_TABLES[table_name].event_time).alias("event_time"),
            "arrived_at",
        )
        for table_name, df in events.items()
    ).filter(F.col("event_time").isNotNull())
    event_day = day_of("event_time")
    arrived_at = F.col("arrived_at")
    run_date = F.date_add(
        event_day, (F.col("event_time") > start_of_day(event_day)).cast("int")
    )
    is_missed = arrived_at > start_of_day("run_date")
    in_lookback = arrived_at <= add_seconds(
        start_of_day("run_date"), lookback_hours * SECONDS_PER_HOUR
    )
    return (
        event_times.withColumn("run_date", run_date)
        .groupBy("source_table", "run_date")
        .agg(
            F.count("*").alias("rows_due"),
            F.count_if(is_missed).alias("rows_missed"),
            F.count_if(is_missed & in_lookback).alias("rows_recoverable"),
            F.max(F.when(is_missed, arrived_at)).alias("last_arrival"),
        )
    )


class RestatedAggregate:
    """A gold aggregate of plays that stays correct regardless of how late the plays arrive.

    The cleaned plays are stored alongside it, because a late row can supersede one with the same
    play_id on another day, and because distinct listener counts cannot be updated from totals.
    """

    def __init__(self, lake: Lake, name: str):
        self._compute = AGGREGATES[name].compute
        self._plays = lake.table("restated/plays", PROCESS_DATE)
        self.table = lake.table(f"restated/{name}", PROCESS_DATE)

    def take_in(self, raw_plays: DataFrame, raw_songs: DataFrame) -> set[date]:
        """Upsert a batch of plays, refresh the aggregate and return the recomputed dates."""
        plays = with_measures(check_plays(raw_plays, raw_songs).rows)
        upsert_first(self._plays, plays, play_key(), PLAY_ORDER)
        return refresh_changed_days(self.table, self._plays, self._compute)
