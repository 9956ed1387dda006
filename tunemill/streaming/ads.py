"""Streaming job for ad impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunemill.gold.aggregates import daily_ad_stats
from tunemill.operators.upserts import refresh_changed_days, upsert_first
from tunemill.silver.events import (
    IMPRESSION_KEY,
    IMPRESSION_ORDER,
    clean_ad_impressions,
)
from tunemill.storage.lake import Lake
from tunemill.streaming.job import StreamJob


class DailyAdStats(StreamJob):
    """Incrementally maintains the gold table of daily ad metrics.

    A late-arriving row can move an impression to another date or ad; both dates are recomputed.
    """

    name = "daily_ad_stats"
    inputs = ("ad_impressions",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.impressions = self.table("impressions")
        self.stats = self.table("stats")

    def prepare(self, impressions: DataFrame) -> DataFrame:
        return clean_ad_impressions(impressions).candidates

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_first(self.impressions, batch_df, IMPRESSION_KEY, IMPRESSION_ORDER)
        refresh_changed_days(self.stats, self.impressions, daily_ad_stats)

    def result(self) -> DataFrame:
        return self.stats.read()
