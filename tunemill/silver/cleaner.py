"""Build a source's silver tables as lazily evaluated DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tunemill.days import ALL_DATES, DayRange
from tunemill.operators.frames import unchanged
from tunemill.parallel import memoize
from tunemill.silver import accounts, catalog, events
from tunemill.silver.checks import CleaningResult
from tunemill.silver.plays import check_plays, clean_plays, deduplicate_plays
from tunemill.sources.base import Source, get_latest_snapshot
from tunemill.sources.schemas import SNAPSHOT_DATE, SOURCE_TABLES
from tunemill.storage.scratch import materialize

_RULES = {
    "ad_impressions": events.clean_ad_impressions,
    "likes": events.clean_likes,
    "payments": events.clean_payments,
    "follows": events.clean_follows,
    "songs": catalog.clean_songs,
    "artists": catalog.clean_artists,
    "albums": catalog.clean_albums,
    "playlists": catalog.clean_playlists,
    "song_genres": catalog.clean_song_genres,
}
_RULES_WITH_RUN_TIME = {
    "users": accounts.clean_users,
    "user_profiles": accounts.clean_user_profiles,
    "subscriptions": accounts.clean_subscriptions,
    "genres": catalog.clean_genres,
    "ads": catalog.clean_ads,
    "playlist_songs": catalog.clean_playlist_songs,
}


class Cleaner:
    """Applies each table's cleaning rules to `source`. Null creation times become `run_time`."""

    _hold = staticmethod(unchanged)

    def __init__(self, source: Source, run_time: datetime):
        self.source = source
        self.run_time = run_time

    def raw(self, table_name: str, date_range: DayRange = ALL_DATES) -> DataFrame:
        return self.source.read(table_name, date_range)

    def clean(
        self, table_name: str, date_range: DayRange = ALL_DATES
    ) -> CleaningResult:
        raw = self.raw(table_name, date_range)
        if not SOURCE_TABLES[table_name].has_snapshots:
            return self.apply_rules(table_name, raw)
        cleaned = self.apply_rules(table_name, get_latest_snapshot(raw, SNAPSHOT_DATE))
        return CleaningResult(cleaned.checked, cleaned.rows.drop(SNAPSHOT_DATE))

    def read(self, table_name: str, date_range: DayRange = ALL_DATES) -> DataFrame:
        return self.clean(table_name, date_range).rows

    def plays(self, with_origin: bool = False) -> DataFrame:
        """Return cleaned plays without the expensive session_id and (by default) origin columns."""
        validated = check_plays(self.raw("play_history"), self.raw("songs"))
        return deduplicate_plays(validated.rows, with_origin)

    def snapshots(self, table_name: str) -> DataFrame:
        """Return all user or profile snapshots, each cleaned independently."""
        return self.apply_rules(table_name, self.raw(table_name)).rows

    def user_snapshots(self) -> DataFrame:
        """Return the cleaned users from every snapshot, with country and gender."""
        return accounts.with_profiles(
            self.snapshots("users"), self.snapshots("user_profiles")
        )

    def apply_rules(self, table_name: str, raw: DataFrame) -> CleaningResult:
        if table_name == "play_history":
            return clean_plays(raw, self.raw("songs"), self._hold)
        if table_name in _RULES_WITH_RUN_TIME:
            return _RULES_WITH_RUN_TIME[table_name](raw, self.run_time)
        return _RULES[table_name](raw)


class StagingCleaner(Cleaner):
    """A cleaner for multi-pass jobs that parses and validates each table only once."""

    _hold = staticmethod(materialize)

    def __init__(self, source: Source, run_time: datetime):
        super().__init__(source, run_time)
        self.delivery = memoize(source.deliver)

    def raw(self, table_name: str, date_range: DayRange = ALL_DATES) -> DataFrame:
        return self.delivery(table_name, date_range).rows
