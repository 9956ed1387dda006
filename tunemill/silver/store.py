"""Write silver tables and their quarantine to the lake, and read them back."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.days import ALL_DATES, DayRange
from tunemill.functions.times import day_of
from tunemill.operators.upserts import deduplicate_against_table
from tunemill.parallel import parallel_map
from tunemill.silver.checks import REJECT_REASON, CleaningResult
from tunemill.silver.cleaner import Cleaner, StagingCleaner
from tunemill.silver.plays import require_songs
from tunemill.sources.base import EmptySource
from tunemill.sources.schemas import SNAPSHOT_DATE, SOURCE_TABLES, SourceTable
from tunemill.storage.audit import Outcome
from tunemill.storage.lake import USER_SNAPSHOTS, Lake
from tunemill.storage.scratch import materialize
from tunemill.storage.state import FIRST_WATERMARK

UNREADABLE_FILE = "unreadable_file"
_RAW_DAYS = "raw_days"


class SilverStore:
    """The lake's silver layer. A table that was never written reads as empty."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._empty = Cleaner(EmptySource(lake.spark), FIRST_WATERMARK)

    def read(self, name: str, date_range: DayRange = ALL_DATES) -> DataFrame:
        table = self.lake.silver(name)
        return table.read(date_range) if table.exists() else self._empty.read(name)

    def user_snapshots(self) -> DataFrame:
        table = self.lake.silver(USER_SNAPSHOTS)
        return table.read() if table.exists() else self._empty.user_snapshots()

    def raw_days(self, names: Iterable[str]) -> DayRange | None:
        """Return the event or snapshot date range of the tables' input, including rejected rows."""
        dates = [
            day
            for name in names
            for day in self.lake.silver(name).notes().get(_RAW_DAYS, [])
        ]
        return DayRange.spanning(map(date.fromisoformat, dates))

    def publish(
        self, cleaner: StagingCleaner, name: str, date_range: DayRange = ALL_DATES
    ) -> Outcome:
        """Clean a table and overwrite `date_range` for events, or the whole table for catalogs.

        Its quarantine is overwritten the same way. Stored events take precedence over duplicates,
        so reruns on the same input are idempotent. Empty input leaves the stored table unchanged.
        """
        source_table = SOURCE_TABLES[name]
        target_table = self.lake.silver(name)
        date_range = date_range if source_table.event_time else ALL_DATES
        raw, unreadable_files = cleaner.delivery(name, date_range)
        if name == "play_history":
            require_songs(raw, cleaner.raw("songs"))
        if unreadable_files is not None:
            # Events can arrive arbitrarily late, so all files from the start date on were read.
            self.lake.quarantine(f"{name}_files").replace_days(
                as_rejected(unreadable_files),
                day_of("extracted_at"),
                DayRange(first=date_range.first),
            )

        cleaned = cleaner.clean(name, date_range)
        raw_date = _raw_day(source_table)
        partition_date = (
            day_of(source_table.filing_time(raw))
            if source_table.event_time
            else raw_date
        )

        def write_quarantine() -> int:
            return self.lake.quarantine(name).replace_days(
                cleaned.rejected, partition_date, date_range
            )

        def write_silver() -> Outcome:
            stats_df = cleaned.checked.agg(
                F.count("*"), F.min(raw_date), F.max(raw_date)
            )
            rows_in, *date_bounds = stats_df.first()
            if not rows_in:
                return Outcome(status="skipped", message="No input rows")
            dates = sorted(
                {
                    *target_table.notes().get(_RAW_DAYS, []),
                    *map(str, filter(None, date_bounds)),
                }
            )
            rows_out = target_table.replace(
                cleaned.finish(self._first_events(name, cleaned, date_range)),
                date_range if source_table.event_time else None,
                {_RAW_DAYS: dates[:1] + dates[-1:]},
                cleaned.derive,
            )
            return Outcome(rows_in, rows_out)

        outcome, rejected_count = parallel_map(
            self.lake.spark, call, [write_silver, write_quarantine]
        )
        return outcome._replace(rows_error=rejected_count)

    def publish_user_snapshots(self, cleaner: Cleaner) -> Outcome:
        """Write the source's user snapshots for the user dimension, retaining earlier ones."""
        table = self.lake.silver(USER_SNAPSHOTS)
        raw = cleaner.raw("users")
        counts_by_date = dict(raw.groupBy(SNAPSHOT_DATE).count().collect())
        return Outcome(
            sum(counts_by_date.values()),
            table.replace(cleaner.user_snapshots(), counts_by_date),
        )

    def _first_events(
        self, name: str, cleaned: CleaningResult, date_range: DayRange
    ) -> DataFrame:
        """Deduplicate the candidates within the batch and against stored rows.

        With two unique constraints, the result of the first pass is also stored, so an event
        dropped in the second pass still blocks later events with the same ID.
        """
        df = cleaned.candidates
        constraints = cleaned.uniques
        if len(constraints) > 1:
            id_table = self.lake.first_by_id(name)
            df = materialize(
                deduplicate_against_table(id_table, df, *constraints[0], date_range)
            )
            id_table.replace(df, date_range)
        if constraints:
            df = deduplicate_against_table(
                self.lake.silver(name), df, *constraints[-1], date_range
            )
        return df


def as_rejected(unreadable_files: DataFrame) -> DataFrame:
    return unreadable_files.withColumn(REJECT_REASON, F.lit(UNREADABLE_FILE))


def _raw_day(table: SourceTable) -> Column:
    if table.event_time:
        return day_of(table.event_time)
    return F.col(SNAPSHOT_DATE) if table.has_snapshots else F.lit(None).cast("date")
