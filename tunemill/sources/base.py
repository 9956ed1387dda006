"""Common interface and helpers for raw table sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.days import ALL_DATES, DayRange, to_utc_midnight
from tunemill.operators.frames import empty_frame
from tunemill.sources.schemas import SNAPSHOT_DATE, SOURCE_TABLES, SourceTable


class SourceBatch(NamedTuple):
    """A table's rows and, if the source reports them, the files skipped as unreadable."""

    rows: DataFrame
    unreadable_files: DataFrame | None = None


class Source(ABC):
    """Base class for reading raw rows with their declared schema."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def tables_to_extract(self) -> list[str]:
        """Return the tables that still need to be ingested into the bronze layer."""
        return list(SOURCE_TABLES)

    def read(self, name: str, date_range: DayRange = ALL_DATES) -> DataFrame:
        """Read an event table filtered to `date_range`, or a full catalog table."""
        table = SOURCE_TABLES[name]
        return filter_by_days(date_range, table, self.scan(table, date_range))

    @abstractmethod
    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        """Return at least the rows in `date_range`, which is only used for file pruning."""

    def deliver(self, name: str, date_range: DayRange = ALL_DATES) -> SourceBatch:
        """Return the rows from `read` as a reusable batch, parsing and validating text once."""
        return SourceBatch(self.read(name, date_range))

    def snapshots(self, table: SourceTable) -> dict[datetime, DataFrame]:
        """Return every retained full snapshot of a catalog table, keyed by timestamp."""
        if not table.has_snapshots:
            return {}
        df = self.read(table.name)
        dates = df.agg(F.collect_set(SNAPSHOT_DATE)).first()[0]
        return {
            to_utc_midnight(day): df.filter(F.col(SNAPSHOT_DATE) == day)
            for day in dates
        }


class EmptySource(Source):
    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        return empty_frame(self.spark, table.schema)


class PointInTimeCatalog(Source):
    """A view of a source's catalog before `cutoff`. Versions with no timestamp are excluded."""

    def __init__(self, source: Source, cutoff: datetime):
        super().__init__(source.spark)
        self._source = source
        self._moment = cutoff

    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        timestamp_col = (
            "updated_at" if "updated_at" in table.schema.names else "created_at"
        )
        return self._source.scan(table, date_range).filter(
            F.col(timestamp_col) < self._moment
        )


def filter_by_days(
    date_range: DayRange, table: SourceTable, df: DataFrame
) -> DataFrame:
    return (
        df.filter(date_range.covers(table.filing_time(df))) if table.event_time else df
    )


def get_latest_snapshot(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the rows with the maximum value of `snapshot_col`."""
    return df.filter(F.col(snapshot_col) == df.select(F.max(snapshot_col)).scalar())
