"""Rejected rows and unreadable files, stored as JSON for manual inspection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.days import ALL_DATES, DayRange
from tunemill.storage.table import Table

BATCH = "batch"
UNDATED = "undated"


class Quarantine(Table):
    """A table of rejected rows, partitioned by date or micro-batch and created on its first row."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BATCH, "json")

    def set_aside(self, rejected: DataFrame, batch_label: str) -> int:
        """Write a batch's rejected rows, overwriting any earlier attempt, and return the count."""
        return self.replace(
            rejected.withColumn(BATCH, F.lit(batch_label)), [batch_label]
        )

    def replace_days(
        self, rejected: DataFrame, date_col: Column, dates: DayRange
    ) -> int:
        """Write rows partitioned by `date_col`, overwriting the existing partitions in `dates`.

        Rows with a null date are only read, and therefore only replaced, by a run over all dates.
        """
        dated = self.partitions() - {UNDATED}
        stale = (
            None
            if dates == ALL_DATES
            else {x for x in dated if date.fromisoformat(x) in dates}
        )
        batch_label = F.coalesce(date_col.cast("string"), F.lit(UNDATED))
        return self.replace(rejected.withColumn(BATCH, batch_label), stale)

    def _compression(self, df: DataFrame) -> str:
        return "none"

    def _commit(self, manifest: dict, base_version: int) -> None:
        if manifest["pieces"] or self.has_rows():
            super()._commit(manifest, base_version)
