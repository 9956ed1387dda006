"""A lightweight, restartable job that loads plays incrementally between full runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.days import PROCESS_DATE
from tunemill.operators.upserts import deduplicate_against_table
from tunemill.silver.plays import PLAY_ORDER, clean_plays, play_key, require_songs
from tunemill.sources.base import Source
from tunemill.sources.bronze import Extraction
from tunemill.storage.audit import Outcome, Run
from tunemill.storage.lake import Lake
from tunemill.storage.scratch import materialize
from tunemill.storage.state import StateStore

JOB = "incremental_plays"


class IncrementalPlaysJob:
    """Appends the plays since the watermark, and only then advances the watermark.

    A run interrupted between the two steps is retried with the same run id. The retry deduplicates
    against stored plays, so none are lost or duplicated. All recovery state is in the lake, not in
    this object.
    """

    def __init__(self, lake: Lake, source: Source):
        self._lake = lake
        self._source = source
        self.table = lake.table("incremental/plays", PROCESS_DATE)
        self.state = StateStore(lake.spark, lake.path(f"state/{JOB}"))

    def run(self, until: datetime, triggered_by: str = "manual") -> Run:
        with self.begin(triggered_by) as run:
            self.append(run, until)
            self.state.update(last_run_id=run.run_id, next_extract_from=until)
        return run

    def begin(self, triggered_by: str = "manual") -> Run:
        return self._lake.audit.start(
            JOB, triggered_by, self.state.read().last_run_id + 1
        )

    def append(self, run: Run, until: datetime) -> None:
        """Append the run's new plays without advancing the watermark."""
        extraction = Extraction.following(self.state.read(), until)
        run.for_each(
            "silver",
            ["play_history"],
            lambda table_name: self._load(table_name, extraction),
        )
        run.raise_on_failure()

    def totals_by_run_and_day(self) -> DataFrame:
        plays = self.table.read().withColumnRenamed(PROCESS_DATE, "play_date")
        return plays.groupBy("run_id", "play_date").agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum("duration_played").alias("total_duration"),
        )

    def _load(self, table_name: str, extraction: Extraction) -> Outcome:
        raw = extraction.select(
            self._source.read(table_name, extraction.days), "played_at"
        )
        songs = self._source.read("songs")
        require_songs(raw, songs)
        cleaned = clean_plays(raw, songs, materialize)
        quarantine = self._lake.quarantine(JOB)
        rows_rejected = quarantine.set_aside(
            cleaned.rejected, f"run_{extraction.run_id}"
        )
        new_plays = cleaned.finish(
            deduplicate_against_table(
                self.table, cleaned.candidates, play_key(), PLAY_ORDER, ()
            )
        )

        def add_derived_columns(plays: DataFrame) -> DataFrame:
            return cleaned.derive(plays).withColumn("run_id", F.lit(extraction.run_id))

        rows_appended = self.table.append(new_plays, derive=add_derived_columns)
        return Outcome(cleaned.checked.count(), rows_appended, rows_rejected)
