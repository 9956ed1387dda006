"""Run each job from a data directory against an empty lake, and report on its output."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import PREVIOUS_RUN_TIME, RUN_TIME, open_source
from tunemill.days import PROCESS_DATE, utc
from tunemill.functions.numbers import count_or_zero
from tunemill.operators.frames import union_all
from tunemill.plans.catalog_upkeep import (
    REPAIRS,
    UPKEEP_INPUTS,
    repair_catalog,
    summarize_repair,
)
from tunemill.plans.incremental_plays import IncrementalPlaysJob
from tunemill.plans.late_data import RestatedAggregate, missed_by_daily_extraction
from tunemill.silver.store import SilverStore
from tunemill.sources.landed import audit_files
from tunemill.sources.schemas import EVENT_TABLES, SOURCE_TABLES
from tunemill.storage.audit import Run, RunFailed
from tunemill.storage.lake import USER_SNAPSHOTS, Lake
from tunemill.warehouse.dimensions import load_user_dimension

LATE_DELIVERY_FROM = utc("2025-12-01")


def run_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the second plays load saves its watermark, then restart the job."""
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    interrupted_job = IncrementalPlaysJob(lake, source)
    interrupted_job.run(PREVIOUS_RUN_TIME)
    interrupted_job.append(interrupted_job.begin(), RUN_TIME)
    restarted_job = IncrementalPlaysJob(Lake(spark, lake.root), source)
    restarted_job.run(RUN_TIME)
    return restarted_job.totals_by_run_and_day()


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily genre stats before and after loading plays that arrived from December on."""
    source = open_source(spark, data_dir)
    plays = source.read("play_history")
    songs = source.read("songs")
    genre_stats = RestatedAggregate(Lake.temporary(spark), "daily_genre_stats")
    is_late = F.col("arrived_at") >= LATE_DELIVERY_FROM
    join_key = [PROCESS_DATE, "genre_id"]

    def load_and_read_stats(batch: DataFrame, suffix: str) -> DataFrame:
        genre_stats.take_in(batch, songs)
        return genre_stats.table.read().select(
            *join_key,
            F.col("play_count").alias(f"plays_{suffix}"),
            F.col("unique_listeners").alias(f"listeners_{suffix}"),
            F.col("total_duration").alias(f"duration_{suffix}"),
        )

    before = load_and_read_stats(plays.filter(~is_late), "before")
    after = load_and_read_stats(plays.filter(is_late), "after")
    return before.join(after, join_key, "full").fillna(0)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's format and record count, checked against its sidecar file."""
    return audit_files(open_source(spark, data_dir).landed.files)


def _steps(lake: Lake, run: Run) -> DataFrame:
    return lake.audit.steps().filter(
        (F.col("job") == run.job) & (F.col("run_id") == run.run_id)
    )


def _lookup_by_table_name(values: Mapping[str, object]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("table_name")
    ]


def _category() -> Column:
    categories = {name: table.category for name, table in SOURCE_TABLES.items()}
    return _lookup_by_table_name(categories).alias("category")
