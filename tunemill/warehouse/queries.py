"""Load each dimension and fact table from a data directory into an empty warehouse and return it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import PREVIOUS_RUN_TIME, RUN_TIME, open_silver, open_source
from tunemill.days import DayRange
from tunemill.functions.times import day_of
from tunemill.operators.frames import union_all
from tunemill.silver.cleaner import Cleaner
from tunemill.sources.base import PointInTimeCatalog
from tunemill.sources.schemas import SNAPSHOT_DATE
from tunemill.storage.audit import Outcome
from tunemill.storage.lake import Lake
from tunemill.warehouse import dimensions


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only genre dimension after two loads."""
    return _load_dimension_twice(spark, data_dir, "dim_genre")


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only artist dimension after two loads."""
    return _load_dimension_twice(spark, data_dir, "dim_artist")


def dim_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only ad dimension after two loads."""
    return _load_dimension_twice(spark, data_dir, "dim_ad")


def dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only song dimension with artist, album and genre names after two loads."""
    return _load_dimension_twice(spark, data_dir, "dim_song")


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full SCD2 user history after merging the snapshots in two loads."""
    lake = Lake.temporary(spark)
    snapshots = open_silver(spark, data_dir).user_snapshots()
    in_first_run = F.col(SNAPSHOT_DATE) <= PREVIOUS_RUN_TIME.date()
    dimensions.load_user_dimension(lake, snapshots.filter(in_first_run))
    dimensions.load_user_dimension(lake, snapshots.filter(~in_first_run))
    return lake.warehouse("dim_user").read()


def _load_dimension_twice(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake.temporary(spark)
    source = open_source(spark, data_dir)
    for run_source in (PointInTimeCatalog(source, PREVIOUS_RUN_TIME), source):
        dimensions.load_catalog_dimension(
            lake, name, Cleaner(run_source, RUN_TIME).read
        )
    return lake.warehouse(name).read()
