"""Queries that compute each mart directly from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import read_plays, open_silver
from tunemill.marts.rollups import with_rollup_columns
from tunemill.sources.schemas import SNAPSHOT_DATE
from tunemill.storage.scratch import materialize
from tunemill.warehouse.dimensions import build_user_history


def _load_play_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rollup_columns(read_plays(spark, data_dir))
