"""Helpers for the `queries` modules, which run one job or report directly on a data directory.

Query functions take `(spark, data_dir)`, need no existing lake, and write any tables to a temporary
lake. They use fixed dates instead of the system clock, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.days import utc
from tunemill.session import tune_session
from tunemill.silver.cleaner import Cleaner
from tunemill.sources.parquet import ParquetSource

# Start times of the current run and, for queries that simulate two runs, the previous run.
RUN_TIME = utc("2026-01-01")
PREVIOUS_RUN_TIME = utc("2025-07-01")


def open_source(spark: SparkSession, data_dir: str) -> ParquetSource:
    return ParquetSource(tune_session(spark), data_dir)


def open_silver(spark: SparkSession, data_dir: str) -> Cleaner:
    return Cleaner(open_source(spark, data_dir), RUN_TIME)


def read_plays(
    spark: SparkSession, data_dir: str, with_origin: bool = False
) -> DataFrame:
    return open_silver(spark, data_dir).plays(with_origin)
