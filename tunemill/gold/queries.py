"""Queries that build each gold table from a data directory, write it by date, and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.adhoc import read_plays, open_silver
from tunemill.storage.lake import Lake
