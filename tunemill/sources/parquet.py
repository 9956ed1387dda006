"""Read a folder of Parquet exports from the operational database."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunemill.days import ALL_DATES, DayRange
from tunemill.operators.frames import empty_frame
from tunemill.session import size_tasks
from tunemill.sources.base import SourceBatch, Source
from tunemill.sources.landed import FILE_COLUMNS, LandedFiles
from tunemill.sources.schemas import SOURCE_TABLES, SourceTable
from tunemill.storage.files import Folder

LANDED_FILES = "bronze_files"


class ParquetSource(Source):
    """Reads `<table>.parquet`, or else the table's JSON files in `bronze_files.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self._folder = data_dir.rstrip("/")
        self._exports = {
            name.removesuffix(".parquet") for name in Folder(spark, data_dir).names()
        }
        tables = self._exports & {LANDED_FILES, *SOURCE_TABLES}
        if not tables:
            raise FileNotFoundError(f"No source tables in {data_dir}")
        size_tasks(
            spark, sum(Folder(spark, self._path(name)).size() for name in tables)
        )

    @cached_property
    def landed(self) -> LandedFiles:
        schema = StructType.fromDDL(FILE_COLUMNS)
        if LANDED_FILES in self._exports:
            return LandedFiles(self._export(LANDED_FILES, schema))
        return LandedFiles(empty_frame(self.spark, schema))

    def tables_to_extract(self) -> list[str]:
        return [name for name in SOURCE_TABLES if name in self._exports]

    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        if table.name in self._exports:
            return self._export(table.name, table.schema)
        return self.landed.scan(table, date_range)

    def deliver(self, name: str, date_range: DayRange = ALL_DATES) -> SourceBatch:
        return (super() if name in self._exports else self.landed).deliver(
            name, date_range
        )

    def snapshots(self, table: SourceTable) -> dict[datetime, DataFrame]:
        return (super() if table.name in self._exports else self.landed).snapshots(
            table
        )

    def _export(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
