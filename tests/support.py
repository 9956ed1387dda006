"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tunemill.days import DayRange
from tunemill.definitions import SqlDefinitions
from tunemill.sources.base import Source
from tunemill.sources.schemas import SourceTable


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class InMemorySource(Source):
    """A source backed by in-memory rows. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, **tables: list):
        super().__init__(spark)
        self.tables = tables

    def tables_to_extract(self) -> list[str]:
        return list(self.tables)

    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        return create_df(self.spark, table.schema, self.tables.get(table.name, []))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_to_utc, arrow_table[name].to_pylist())
        for name in columns or arrow_table.column_names
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(path: str) -> list[Path]:
    return sorted(Path(path).rglob("part-*"))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by the Spark jobs that `action` triggers."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows `action` reads from files. Each cached batch counts as one row."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the maximum number of shuffle rows read by any task that `action` triggers."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _collect_stage_metrics(spark, action):
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for metrics in (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ):
            if metrics.isDefined():
                max_rows = max(
                    max_rows, metrics.get().shuffleReadMetrics().recordsRead()
                )
    return max_rows


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_sql(folder: str, sql: str) -> pa.Table:
    return pa.table(_connect_duckdb(folder).sql(sql))


def run_reference_query(folder: str, name: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(folder, SqlDefinitions().sql(name)).to_pandas()


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual_table.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_values_equal, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in os.listdir(folder):
        view = file.removesuffix(".parquet")
        path = os.path.join(folder, file)
        pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def _to_utc(value: object) -> object:
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b
