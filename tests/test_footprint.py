"""Tests for the disk footprint of jobs."""

from __future__ import annotations

import gzip
import time
from pathlib import Path

from pyspark.sql import functions as F
from tests.support import list_data_files, collect_sorted_rows, measure_shuffle_bytes
from tunemill.days import utc
from tunemill.storage.files import GZIP_MIN_ROWS
from tunemill.storage.lake import json_mirror, update_json_mirror


def test_large_table_and_json_mirror_are_compressed(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(GZIP_MIN_ROWS))
    update_json_mirror(table)
    assert all(
        file.name.endswith(".zstd.parquet") for file in list_data_files(table.path)
    )
    assert {file.suffix for file in list_data_files(json_mirror(table).path)} == {".gz"}
    assert collect_sorted_rows(json_mirror(table).read()) == collect_sorted_rows(
        table.read()
    )


def test_shuffle_files_are_cleaned_up_after_write(spark, lake):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = spark.range(1000).withColumn("part", F.col("id") % 3)
    lake.table("numbers", "part").replace(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_json_mirror_is_written_without_shuffle(spark, lake):
    table = lake.table("numbers", "part")
    df = spark.range(99).withColumn("part", F.col("id") % 3)
    assert measure_shuffle_bytes(spark, lambda: table.replace(df)) > 0
    assert measure_shuffle_bytes(spark, lambda: update_json_mirror(table)) == 0
    assert collect_sorted_rows(json_mirror(table).read()) == collect_sorted_rows(df)
