"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tunemill.storage.files import PARQUET_COMPRESSION, Folder, write_options

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, shared_folder(spark)).new_temporary_child("tunemill")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating lineage.

    Parquet also gives Spark size statistics, so later joins only broadcast a small result.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.options(**write_options(spark)).parquet(
        path, compression=PARQUET_COMPRESSION
    )
    return spark.read.schema(rows.schema).parquet(path)
