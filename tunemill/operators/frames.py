"""Helpers for creating, conforming, combining and caching DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`, filling missing ones with null."""
    existing_columns = {name.lower() for name in rows.columns}
    return rows.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1), schema).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame on executor disks, preserving its partitioning.

    Concurrent scans of an unpopulated cache would each recompute the rows.
    """
    with cached(rows, StorageLevel.DISK_ONLY) as cached_df:
        cached_df.count()
        yield cached_df
