"""Top-N ranking and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.joins import Key

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Key, order_by: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows per group, ranked from 1.

    Columns given by name sort ascending, nulls last. Spark also applies the row_number limit
    before the shuffle, so even a very large group shuffles only `limit` rows from each task.
    """
    order_by = [
        F.asc_nulls_last(expr) if isinstance(expr, str) else expr for expr in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def top_overall(
    df: DataFrame, order_by: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows, ranked from 1. Only those rows enter the unpartitioned window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def keep_first(df: DataFrame, key: Key, order_by: Order = ()) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    All remaining columns break ties, left to right, so the result never depends on partitioning.
    """
    named_cols = {expr for expr in (*key, *order_by) if isinstance(expr, str)}
    tie_breakers = [name for name in df.columns if name not in named_cols]
    return top_per_group(df, key, [*order_by, *tie_breakers], 1, "_first").drop(
        "_first"
    )


def keep_latest(df: DataFrame, key: Key, timestamp_col: str) -> DataFrame:
    """Return the latest record for each key. Null timestamps rank last."""
    return keep_first(df, key, [F.desc_nulls_last(timestamp_col)])
