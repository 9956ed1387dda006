"""Skew-tolerant joins. None forces a broadcast; Spark chooses the strategy by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = Sequence[Column | str]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key."""
    return df.join(
        clear_partitioning(lookup_df, [on] if isinstance(on, str) else on), on, how
    )


def clear_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by `key` hidden from the planner.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from the
    join's own shuffle. A table that was just grouped by the key would skip that shuffle, leaving
    the other side's hot key in a single task.
    """
    return df.withColumns({name: F.greatest(name, name) for name in key})


def anti_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, using null-safe equality."""
    return _filter_by_key(left, right, key, "left_anti")


def semi_join(
    left: DataFrame, right: DataFrame, key: Key, unique: bool = False
) -> DataFrame:
    """Return the rows of `left` whose key is in `right`, using null-safe equality.

    If the keys of `right` are `unique`, an inner join gives the same rows. Spark runs that once,
    but repeats a semi join, including its shuffle of `right`, for each branch of a union.
    """
    how = "inner" if unique else "left_semi"
    return _filter_by_key(left, right, key, how).select(left.columns)


def _filter_by_key(left: DataFrame, right: DataFrame, key: Key, how: str) -> DataFrame:
    key_exprs = {
        f"_key_{index}": F.col(expr) if isinstance(expr, str) else expr
        for index, expr in enumerate(key)
    }
    right_keys = right.select([expr.alias(name) for name, expr in key_exprs.items()])
    join_condition = [expr.eqNullSafe(F.col(name)) for name, expr in key_exprs.items()]
    return left.join(right_keys, join_condition, how)
