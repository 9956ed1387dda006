"""Lookup joins that enrich events with catalog columns without shuffling hot-key rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.joins import lookup_join
from tunemill.storage.scratch import materialize

# With a few numeric columns per key, a broadcast of this many keys is about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Minimum row count for a hot key, and maximum number of hot keys to broadcast (a few MB at most).
HOT_KEY_MIN_ROWS = 1000
MAX_HOT_KEYS = 100_000


def lookup_evenly(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    hot_from: int = HOT_KEY_MIN_ROWS,
    limit: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join `rows` to a narrow table with one row per key, avoiding skew from hot keys.

    Rows with a hot or null key use a broadcast join and are not shuffled. For n input rows, a
    shuffled key has at most max(hot_from, n / limit) rows, regardless of the session's skew
    settings. Evaluation is lazy; `rows` is scanned three times, once for the key column alone, and
    must be deterministic.
    """
    has_key = F.col(on).isNotNull()
    row_count = F.col("_uses")
    key_counts = rows.filter(has_key).groupBy(on).agg(F.count("*").alias("_uses"))
    hot_keys = F.broadcast(
        key_counts.filter(row_count >= hot_from)
        .orderBy(row_count.desc(), on)
        .limit(limit)
    )
    flagged = rows.join(hot_keys, on, "left")
    is_hot_or_null = row_count.isNotNull() | ~has_key
    lookup_df = table.filter(has_key)
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys, on, "left_semi"))
    broadcast_joined = (
        flagged.filter(is_hot_or_null).drop("_uses").join(hot_lookup_df, on, "left")
    )
    # A hash join holds only a task's partition of the table; sort-merge would sort all its rows.
    shuffle_joined = lookup_join(
        flagged.filter(~is_hot_or_null).drop("_uses"),
        lookup_df.hint("shuffle_hash"),
        on,
    )
    return broadcast_joined.unionByName(shuffle_joined)


def lookup_in_place(
    rows: DataFrame, table: DataFrame, on: str, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Left join materialized `rows` to a narrow table with one row per key.

    At most `limit` keys are broadcast: the whole table if it is small, otherwise the most frequent
    keys in `rows`. Only rows with the remaining keys are shuffled.
    """
    table = materialize(table)
    if table.count() <= limit:
        return rows.join(F.broadcast(table), on, "left")
    hot_lookup_df = materialize(
        _most_frequent_keys(rows, on, limit).join(table, on, "left")
    )
    remaining = rows.join(F.broadcast(hot_lookup_df.select(on)), on, "left_anti")
    return rows.join(F.broadcast(hot_lookup_df), on).unionByName(
        remaining.join(table, on, "left")
    )


def _most_frequent_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent keys, using a histogram of key counts.

    The histogram stays small, since n rows have at most about sqrt(2n) distinct counts.
    """
    key_counts = materialize(rows.groupBy(key).agg(F.count("*").alias("_uses")))
    cumulative_keys = F.sum("count").over(Window.orderBy(F.desc("_uses")))
    histogram = key_counts.groupBy("_uses").count().withColumn("_keys", cumulative_keys)
    count_cutoff = (
        histogram.filter(F.col("_keys") > limit).agg(F.max("_uses")).first()[0]
    )
    return key_counts.filter(F.col("_uses") > (count_cutoff or 0)).select(key)
