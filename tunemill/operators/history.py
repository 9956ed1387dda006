"""Slowly changing dimensions: surrogate keys, SCD Type 2 merges and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.frames import union_all
from tunemill.operators.joins import clear_partitioning


def assign_surrogate_keys(df: DataFrame, key_col: str, above: int) -> DataFrame:
    """Assign a unique surrogate key greater than `above` to each row missing `key_col`.

    Each task generates ids in its own range, so keys have gaps but need no coordination.
    They are non-deterministic until written: write the result directly and read the keys back.
    """
    new_key = F.monotonically_increasing_id() + above + 1
    key_expr = F.coalesce(key_col, new_key) if key_col in df.columns else new_key
    return df.select(
        key_expr.alias(key_col), *(name for name in df.columns if name != key_col)
    )


def merge_scd2(
    snapshots: DataFrame,
    natural_key: str,
    tracked_cols: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Merge snapshot rows, at most one per key and `effective_date`, into an SCD Type 2 history.

    A row opens a new version if a tracked column differs from the key's previous state; the
    previous version then expires the day before. Rows that are not later than the key's latest
    existing version are ignored, so loading a snapshot is idempotent. Any number of snapshots
    merge in one shuffle, in which a key has one row per snapshot.
    """
    combined = snapshots.withColumn("_stored", F.lit(False))
    if existing is not None:
        combined = union_all([existing.withColumn("_stored", F.lit(True)), combined])
    window = Window.partitionBy(natural_key).orderBy("effective_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_stored_date = F.max(F.when(F.col("_stored"), F.col("effective_date"))).over(
        unbounded_window
    )
    is_newer = F.coalesce(F.col("effective_date") > latest_stored_date, F.lit(True))
    state = F.struct(*tracked_cols)
    return (
        combined.withColumn("_keep", F.col("_stored") | is_newer)
        .filter("_keep")
        .withColumn(
            "_keep", F.col("_stored") | ~state.eqNullSafe(F.lag(state).over(window))
        )
        .filter("_keep")
        .withColumn("expiry_date", F.date_sub(F.lead("effective_date").over(window), 1))
        .withColumn("is_current", F.col("expiry_date").isNull())
        .drop("_stored", "_keep")
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    natural_key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the dimension version effective on `date_col`, or null if none is."""
    history = clear_partitioning(versions, [natural_key]).select(
        F.col(natural_key).alias("_member"), "effective_date", "expiry_date", *columns
    )
    join_condition = [
        F.col(natural_key) == F.col("_member"),
        F.col(date_col).between(
            F.col("effective_date"), F.coalesce("expiry_date", date_col)
        ),
    ]
    return df.join(history, join_condition, "left").select(*df.columns, *columns)
