"""A change data feed of inserts, updates and deletes, built by diffing full catalog snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.operators.frames import empty_frame, union_all
from tunemill.parallel import parallel_map
from tunemill.silver.cleaner import Cleaner
from tunemill.sources.schemas import SNAPSHOT_DATE, SOURCE_TABLES
from tunemill.storage.scratch import materialize

# Primary key of each table in the change feed: an entity id and an optional member id.
ROW_KEYS = {
    "users": ("user_id",),
    "user_profiles": ("profile_id",),
    "subscriptions": ("subscription_id",),
    "playlists": ("playlist_id",),
    "playlist_songs": ("playlist_id", "song_id"),
    "song_genres": ("song_id", "genre_id"),
}
_CHANGE_FEED_SCHEMA = (
    "table_name string, snapshot_at timestamp, entity_id bigint, member_id bigint, "
    "change_type string, changed_columns array<string>"
)


def snapshot_changes(cleaner: Cleaner, after: datetime | None = None) -> DataFrame:
    """Return the changes between consecutive snapshots, each cleaned independently.

    If `after` is set, changes are computed only for later snapshots, so a daily consumer reads
    just the latest two.
    """
    spark = cleaner.source.spark

    def get_table_changes(table_name: str) -> list[DataFrame]:
        snapshots = cleaner.source.snapshots(SOURCE_TABLES[table_name])
        snapshot_pairs = [
            pair for pair in pairwise(sorted(snapshots)) if not after or pair[1] > after
        ]
        cleaned = {
            snapshot_at: materialize(
                cleaner.apply_rules(table_name, snapshots[snapshot_at]).rows.drop(
                    SNAPSHOT_DATE
                )
            )
            for snapshot_at in set().union(*snapshot_pairs)
        }
        return [
            diff_snapshots(
                cleaned[previous], cleaned[current], ROW_KEYS[table_name]
            ).withColumns(
                {"table_name": F.lit(table_name), "snapshot_at": F.lit(current)}
            )
            for previous, current in snapshot_pairs
        ]

    diffs = (
        diff
        for table_diffs in parallel_map(spark, get_table_changes, ROW_KEYS)
        for diff in table_diffs
    )
    return union_all(
        [empty_frame(spark, StructType.fromDDL(_CHANGE_FEED_SCHEMA)), *diffs]
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, deleted or updated key, using null-safe comparison."""
    old, new = F.col("old"), F.col("new")
    joined = before.select(*key, F.struct("*").alias("old")).join(
        after.select(*key, F.struct("*").alias("new")), list(key), "full"
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = (
        F.when((change_type == "update") & ~old[name].eqNullSafe(new[name]), name)
        for name in after.columns
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *(
            F.col(name).alias(alias)
            for name, alias in zip(key, ("entity_id", "member_id"))
        ),
        change_type.alias("change_type"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )
