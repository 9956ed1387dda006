"""Build and load the warehouse dimension tables.

The genre, artist, ad and song dimensions are insert-only: existing rows are never updated.
The user dimension tracks history (SCD Type 2). Surrogate keys never change once stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.days import DayRange
from tunemill.functions.times import to_date_key
from tunemill.operators.history import merge_scd2, assign_surrogate_keys
from tunemill.operators.joins import lookup_join
from tunemill.sources.schemas import SNAPSHOT_DATE
from tunemill.storage.lake import Lake

ReadSilver = Callable[[str], DataFrame]

# A change in any of these columns creates a new SCD2 version of the user.
TRACKED_USER_COLUMNS = ("plan", "role", "country", "gender")
CATALOG_DIMENSIONS = ("dim_genre", "dim_artist", "dim_ad", "dim_song")

_COPIED_COLUMNS = {
    "dim_genre": ("genres", ["genre_id", "name"]),
    "dim_artist": ("artists", ["artist_id", "name", "country", "is_active"]),
    "dim_ad": ("ads", ["ad_id", "title", "sponsor"]),
}


def build_catalog_dimension(name: str, read_silver: ReadSilver) -> DataFrame:
    """Build the source rows for one of `CATALOG_DIMENSIONS` from the silver catalog tables."""
    if name == "dim_song":
        return enrich_songs(*map(read_silver, ("songs", "artists", "albums", "genres")))
    source_table, columns = _COPIED_COLUMNS[name]
    return read_silver(source_table).select(columns)


def enrich_songs(
    songs: DataFrame, artists: DataFrame, albums: DataFrame, genres: DataFrame
) -> DataFrame:
    """Add the artist name, album title and genre name to songs; unmatched lookups yield null."""
    for join_key, lookup_df in {
        "artist_id": artists.select("artist_id", F.col("name").alias("artist_name")),
        "album_id": albums.select("album_id", F.col("title").alias("album_title")),
        "genre_id": genres.select("genre_id", F.col("name").alias("genre_name")),
    }.items():
        songs = lookup_join(songs, lookup_df, join_key)
    return songs.select(
        "song_id",
        "title",
        "artist_name",
        "album_title",
        "genre_name",
        "duration",
        "mood",
        "language",
        "release_date",
        "is_active",
    )


def load_catalog_dimension(lake: Lake, name: str, read_silver: ReadSilver) -> int:
    """Append rows whose natural key is not yet in the dimension, tagged with the load number."""
    table = lake.warehouse(name)
    entity = name.removeprefix("dim_")
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_key"
    new_df = build_catalog_dimension(name, read_silver)
    max_key = 0
    if table.has_rows():
        existing_df = table.read()
        new_df = new_df.join(existing_df, natural_key, "left_anti")
        max_key = existing_df.agg(F.max(surrogate_key)).first()[0]
    load_no = table.notes().get("loads", 0) + 1
    keyed_df = assign_surrogate_keys(
        new_df.sortWithinPartitions(natural_key), surrogate_key, max_key
    )
    return table.append(
        keyed_df.withColumn("load_no", F.lit(load_no)), {"loads": load_no}
    )


def build_user_history(
    snapshots: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Merge `snapshots` into the SCD2 user history in date order.

    Users missing from later snapshots remain current.
    """
    updates_df = snapshots.select(
        "user_id",
        "email",
        "display_name",
        "role",
        "plan",
        "country",
        "gender",
        F.col("created_at").alias("registration_date"),
        F.col(SNAPSHOT_DATE).alias("effective_date"),
    )
    return merge_scd2(updates_df, "user_id", TRACKED_USER_COLUMNS, existing_df)


def load_user_dimension(lake: Lake, snapshots: DataFrame) -> int:
    """Expire changed versions and insert new ones in one write. Return the number of rows added.

    Snapshots older than the latest stored effective date are already loaded and are skipped.
    """
    table = lake.warehouse("dim_user")
    if not table.has_rows():
        return table.replace(
            assign_surrogate_keys(build_user_history(snapshots), "user_key", above=0)
        )
    existing_df = table.read()
    existing_count, max_key, max_effective_date = existing_df.agg(
        F.count("*"), F.max("user_key"), F.max("effective_date")
    ).first()
    history_df = build_user_history(
        snapshots.filter(F.col(SNAPSHOT_DATE) >= max_effective_date), existing_df
    )
    return (
        table.replace(assign_surrogate_keys(history_df, "user_key", max_key))
        - existing_count
    )


def build_calendar(spark: SparkSession, date_range: DayRange | None) -> DataFrame:
    """Return one row per day in the inclusive `date_range`, or no rows if it is None."""
    num_days = (date_range.last - date_range.first).days + 1 if date_range else 0
    date_col = F.date_add(
        F.lit(date_range and date_range.first).cast("date"), F.col("id").cast("int")
    )
    return spark.range(num_days, numPartitions=1).select(
        to_date_key(date_col).alias("date_key"), date_col.alias("full_date")
    )


def load_date_dimension(lake: Lake, date_range: DayRange | None) -> int:
    """Extend the date dimension to cover `date_range`, keeping its dates contiguous."""
    table = lake.warehouse("dim_date")
    if not table.exists():
        return table.append(build_calendar(lake.spark, date_range))
    existing_df = table.read()
    existing_bounds = list(
        existing_df.agg(F.min("full_date"), F.max("full_date")).first()
    )
    target_range = DayRange.spanning(
        existing_bounds + ([date_range.first, date_range.last] if date_range else [])
    )
    return table.append(
        build_calendar(lake.spark, target_range).join(
            existing_df, "date_key", "left_anti"
        )
    )
