"""Schemas of the sixteen tables in the music service's operational database."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_DATE = "snapshot_date"


@dataclass(frozen=True)
class SourceTable:
    """Event tables have an `event_time` and load incrementally; catalog tables load in full."""

    name: str
    columns: str
    event_time: str | None = None
    filed_on_landing: bool = False

    @property
    def category(self) -> str:
        return "events" if self.event_time else "catalog"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def has_snapshots(self) -> bool:
        return SNAPSHOT_DATE in self.schema.names

    def filing_time(self, df: DataFrame) -> Column:
        """Return the timestamp column that determines an event's processing and partition date."""
        use_extracted_at = self.filed_on_landing and "extracted_at" in df.columns
        return F.col("extracted_at" if use_extracted_at else self.event_time)


_TABLES = (
    SourceTable(
        "play_history",
        "play_id bigint, user_id bigint, song_id bigint, played_at timestamp, duration_played int, "
        "is_completed boolean, is_skipped boolean, source string, device_type string, "
        "arrived_at timestamp",
        event_time="played_at",
    ),
    SourceTable(
        "ad_impressions",
        "impression_id bigint, ad_id bigint, user_id bigint, shown_at timestamp, "
        "is_clicked boolean, arrived_at timestamp",
        event_time="shown_at",
    ),
    SourceTable(
        "likes",
        "like_id bigint, user_id bigint, song_id bigint, liked_at timestamp, arrived_at timestamp",
        event_time="liked_at",
    ),
    SourceTable(
        "payments",
        "payment_id bigint, user_id bigint, amount decimal(10,2), currency string, plan string, "
        "duration_days int, status string, paid_at timestamp, note string, arrived_at timestamp",
        event_time="paid_at",
    ),
    # Follows with unparseable timestamps are still valid, so partition by landing date.
    SourceTable(
        "follows",
        "follow_id bigint, user_id bigint, artist_id bigint, followed_at timestamp",
        event_time="followed_at",
        filed_on_landing=True,
    ),
    # password_hash is omitted from the schema, so no job ever reads, ingests or quarantines it.
    SourceTable(
        "users",
        "user_id bigint, email string, display_name string, role string, plan string, "
        "is_active boolean, created_at timestamp, updated_at timestamp, last_login_at timestamp, "
        "snapshot_date date",
    ),
    SourceTable(
        "user_profiles",
        "profile_id bigint, user_id bigint, avatar_url string, bio string, country string, "
        "date_of_birth date, gender string, created_at timestamp, updated_at timestamp, "
        "snapshot_date date",
    ),
    SourceTable(
        "songs",
        "song_id bigint, title string, artist_id bigint, album_id bigint, genre_id bigint, "
        "duration int, file_url string, cover_url string, lyrics string, play_count bigint, "
        "like_count bigint, mood string, language string, is_active boolean, release_date date, "
        "created_at timestamp, updated_at timestamp",
    ),
    SourceTable(
        "artists",
        "artist_id bigint, name string, bio string, image_url string, country string, "
        "is_active boolean, created_at timestamp, updated_at timestamp",
    ),
    SourceTable(
        "albums",
        "album_id bigint, title string, artist_id bigint, cover_url string, release_date date, "
        "total_tracks int, description string, is_active boolean, created_at timestamp, "
        "updated_at timestamp",
    ),
    # Older extracts use id instead of genre_id.
    SourceTable(
        "genres",
        "id bigint, genre_id bigint, name string, description string, created_at timestamp",
    ),
    SourceTable(
        "ads",
        "ad_id bigint, title string, sponsor string, is_active boolean, start_date date, "
        "end_date date, created_at timestamp",
    ),
    SourceTable(
        "subscriptions",
        "subscription_id bigint, user_id bigint, plan string, start_date timestamp, "
        "end_date timestamp, status string, created_at timestamp",
    ),
    SourceTable(
        "playlists",
        "playlist_id bigint, user_id bigint, name string, description string, cover_url string, "
        "is_public boolean, total_songs bigint, total_duration bigint, created_at timestamp, "
        "updated_at timestamp",
    ),
    SourceTable(
        "playlist_songs",
        "id bigint, playlist_id bigint, song_id bigint, position bigint, added_at timestamp",
    ),
    SourceTable("song_genres", "song_id bigint, genre_id bigint"),
)

SOURCE_TABLES = {table.name: table for table in _TABLES}
EVENT_TABLES = tuple(table.name for table in _TABLES if table.event_time)
