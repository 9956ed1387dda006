from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.records import make_like, make_payment, make_play, make_song, make_user
from tests.support import (
    InMemorySource,
    list_data_files,
    create_df,
    collect_sorted_rows,
)
from tunemill.days import DayRange, utc
from tunemill.silver.catalog import clean_genres, clean_playlist_songs
from tunemill.silver.cleaner import StagingCleaner
from tunemill.silver.plays import EmptySongCatalogError
from tunemill.silver.store import SilverStore
from tunemill.sources.parquet import ParquetSource

NOW = utc("2026-01-01")


@pytest.fixture
def silver(spark):
    return lambda **tables: StagingCleaner(InMemorySource(spark, **tables), NOW)


def test_completion_flags_use_rounded_rate(silver):
    expected = [
        (0, 0.0, False, True),
        (30_000, 0.3, False, True),
        (30_004, 0.3, False, True),
        (30_010, 0.3001, False, False),
        (79_990, 0.7999, False, False),
        (79_996, 0.8, True, False),
        (150_000, 1.0, True, False),
    ]
    plays = [
        make_play(None, "2025-03-01", user_id=n + 1, duration_played=n)
        for n, *_ in expected
    ]
    plays_df = silver(
        play_history=plays, songs=[make_song(1, duration=100_000)]
    ).plays()
    columns = ("duration_played", "completion_rate", "is_completed", "is_skipped")
    assert collect_sorted_rows(plays_df, *columns) == expected


def test_session_ends_after_gap_over_thirty_minutes_or_at_midnight(silver):
    times = [
        "01 10:00",
        "01 10:00",
        "01 10:30",
        "01 11:00:00.000001",
        "01 23:59",
        "02 00:01",
    ]
    plays = [make_play(n, f"2025-03-{time}") for n, time in enumerate(times)]
    sessions_df = silver(play_history=plays, songs=[make_song(1)]).read("play_history")
    suffixes = ["01_s1", "01_s1", "01_s1", "01_s2", "01_s3", "02_s1"]
    assert collect_sorted_rows(sessions_df, "play_id", "session_id") == [
        (n, f"u1_202503{suffix}") for n, suffix in enumerate(suffixes)
    ]


def test_sessions_are_assigned_before_deduplication(silver):
    plays = [
        make_play(1, "2025-03-01 10:00"),
        make_play(1, "2025-03-01 10:25"),
        make_play(2, "2025-03-01 10:50"),
    ]
    sessions_df = silver(play_history=plays, songs=[make_song(1)]).read("play_history")
    assert collect_sorted_rows(sessions_df, "session_id") == [("u1_20250301_s1",)] * 2


def test_play_field_validation_takes_precedence_over_song_lookup(silver):
    songs = [make_song(1), make_song(2), make_song(2, duration=0, updated_at=NOW)]
    plays = [
        make_play(1, "2025-03-01", user_id=0, song_id=9),
        make_play(2, "2025-03-01", duration_played=None),
        make_play(3, "2025-03-01", song_id=9),
        make_play(4, "2025-03-01", song_id=2),
        make_play(None, "2025-03-01"),
    ]
    cleaned = silver(play_history=plays, songs=songs).clean("play_history")
    reasons = ["invalid_fields"] * 2 + ["song_lookup_failed"] * 2
    assert collect_sorted_rows(cleaned.rejected, "play_id", "reject_reason") == list(
        enumerate(reasons, 1)
    )
    assert collect_sorted_rows(cleaned.rows, "play_id", "source", "device_type") == [
        (None, None, "web")
    ]


def test_publishing_plays_raises_on_empty_song_catalog(silver, lake):
    with pytest.raises(EmptySongCatalogError):
        SilverStore(lake).publish(
            silver(play_history=[make_play(1, "2025-03-01")]), "play_history"
        )


def test_duplicate_email_keeps_lowest_user_id_among_latest_versions(silver):
    users = [
        make_user(1, email="shared@example.test"),
        make_user(1, email="own@example.test", updated_at=NOW),
        make_user(2, email=" SHARED@example.test", plan=" "),
        make_user(3, email="shared@example.test"),
        make_user(4, "2024-01-01"),
    ]
    assert collect_sorted_rows(
        silver(users=users).read("users"), "user_id", "email", "plan", "created_at"
    ) == [
        (1, "own@example.test", "free", NOW),
        (2, "shared@example.test", "free", NOW),
    ]


def test_password_hashes_are_excluded_from_silver_and_quarantine(spark, lake, odd_dir):
    result = SilverStore(lake).publish(
        StagingCleaner(ParquetSource(spark, odd_dir), NOW), "users"
    )
    assert result.rows_error > 0
    assert not any(
        b"made-up-hash" in file.read_bytes() for file in list_data_files(lake.root)
    )
    assert "password_hash" not in lake.silver("users").read().columns


@pytest.mark.parametrize("id_column", ["id", "genre_id"])
def test_genres_accept_id_or_genre_id_column(spark, id_column):
    schema = f"{id_column} long, name string, description string, created_at timestamp"
    raw_df = create_df(spark, schema, [(2, "kite-hop"), (1, "KITE-HOP")])
    assert collect_sorted_rows(clean_genres(raw_df, NOW).rows) == [
        (1, "Kite-Hop", None, NOW)
    ]


def test_publish_overwrites_only_target_partition_in_silver_and_quarantine(
    silver, lake
):
    store = SilverStore(lake)
    date_range = DayRange.single(date(2025, 3, 2))
    store.publish(
        silver(payments=[make_payment(1, "2025-03-01"), make_payment(2, "2025-03-02")]),
        "payments",
    )
    assert not any(
        path.is_file() for path in Path(lake.quarantine("payments").path).rglob("*")
    )

    redelivered = [
        make_payment(1, "2025-03-02"),
        make_payment(3, "2025-03-02"),
        make_payment(4, "2025-03-02", plan=" "),
        make_payment(5, "2025-03-03"),
    ]
    for _ in range(2):
        result = store.publish(silver(payments=redelivered), "payments", date_range)
    assert result[:3] == (3, 1, 1)
    assert collect_sorted_rows(
        store.read("payments"), "payment_id", "process_date"
    ) == [
        (1, date(2025, 3, 1)),
        (3, date(2025, 3, 2)),
    ]
    assert collect_sorted_rows(lake.quarantine("payments").read(), "payment_id") == [
        (4,)
    ]
    store.publish(
        silver(payments=[make_payment(4, "2025-03-02")]), "payments", date_range
    )
    assert lake.quarantine("payments").read().isEmpty()


def test_publish_skips_empty_source_and_preserves_existing_table(silver, lake):
    store = SilverStore(lake)
    assert store.read("songs").isEmpty()
    store.publish(silver(songs=[make_song(1)]), "songs")
    assert store.publish(silver(), "songs").status == "skipped"
    assert store.read("songs").count() == 1


def test_likes_are_deduplicated_by_id_then_by_user_and_song(silver):
    likes = [
        make_like(1, "2025-03-02"),
        make_like(1, "2025-03-01", user_id=2),
        make_like(2, "2025-03-02"),
        make_like(4, "2025-03-01", song_id=2),
        make_like(3, "2025-03-05", song_id=2),
        make_like(0, "2025-03-01"),
        make_like(5, "2025-03-01", liked_at=None),
    ]
    cleaned = silver(likes=likes).clean("likes")
    assert collect_sorted_rows(cleaned.rows, "like_id", "user_id", "song_id") == [
        (1, 1, 1),
        (4, 1, 2),
    ]
    reasons = collect_sorted_rows(cleaned.rejected, "like_id", "reject_reason")
    assert reasons == [(0, "invalid_like_id"), (5, "invalid_liked_at")]


def test_albums_keep_latest_valid_version_and_break_ties_by_column_values(silver):
    versions = [("Undated", None), (" b ", NOW), ("c", NOW), (" ", utc("2026-02-01"))]
    albums = [
        {"album_id": 1, "artist_id": 1, "title": title, "updated_at": updated_at}
        for title, updated_at in versions
    ]
    actual = collect_sorted_rows(
        silver(albums=albums).read("albums"), "title", "total_tracks", "is_active"
    )
    assert actual == [("b", 0, True)]


def test_ads_and_subscriptions_treat_null_created_at_as_now(silver):
    versions = [
        (1, "old", utc("2025-12-31")),
        (1, "Undated", None),
        (2, "Undated", None),
    ]
    versions += [(2, "future", utc("2026-01-02"))]
    ads = [
        {"ad_id": ad_id, "title": title, "created_at": created_at}
        for ad_id, title, created_at in versions
    ]
    assert collect_sorted_rows(silver(ads=ads).read("ads"), "ad_id", "title") == [
        (1, "Undated"),
        (2, "future"),
    ]
    subscriptions = [
        {
            "subscription_id": subscription_id,
            "user_id": 1,
            "plan": plan,
            "start_date": NOW,
            "created_at": created_at,
        }
        for subscription_id, plan, created_at in versions
    ] + [{"subscription_id": 3, "user_id": 1, "plan": "no start"}]
    subscriptions_df = silver(subscriptions=subscriptions).read("subscriptions")
    assert collect_sorted_rows(
        subscriptions_df, "subscription_id", "plan", "end_date", "status"
    ) == [
        (1, "undated", None, "active"),
        (2, "future", None, "active"),
    ]


def test_profiles_keep_latest_version_then_lowest_profile_id_per_user(silver):
    versions = [(1, 1, None), (1, 2, NOW), (2, 2, utc("2026-02-01")), (3, 1, None)]
    profiles = [
        {
            "profile_id": profile_id,
            "user_id": user_id,
            "updated_at": updated_at,
            "snapshot_date": NOW.date(),
        }
        for profile_id, user_id, updated_at in versions
    ]
    profiles_df = silver(user_profiles=profiles).read("user_profiles")
    assert collect_sorted_rows(profiles_df, "profile_id", "user_id") == [(1, 2), (3, 1)]


def test_playlist_songs_keep_first_record_per_id_then_earliest_addition_per_song(spark):
    early_timestamp = utc("2025-01-01")
    schema = (
        "id long, song_id long, added_at timestamp, file_path string, record_no int"
    )
    records = [
        (1, 7, early_timestamp, "b", 0),
        (1, 8, None, "a", 5),
        (2, 8, early_timestamp, "c", 0),
        (None, 9, None, "a", 1),
        (3, 9, None, "a", 2),
        (None, 10, None, "a", 3),
    ]
    raw_df = create_df(spark, schema, records).selectExpr(
        "*", "1L AS playlist_id", "0L AS position"
    )
    actual = collect_sorted_rows(
        clean_playlist_songs(raw_df, NOW).rows, "song_id", "id", "added_at"
    )
    assert actual == [(8, 2, early_timestamp), (9, None, NOW), (10, None, NOW)]
