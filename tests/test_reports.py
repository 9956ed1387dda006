"""Test the reports on a small synthetic dataset with hand-calculated expected rows."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.records import (
    make_impression,
    make_like,
    make_payment,
    make_play,
    make_song,
    make_user,
)
from tests.support import collect_sorted_rows
from tunemill.days import utc
from tunemill.insights import queries as insights
from tunemill.silver.queries import rejections_by_reason
from tunemill.sources.schemas import SOURCE_TABLES

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
TABLES = {
    "users": [
        make_user(1, created_at=utc("2025-01-31 23:59")),
        make_user(2, created_at=utc("2025-01-01")),
        make_user(1, "2025-02-01", plan="premium", created_at=utc("2024-01-01")),
        make_user(3, "2025-02-01", created_at=utc("2025-02-01"), is_active=False),
        make_user(4, "2025-02-01", created_at=utc("2025-02-01"), role="Admin"),
        make_user(5, "2025-02-01", email=" "),
    ],
    "user_profiles": [
        {"profile_id": 1, "user_id": 1, "country": "peru", "snapshot_date": FEBRUARY}
    ],
    "songs": [
        make_song(1),
        make_song(2, artist_id=2, release_date=JANUARY),
        make_song(3, artist_id=None, genre_id=None),
        make_song(4, release_date=JANUARY),
    ],
    "artists": [{"artist_id": n, "name": f" Artist {n}"} for n in range(1, 63)],
    "albums": [{"album_id": 1, "artist_id": 62, "title": "Album"}],
    "genres": [{"id": 1, "name": "pop"}],
    "ads": [
        {"ad_id": 1, "title": "Ad", "sponsor": " Shop ", "end_date": date(2025, 1, 31)},
        {"ad_id": 2, "title": "Never shown"},
    ],
    "play_history": [
        make_play(1, "2025-01-31 23:59:59", song_id=2, duration_played=10),
        make_play(2, "2025-02-01", song_id=2),
        make_play(3, "2025-02-02"),
        make_play(4, "2025-02-03"),
        make_play(5, "2025-01-15", user_id=3, song_id=3),
        make_play(6, "2025-01-20", user_id=9, song_id=2),
        make_play(7, "2025-01-20", song_id=99),
    ],
    "likes": [
        make_like(1, "2025-01-31 23:59:59", song_id=2),
        make_like(2, "2025-01-30"),
        make_like(3, "2025-01-30", song_id=4),
    ],
    "ad_impressions": [
        make_impression(1, "2025-01-31 23:59", is_clicked=True),
        make_impression(2, "2025-02-01"),
        make_impression(3, "2024-06-01", user_id=2),
        make_impression(4, "2024-06-01", user_id=1),
    ],
    "payments": [
        make_payment(1, "2025-01-05", user_id=9),
        make_payment(2, "2025-01-06", user_id=9),
    ],
    "follows": [
        {
            "follow_id": n,
            "user_id": user_id,
            "artist_id": artist_id,
            "followed_at": utc("2025-01-01"),
        }
        for n, (user_id, artist_id) in enumerate(
            [(1, 62), (2, 62), (1, 61), (1, 61), (1, 99)], 1
        )
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("service")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(SOURCE_TABLES[name].schema)
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return lambda query, *columns: collect_sorted_rows(
        query(spark, str(data_dir)), *columns
    )


def test_campaign_end_date_is_inclusive_and_null_start_is_unbounded(report):
    assert report(insights.ad_campaign_report) == [
        (1, "Shop", 4, 1, 2, 3, 1, 1, 25.0),
        (2, None, 0, 0, 0, 0, 0, 0, None),
    ]


def test_cohorts_use_first_user_version_and_exclude_plays_before_signup(report):
    assert report(insights.retention_cohorts) == [
        (JANUARY, 0, 2, 1, 0.5),
        (JANUARY, 1, 2, 1, 0.5),
    ]


def test_plays_join_to_plan_as_of_play_date(report):
    assert report(insights.plays_by_plan_as_of) == [
        (JANUARY, "free", "unknown", 1, 1, 10, 1.0),
        (JANUARY, "unknown", "unknown", 2, 2, 200, 0.0),
        (FEBRUARY, "premium", "Peru", 3, 1, 300, 0.0),
    ]


def test_plays_before_like_includes_equal_timestamps(report):
    columns = ("user_id", "song_id", "plays", "plays_before_like", "days_to_like")
    assert report(insights.first_play_to_like, *columns) == [
        (1, 1, 2, 0, -3),
        (1, 2, 2, 1, 0),
        (3, 3, 1, None, None),
        (9, 2, 1, None, None),
    ]


def test_top_n_reports_break_ties_by_id_and_skip_nulls(report):
    tied_rows = [(1, 1, 1, 2), (1, 2, 2, 2)]
    assert report(insights.user_top_songs) == [*tied_rows, (3, 1, 3, 1), (9, 1, 2, 1)]
    assert report(insights.user_top_artists) == [*tied_rows, (9, 1, 2, 1)]
    assert report(insights.user_top_genres) == [(1, 1, 1, 4), (9, 1, 1, 1)]
    assert report(insights.hot_songs_by_genre) == [(1, [2, 1], 2, 5)]


def test_artists_rank_by_distinct_followers_and_then_by_id(report):
    top_artists = report(insights.top_followed_artists)
    assert top_artists[:3] == [
        (1, 62, "Artist 62", 2),
        (2, 61, "Artist 61", 1),
        (3, 1, "Artist 1", 0),
    ]
    assert top_artists[-1] == (30, 28, "Artist 28", 0)
    tiers = report(insights.artist_tiers, "artist_id", "tier", "albums")
    assert (
        "".join(tier for _, tier, _ in tiers) == "A" * 8 + "B" * 20 + "C" * 30 + "DDAA"
    )
    assert [album_count for _, _, album_count in tiers] == [0] * 61 + [1]


def test_genre_lists_sort_by_release_date_descending_with_nulls_last(report):
    assert report(insights.genre_song_lists, "place", "song_id") == [
        (1, 2),
        (2, 4),
        (3, 1),
    ]


def test_plan_audiences_include_only_active_non_admin_users(report):
    assert report(insights.plan_audiences, "user_id", "audience") == [(1, "billing")]


def test_reject_reason_identifies_invalid_column(report):
    assert report(rejections_by_reason) == [
        ("play_history", "song_lookup_failed", 1),
        ("songs", "invalid_artist_id", 1),
        ("users", "invalid_email", 1),
    ]
