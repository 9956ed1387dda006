"""Tests for the change feed, the catalog repair report and account erasure."""

from __future__ import annotations

import json
from datetime import date

from tests.records import make_user
from tests.support import (
    InMemorySource,
    list_data_files,
    create_df,
    collect_sorted_rows,
)
from tunemill.days import utc
from tunemill.plans.catalog_upkeep import summarize_repair
from tunemill.silver.changes import snapshot_changes
from tunemill.silver.cleaner import Cleaner
from tunemill.sources.landed import FILE_COLUMNS, LandedFiles

JANUARY, FEBRUARY, MARCH = (utc(f"2025-0{month}-01") for month in (1, 2, 3))


def test_user_snapshots_produce_change_feed(spark):
    users = [make_user(1), make_user(2), make_user(3), make_user(4)]
    users += [
        make_user(1, "2025-02-01", plan=" FREE"),
        make_user(
            2,
            "2025-02-01",
            plan="premium",
            email="new@example.test",
            last_login_at=JANUARY,
        ),
        make_user(3, "2025-02-01", display_name=" "),
        make_user(5, "2025-02-01"),
        make_user(0, "2025-03-01"),
    ]
    cleaner = Cleaner(InMemorySource(spark, users=users), MARCH)
    assert collect_sorted_rows(
        snapshot_changes(cleaner).drop("table_name", "member_id")
    ) == [
        (FEBRUARY, 2, "update", ["email", "plan", "last_login_at"]),
        (FEBRUARY, 3, "delete", []),
        (FEBRUARY, 4, "delete", []),
        (FEBRUARY, 5, "insert", []),
        *((MARCH, user_id, "delete", []) for user_id in (1, 2, 5)),
    ]
    assert (
        collect_sorted_rows(snapshot_changes(cleaner, after=FEBRUARY), "snapshot_at")
        == [(MARCH,)] * 3
    )


def test_landed_snapshots_are_compared_by_entity_and_member(spark):
    def make_song_genres_json(*genre_ids: int) -> str:
        return json.dumps(
            [{"song_id": 1, "genre_id": genre_id} for genre_id in genre_ids]
        )

    contents = [
        (JANUARY, make_song_genres_json(1, 2)),
        (FEBRUARY, make_song_genres_json(2)),
        (FEBRUARY, make_song_genres_json(3, 3)),
    ]
    files = [(f"{n}.json", "song_genres", *file) for n, file in enumerate(contents)]
    changes_df = snapshot_changes(
        Cleaner(LandedFiles(create_df(spark, FILE_COLUMNS, files)), MARCH)
    )
    assert collect_sorted_rows(changes_df) == [
        ("song_genres", FEBRUARY, 1, 1, "delete", []),
        ("song_genres", FEBRUARY, 1, 3, "insert", []),
    ]


def test_repair_summary_reports_changes_per_column(spark):
    songs_schema = "song_id long, play_count long, like_count long"
    song_genres_schema = "song_id long, genre_id long"
    before_and_after = (
        create_df(spark, songs_schema, [(1, play_count, 1), (2, 7, 0)])
        for play_count in (5, 9)
    )
    assert collect_sorted_rows(summarize_repair("songs", *before_and_after)) == [
        ("songs", "like_count", 2, 2, 0, 1, 1),
        ("songs", "play_count", 2, 2, 1, 12, 16),
    ]
    summary_df = summarize_repair(
        "song_genres",
        create_df(spark, song_genres_schema, []),
        create_df(spark, song_genres_schema, [(1, 2)]),
    )
    assert collect_sorted_rows(summary_df) == [
        ("song_genres", "genre_id", 0, 1, 1, None, None)
    ]
