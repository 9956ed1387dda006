from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import SNAPSHOT_DATES
from tests.records import make_small_catalog, make_song, make_user
from tests.support import InMemorySource, collect_sorted_rows
from tunemill.adhoc import open_silver
from tunemill.days import utc
from tunemill.silver.cleaner import Cleaner
from tunemill.warehouse import dimensions


@pytest.fixture
def silver(spark):
    return lambda **tables: Cleaner(InMemorySource(spark, **tables), utc("2026-01-01"))


def test_dimension_keeps_original_attributes_and_key_and_missing_names_are_null(
    silver, lake
):
    table = lake.warehouse("dim_song")
    dimensions.load_catalog_dimension(
        lake, "dim_song", silver(songs=[make_song(5)]).read
    )
    ((initial_key,),) = collect_sorted_rows(table.read(), "song_key")

    updated_silver = silver(
        **{
            **make_small_catalog(),
            "songs": [make_song(5, title="Renamed"), make_song(1)],
        }
    )
    assert dimensions.load_catalog_dimension(lake, "dim_song", updated_silver.read) == 1
    assert dimensions.load_catalog_dimension(lake, "dim_song", updated_silver.read) == 0
    existing_row, new_row = collect_sorted_rows(
        table.read(), "song_key", "song_id", "title", "artist_name", "load_no"
    )
    assert existing_row == (initial_key, 5, "Song", None, 1)
    assert new_row[1:] == (1, "Song", "Artist", 2) and new_row[0] > initial_key


def test_only_tracked_column_changes_create_scd2_user_version(silver, lake):
    initial_date = date(2025, 1, 1)
    change_date = date(2025, 2, 1)
    table = lake.warehouse("dim_user")
    initial_silver = silver(
        users=[make_user(1), make_user(2), make_user(3), make_user(4)]
    )
    dimensions.load_user_dimension(lake, initial_silver.user_snapshots())
    initial_keys = collect_sorted_rows(table.read(), "user_id", "user_key")

    changes_df = silver(
        users=[
            make_user(1, str(change_date), plan="premium"),
            make_user(2, str(change_date)),
            make_user(3, str(change_date), email="new@example.test"),
            make_user(5, str(change_date)),
        ],
        user_profiles=[
            {
                "profile_id": 1,
                "user_id": 2,
                "country": "urv",
                "snapshot_date": change_date,
            }
        ],
    ).user_snapshots()
    assert dimensions.load_user_dimension(lake, changes_df) == 3
    assert collect_sorted_rows(
        table.read(), "user_id", "effective_date", "expiry_date", "is_current"
    ) == [
        (1, initial_date, date(2025, 1, 31), False),
        (1, change_date, None, True),
        (2, initial_date, date(2025, 1, 31), False),
        (2, change_date, None, True),
        (3, initial_date, None, True),
        (4, initial_date, None, True),
        (5, change_date, None, True),
    ]
    initial_versions_df = table.read().filter(F.col("effective_date") == initial_date)
    assert (
        collect_sorted_rows(initial_versions_df, "user_id", "user_key") == initial_keys
    )

    rows_before = collect_sorted_rows(table.read())
    assert dimensions.load_user_dimension(lake, changes_df) == 0
    assert collect_sorted_rows(table.read()) == rows_before


def test_incremental_snapshot_loads_match_full_rebuild(spark, lake, odd_dir):
    snapshots_df = open_silver(spark, odd_dir).user_snapshots()
    for snapshot_date in SNAPSHOT_DATES:
        dimensions.load_user_dimension(
            lake, snapshots_df.filter(F.col("snapshot_date") == snapshot_date)
        )
    actual_df = lake.warehouse("dim_user").read().drop("user_key")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        dimensions.build_user_history(snapshots_df)
    )
