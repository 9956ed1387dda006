"""Tests for landed JSON files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

from tests.support import create_df, collect_sorted_rows
from tunemill.days import utc
from tunemill.silver.cleaner import Cleaner, StagingCleaner
from tunemill.silver.store import SilverStore
from tunemill.sources.landed import (
    FILE_COLUMNS,
    LandedFiles,
    audit_files,
    read_landing_folder,
)

EARLY, LATE = utc("2025-03-01"), utc("2025-03-02")
JSON_FORMAT_CASES = {
    ' [{"a": 1},\n {"a": {"b": []}}] ': ("array", 2),
    "[]": ("array", 0),
    '{\n  "a": 1\n}': ("object", 1),
    "{}": ("object", 1),
    '{"a": 1}\r\n \n{"a": "}"}\n': ("lines", 2),
    "": ("unreadable", 0),
    " \n": ("unreadable", 0),
    "null": ("unreadable", 0),
    '"text"': ("unreadable", 0),
    '[{"a": 1}, {"a"': ("unreadable", 0),
    '[{"a": 1}, {"a": 2}': ("unreadable", 0),
    '[{"a": 1}, 2]': ("unreadable", 0),
    '[{"a": 1}, null]': ("unreadable", 0),
    '[{"a": 1}, ""]': ("unreadable", 0),
    '[[{"a": 1}]]': ("unreadable", 0),
    '[{"a": 1}] trailing': ("unreadable", 0),
    '[{"a": 1}]\n[{"a": 2}]': ("unreadable", 0),
    '{"a": 1} {"a": 2}': ("unreadable", 0),
    '{"a": 1}, {"a": 2}': ("unreadable", 0),
    '{"a": 1}\n{"a":': ("unreadable", 0),
    '{"a": [1': ("unreadable", 0),
    "{'a': 1}": ("unreadable", 0),
    '{"a": 1},null] junk': ("unreadable", 0),
    '{"a": 1},{"row_count": "x"}] junk': ("unreadable", 0),
    '{"a": NaN}': ("unreadable", 0),
}


def landed(spark, table_name: str, *contents: str) -> LandedFiles:
    files = [
        (f"{index}.json", table_name, LATE, content)
        for index, content in enumerate(contents)
    ]
    return LandedFiles(create_df(spark, FILE_COLUMNS, files))


def test_audit_detects_json_format_and_flags_malformed_files(spark):
    audit_df = audit_files(landed(spark, "follows", *JSON_FORMAT_CASES).files)
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(audit_df, "file_path", "form", "record_count")
    }
    assert {
        content: actual[f"{n}.json"] for n, content in enumerate(JSON_FORMAT_CASES)
    } == JSON_FORMAT_CASES


def test_audit_validates_record_counts_against_sidecar_files(spark):
    files = [
        ("a.json", "t", EARLY, "[{}]"),
        ("a_metadata.json", "t", EARLY, '{"row_count": 1}'),
        ("b.json", "t", LATE, "[{}]"),
        ("b_metadata.json", "t", LATE, '{"row_count": 2}'),
        ("c.json", "u", EARLY, "[{}]"),
        ("c_metadata.json", "u", LATE, '{"row_count": "many"}'),
        ("d.json", "t", LATE, "["),
    ]
    audit_df = audit_files(create_df(spark, FILE_COLUMNS, files))
    assert collect_sorted_rows(
        audit_df, "file_path", "declared_count", "counts_match", "is_latest"
    ) == [
        ("a.json", 1, True, False),
        ("b.json", 2, False, True),
        ("c.json", None, None, True),
        ("d.json", None, None, True),
    ]


def test_only_json_true_makes_a_playlist_public(spark):
    flags = ["true", '"true"', "1", "null", "false"]
    lines = [
        f'{{"playlist_id": "{n}", "user_id": 1, "name": "x", "is_public": {flag}}}'
        for n, flag in enumerate(flags, 1)
    ]
    playlists_df = Cleaner(landed(spark, "playlists", "\n".join(lines)), LATE).read(
        "playlists"
    )
    assert collect_sorted_rows(playlists_df, "playlist_id", "is_public") == [
        (n, n == 1) for n in range(1, 6)
    ]


def test_string_fields_reject_json_objects_and_arrays(spark):
    names = ['{"x": 1}', "[]", "null", '"[]"', "1999"]
    lines = [
        f'{{"playlist_id": {n}, "user_id": 1, "name": {name}}}'
        for n, name in enumerate(names, 1)
    ]
    cleaned = Cleaner(landed(spark, "playlists", "\n".join(lines)), LATE).clean(
        "playlists"
    )
    assert collect_sorted_rows(cleaned.rows, "playlist_id", "name") == [
        (4, "[]"),
        (5, "1999"),
    ]
    assert (
        collect_sorted_rows(cleaned.rejected, "reject_reason")
        == [("invalid_name",)] * 3
    )


def test_follows_allow_unparseable_timestamps_but_quarantine_nulls_and_malformed_files(
    spark, lake
):
    follows = [
        f'{{"follow_id": {n}, "user_id": {n}, "artist_id": 1, "followed_at": {followed_at}}}'
        for n, followed_at in enumerate(
            ['"2025-03-01 07:00:00+07:00"', '"soon"', "null"], 1
        )
    ]
    store = SilverStore(lake)
    store.publish(
        StagingCleaner(landed(spark, "follows", *follows, "[{"), LATE), "follows"
    )
    assert collect_sorted_rows(
        store.read("follows"), "follow_id", "followed_at", "process_date"
    ) == [
        (1, EARLY, LATE.date()),
        (2, None, LATE.date()),
    ]
    assert collect_sorted_rows(
        lake.quarantine("follows").read(), "follow_id", "file_path"
    ) == [(3, "2.json")]
    quarantined_files_df = lake.quarantine("follows_files").read()
    assert collect_sorted_rows(quarantined_files_df, "file_path", "reject_reason") == [
        ("3.json", "unreadable_file")
    ]
    assert "content" not in quarantined_files_df.columns


def test_landing_folder_reads_each_table_from_its_latest_snapshot(spark, tmp_path):
    payment_fields = (
        '"user_id": 1, "amount": "9.90", "plan": "solo", "duration_days": 30'
    )
    files = {
        "catalog/genres/2025_03_01_00_00_00.json": '[{"id": 1, "name": "old"}]',
        "catalog/genres/2025_03_02_00_00_00.json": '[{"id": 2, "name": "new wave"}]',
        "catalog/genres/2025_03_02_00_00_00_metadata.json": '{"row_count": 1}',
        "events/payments/all.json": f'{{"payment_id": 7, {payment_fields}, "paid_at": "2025-03-01"}}',
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    cleaner = Cleaner(LandedFiles(read_landing_folder(spark, str(tmp_path))), LATE)
    assert collect_sorted_rows(cleaner.read("genres"), "genre_id", "name") == [
        (2, "New Wave")
    ]
    assert collect_sorted_rows(cleaner.read("payments"), "amount", "paid_at") == [
        (9.9, EARLY)
    ]
    assert all("/payments/" in file for file in cleaner.read("payments").inputFiles())
