"""Tests for the streaming jobs, with randomly ordered input and a restart after each batch."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import create_df, collect_sorted_rows
from tunemill.adhoc import open_silver, open_source
from tunemill.days import utc
from tunemill.silver.events import check_follows
from tunemill.sources.landed import FILE_COLUMNS
from tunemill.storage.table import Table
from tunemill.streaming.job import StreamJob, read_stream
from tunemill.streaming.plays import ListeningSessions, SilverPlays, TrendingSongs
from tunemill.streaming.reactions import ArtistFollowers, LikeAttribution

NUM_BATCHES = 3
HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job over all input batches. Two batches fail once, each after a different write."""

    def stage_batch(table: str, batch_index: int):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        input_dir = tmp_path / "deliveries" / table
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[batch_index::NUM_BATCHES]),
            input_dir / f"{batch_index}.parquet",
        )
        return read_stream(spark, str(input_dir), table)

    def run_with_injected_failure(
        job: StreamJob, streams: list, table_name: str
    ) -> None:
        original_replace = Table.replace

        def replace_then_fail(table: Table, *args, **kwargs) -> int:
            rows_written = original_replace(table, *args, **kwargs)
            if Path(table.path).name == table_name:
                raise OSError("power cut")
            return rows_written

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Table, "replace", replace_then_fail)
            job.catch_up(*streams)

    def run(job: StreamJob, *failure_tables: str) -> list[tuple]:
        for batch_index, failure_table in zip(
            range(NUM_BATCHES), (None, *failure_tables), strict=True
        ):
            streams = [stage_batch(table, batch_index) for table in job.inputs]
            if failure_table:
                run_with_injected_failure(job, streams, failure_table)
            job.catch_up(*streams)
        return collect_sorted_rows(job.result())

    return run


def read_raw_events(odd_dir: str, table: str, timestamp_col: str) -> list[dict]:
    rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
    return [
        r
        for r in rows
        if (r["user_id"] or 0) > 0 and (r["song_id"] or 0) > 0 and r[timestamp_col]
    ]


def read_distinct_plays(odd_dir: str, shortest: int) -> list[tuple]:
    plays = read_raw_events(odd_dir, "play_history", "played_at")
    plays_with_duration = [row for row in plays if row["duration_played"] is not None]
    eligible_plays = [
        row for row in plays_with_duration if row["duration_played"] >= shortest
    ]
    return sorted(
        {(row["user_id"], row["played_at"], row["song_id"]) for row in eligible_plays}
    )


def test_streaming_plays_and_quarantine_match_batch_results(
    spark, lake, odd_dir, replay
):
    job = SilverPlays(lake, open_source(spark, odd_dir))
    batch_result = open_silver(spark, odd_dir).clean("play_history")
    assert replay(job, job.name, "plays") == collect_sorted_rows(
        batch_result.rows.drop("session_id", "process_date")
    )
    assert collect_sorted_rows(
        lake.quarantine(job.name).read().drop("batch")
    ) == collect_sorted_rows(batch_result.rejected)


def test_trending_songs_count_late_plays_in_event_time_windows(lake, odd_dir, replay):
    counts_by_window = defaultdict(Counter)
    for _, played_at, song_id in read_distinct_plays(odd_dir, shortest=21):
        latest_start = played_at.replace(
            hour=played_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for hours in (0, 6, 12, 18):
            counts_by_window[latest_start - timedelta(hours=hours)][song_id] += 1
    expected = [
        (window_start, rank, song_id, play_counts[song_id])
        for window_start, play_counts in sorted(counts_by_window.items())
        for rank, song_id in enumerate(
            sorted(play_counts, key=lambda s: (-play_counts[s], s))[:10], 1
        )
    ]
    assert replay(TrendingSongs(lake), "charts", "listens") == expected


def test_late_plays_merge_sessions_including_across_midnight(lake, odd_dir, replay):
    sessions = []
    for user_id, played_at, _ in read_distinct_plays(odd_dir, shortest=0):
        if (
            sessions
            and sessions[-1][0] == user_id
            and played_at - sessions[-1][2] <= HALF_HOUR
        ):
            sessions[-1] = (user_id, sessions[-1][1], played_at, sessions[-1][3] + 1)
        else:
            sessions.append((user_id, played_at, played_at, 1))
    assert replay(ListeningSessions(lake), "session_parts", "plays") == sessions


def test_likes_are_attributed_to_plays_regardless_of_arrival_order(
    lake, odd_dir, replay
):
    plays_by_key, expected = defaultdict(list), set()
    for row in read_raw_events(odd_dir, "play_history", "played_at"):
        source = (row["source"] or "").strip().lower()
        plays_by_key[row["user_id"], row["song_id"]].append((row["played_at"], source))
    for like in read_raw_events(odd_dir, "likes", "liked_at"):
        join_key, liked_at = (like["user_id"], like["song_id"]), like["liked_at"]
        if play_times := [
            ts
            for ts, _ in plays_by_key[join_key]
            if liked_at - HALF_HOUR <= ts <= liked_at
        ]:
            sources = [
                source
                for ts, source in plays_by_key[join_key]
                if ts == max(play_times) and source
            ]
            expected.add(
                (*join_key, liked_at, max(play_times), min(sources, default=None))
            )
    assert len(expected) > 20
    assert replay(LikeAttribution(lake), "matches", "events") == sorted(expected)


def test_followers_are_deduplicated_and_unreadable_files_are_quarantined(
    spark, lake, odd_dir, replay
):
    follows_df = check_follows(open_source(spark, odd_dir).read("follows")).rows
    followers = defaultdict(set)
    follow_times = defaultdict(list)
    for artist_id, user_id, followed_at in collect_sorted_rows(
        follows_df, "artist_id", "user_id", "followed_at"
    ):
        followers[artist_id].add(user_id)
        follow_times[artist_id] += [followed_at] if followed_at else []
    expected = [
        (a, len(followers[a]), min(follow_times[a]), max(follow_times[a]))
        for a in sorted(followers)
    ]
    assert replay(ArtistFollowers(lake), "known_pairs", "counts") == expected
    assert lake.quarantine("artist_followers_files").read().count() == 2


def test_small_follows_batch_rewrites_only_affected_buckets(spark, lake):
    def process_batch(
        job: ArtistFollowers, batch_id: int, *pairs: tuple[int, int]
    ) -> None:
        defaults = {"follow_id": 1, "followed_at": "2025-03-01"}
        content = json.dumps(
            [{"artist_id": a, "user_id": u, **defaults} for a, u in pairs]
        )
        files_df = create_df(
            spark, FILE_COLUMNS, [("a.json", "follows", utc("2025-03-01"), content)]
        )
        job.take_in(job.prepare(files_df), batch_id)

    process_batch(
        ArtistFollowers(lake, buckets=8),
        0,
        *((artist_id, 1) for artist_id in range(1, 100)),
    )
    job = ArtistFollowers(lake)
    process_batch(job, 1, (7, 1), (7, 2))
    assert len(job.counts.partitions()) == 8
    assert (
        len(job.counts.changed_since(1)) == len(job.known_pairs.changed_since(1)) == 1
    )
    assert collect_sorted_rows(
        job.result().filter("followers > 1"), "artist_id", "followers"
    ) == [(7, 2)]
