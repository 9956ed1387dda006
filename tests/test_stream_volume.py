"""Tests for scan and shuffle volume per micro-batch of the play stream, using synthetic plays."""

from __future__ import annotations

from tests.records import make_play, make_song
from tests.support import (
    InMemorySource,
    create_df,
    collect_sorted_rows,
    measure_input_rows,
    measure_shuffle_bytes,
)
from tests.test_shuffle_volume import (
    NUM_PLAYS,
    TEXT_BYTES,
    materialize_plays,
    make_wide_source,
)
from tunemill.adhoc import open_source
from tunemill.operators.upserts import upsert_first
from tunemill.silver.plays import PLAY_ORDER, play_key
from tunemill.sources.schemas import SOURCE_TABLES
from tunemill.streaming.job import read_stream
from tunemill.streaming.plays import SilverPlays

NUM_SONGS = 5000


def test_micro_batch_is_read_once(spark, lake, tmp_path):
    source = make_wide_source(spark, "2025-02-01")
    input_dir = str(tmp_path / "delivered")
    source.read("play_history").write.parquet(input_dir)
    query = SilverPlays(lake, source).start(
        read_stream(spark, input_dir, "play_history")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == NUM_PLAYS


def test_valid_and_rejected_plays_share_one_song_lookup(spark, lake, tmp_path):
    songs_df = create_df(
        spark, SOURCE_TABLES["songs"].schema, [make_song(n) for n in range(NUM_SONGS)]
    )
    songs_df.write.parquet(str(tmp_path / "exports" / "songs.parquet"))
    job = SilverPlays(lake, open_source(spark, str(tmp_path / "exports")))
    plays = [make_play(1, "2025-02-01"), make_play(2, "2025-02-01", song_id=NUM_SONGS)]
    batch_df = InMemorySource(spark, play_history=plays).read("play_history")
    # One scan checks that songs is non-empty; a lookup adds one each for matched and unmatched plays.
    assert (
        NUM_SONGS
        <= measure_input_rows(spark, lambda: job.take_in(batch_df, 0))
        < 4 * NUM_SONGS
    )
    assert collect_sorted_rows(job.result(), "play_id") == [(1,)]
    rejected_df = lake.quarantine(job.name).read()
    assert collect_sorted_rows(rejected_df, "play_id", "reject_reason") == [
        (2, "song_lookup_failed")
    ]


def test_upsert_shuffles_only_by_key_and_date_partition(spark, lake):
    table = lake.silver("play_history")
    table.append(materialize_plays(make_wide_source(spark, "2025-02-01")))
    batch_df = materialize_plays(
        make_wide_source(spark, "2025-02-02", first_id=NUM_PLAYS - 9)
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert_first(table, batch_df, play_key(), PLAY_ORDER)
    )
    assert 0 < shuffle_bytes < 2.5 * NUM_PLAYS * TEXT_BYTES
    assert table.read().count() == 2 * NUM_PLAYS - 10


def test_upsert_handles_nulls_duplicates_and_ties_without_leaking_cache(spark, lake):
    table = lake.table("events", "day")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())

    def upsert_and_collect(*rows) -> list[tuple]:
        batch_df = create_df(spark, "id long, at int, day int, note string", list(rows))
        upsert_first(table, batch_df, ["id"], ["at"])
        return collect_sorted_rows(table.read(), "id", "note")

    upsert_and_collect(
        (None, 5, 1, "old"), (1, 5, 1, "old"), (2, None, 1, "old"), (3, 5, 1, "old")
    )
    updates = [
        (None, 4, 1, "new"),
        (1, 5, 2, "a tie"),
        (3, None, 2, "undated"),
        (4, 1, 2, None),
    ]
    updates += [(2, 9, 2, note) for note in (None, "b", "a", "a")]
    expected = [(None, "new"), (1, "old"), (2, "a"), (3, "old"), (4, None)]
    assert (
        upsert_and_collect(*updates)
        == upsert_and_collect(*updates)
        == upsert_and_collect()
        == expected
    )
    assert set(get_cached_rdds()) <= cached_before
