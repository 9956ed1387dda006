"""Test how often full event rows are shuffled, using synthetic incompressible text payloads."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.records import make_play, make_song
from tests.support import InMemorySource, measure_shuffle_bytes
from tunemill.days import utc
from tunemill.operators.upserts import deduplicate_against_table
from tunemill.plans.incremental_plays import IncrementalPlaysJob
from tunemill.silver.plays import PLAY_ORDER, check_plays, play_key, with_measures
from tunemill.storage.scratch import materialize

NUM_PLAYS = 1000
TEXT_BYTES = 2000


@pytest.fixture
def passes(spark, settings):
    """Return a function that measures an action's shuffle bytes as a multiple of the total payload size."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda action: measure_shuffle_bytes(spark, action) / (
        NUM_PLAYS * TEXT_BYTES
    )


def make_wide_source(spark, play_date: str, first_id: int = 1) -> InMemorySource:
    plays = [
        make_play(
            n,
            play_date,
            user_id=n,
            source=random.Random(n).randbytes(TEXT_BYTES // 2).hex(),
        )
        for n in range(first_id, first_id + NUM_PLAYS)
    ]
    return InMemorySource(spark, play_history=plays, songs=[make_song(1)])


def materialize_plays(source: InMemorySource) -> DataFrame:
    validated = check_plays(source.read("play_history"), source.read("songs"))
    return materialize(with_measures(validated.rows))


def test_deduplication_shuffles_only_events_with_duplicate_keys(spark, lake, passes):
    table = lake.silver("play_history")
    table.append(materialize_plays(make_wide_source(spark, "2025-02-01")))
    batch_df = materialize_plays(
        make_wide_source(spark, "2025-02-02", first_id=NUM_PLAYS - 9)
    )
    deduplicated_rows = []

    def deduplicate_batch() -> None:
        deduplicated_rows.extend(
            deduplicate_against_table(
                table, batch_df, play_key(), PLAY_ORDER, ()
            ).collect()
        )

    assert 0 < passes(deduplicate_batch) < 0.5
    assert sorted(row.play_id for row in deduplicated_rows) == list(
        range(NUM_PLAYS + 1, 2 * NUM_PLAYS - 9)
    )


def test_derived_columns_are_stored_but_not_shuffled(spark, lake, passes):
    table = lake.table("texts", "part")
    df = spark.range(NUM_PLAYS).withColumn("part", F.col("id") % 3)

    def add_text_column(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.withColumn("text", F.randstr(TEXT_BYTES, 1))

    assert 0 < passes(lambda: table.append(df, derive=add_text_column)) < 0.1
    assert table.read().filter(F.length("text") == TEXT_BYTES).count() == NUM_PLAYS


def test_subsequent_incremental_load_shuffles_plays_at_most_twice(spark, lake, passes):
    IncrementalPlaysJob(lake, make_wide_source(spark, "2025-02-01")).run(
        utc("2025-02-02")
    )
    job = IncrementalPlaysJob(
        lake, make_wide_source(spark, "2025-02-03", first_id=NUM_PLAYS)
    )
    assert 0 < passes(lambda: job.run(utc("2025-03-01"))) < 2.5
    assert job.table.read().count() == 2 * NUM_PLAYS - 1
