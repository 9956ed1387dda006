"""Tests for job behavior across multiple runs and after failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.records import make_impression, make_payment, make_play, make_small_catalog
from tests.support import InMemorySource, list_data_files, collect_sorted_rows
from tunemill.days import utc
from tunemill.plans.incremental_plays import IncrementalPlaysJob
from tunemill.plans.late_data import RestatedAggregate
from tunemill.storage.state import Progress

ONE, TWO, THREE = (date(2025, 3, day) for day in (1, 2, 3))
FIRST = utc("2025-03-02 12:00")
SECOND = utc("2025-03-04")
PLAYS = [
    make_play(1, "2025-03-01 09:00"),
    make_play(2, "2025-03-02 12:00"),
    make_play(3, "2025-03-02 12:00:00.000001", user_id=2),
    make_play(None, "2025-03-03 09:00"),
    make_play(1, "2025-03-03 10:00"),
    make_play(9, "2025-03-05"),
]


def raise_os_error(*_):
    raise OSError("out of order")


@pytest.fixture
def source(spark):
    events = {
        "play_history": PLAYS,
        "payments": [make_payment(1, "2025-03-01"), make_payment(2, "2025-03-03")],
        "ad_impressions": [make_impression(1, "2025-03-01")],
    }
    return InMemorySource(spark, **make_small_catalog(), **events)


def test_interrupted_incremental_load_restarts_without_duplicates(lake, source):
    interrupted_job = IncrementalPlaysJob(lake, source)
    interrupted_job.run(FIRST)
    interrupted_job.append(interrupted_job.begin(), SECOND)
    assert interrupted_job.state.read() == Progress(1, FIRST)
    assert collect_sorted_rows(lake.audit.runs(), "run_id", "status") == [
        (1, "success"),
        (2, "running"),
    ]

    IncrementalPlaysJob(lake, source).run(SECOND)
    assert collect_sorted_rows(interrupted_job.table.read(), "run_id", "play_id") == [
        (1, 1),
        (1, 2),
        (2, None),
        (2, 3),
    ]
    assert collect_sorted_rows(lake.audit.runs(), "run_id", "status") == [
        (1, "success"),
        (2, "success"),
    ]


def test_late_play_supersedes_duplicate_and_drops_emptied_partition(
    spark, lake, source
):
    aggregate = RestatedAggregate(lake, "daily_genre_stats")
    songs_df = source.read("songs")

    def ingest_plays(*plays: dict) -> set[date]:
        return aggregate.take_in(
            InMemorySource(spark, play_history=list(plays)).read("play_history"),
            songs_df,
        )

    ingest_plays(make_play(1, "2025-03-02"), make_play(2, "2025-03-03"))
    assert ingest_plays(make_play(1, "2025-03-01"), make_play(2, "2025-03-03")) == {
        ONE,
        TWO,
    }
    assert aggregate.table.partitions() == {ONE, THREE}
