"""Data skew tests for reports, using synthetic data in which one song has 75% of the plays."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    measure_max_task_shuffle_rows,
    run_sql,
)
from tunemill.days import utc
from tunemill.definitions import SqlDefinitions
from tunemill.gold import queries as gold
from tunemill.insights import queries as insights
from tunemill.plans import queries as jobs
from tunemill.sources.schemas import SOURCE_TABLES

PLAYS, SONGS = 12_000, 200
LARGE_CATALOG_WITHOUT_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EXACT_REPORTS = [
    jobs.restate_late_days,
    insights.hot_songs_by_genre,
]


@pytest.fixture(scope="module")
def hit_dir(spark, tmp_path_factory) -> str:
    def make_play(n: int) -> dict:
        played_at = utc("2025-11-15") + timedelta(minutes=2 * n)
        return {
            "play_id": n % (PLAYS - 50),
            "user_id": n % 499 + 1,
            "song_id": 1 if n % 4 else n // 4 % (SONGS + 5),
            "played_at": played_at,
            "duration_played": n % 211,
            "source": ("home", "radio", None)[n % 3],
            "arrived_at": played_at + timedelta(days=n % 3),
        }

    def make_song(n: int) -> dict:
        return {
            "song_id": n,
            "artist_id": n % 30,
            "genre_id": n % 7,
            "duration": 100 + n,
        }

    data_dir = tmp_path_factory.mktemp("hit")
    tables = {
        "play_history": map(make_play, range(PLAYS)),
        "songs": map(make_song, range(SONGS)),
    }
    for name, rows in tables.items():
        df = create_df(spark, SOURCE_TABLES[name].schema, list(rows))
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", EXACT_REPORTS)
def test_report_avoids_shuffle_skew_on_hot_key(spark, hit_dir, settings, report):
    settings(LARGE_CATALOG_WITHOUT_SKEW_HANDLING)
    expected = run_sql(hit_dir, SqlDefinitions().sql(report.__name__))
    max_task_rows = measure_max_task_shuffle_rows(
        spark, lambda: assert_same_rows(report(spark, hit_dir), expected)
    )
    assert expected.num_rows > 0 and 0 < max_task_rows < PLAYS / 2


def test_percentiles_avoid_shuffle_skew_on_hot_key(spark, hit_dir, settings):
    settings(LARGE_CATALOG_WITHOUT_SKEW_HANDLING)
    percentiles_df = insights.approx_listen_percentiles(spark, hit_dir)
    assert 0 < measure_max_task_shuffle_rows(spark, percentiles_df.collect) < PLAYS / 2
    clean_plays = run_sql(hit_dir, SqlDefinitions().sql("silver_play_history"))
    assert sum(row.plays for row in percentiles_df.collect()) == clean_plays.num_rows
