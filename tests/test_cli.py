from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tunemill import cli
from tunemill.insights.exports import read_segments, read_song_weights
from tunemill.streaming.ads import DailyAdStats


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *options: cli.main([command, "--lake", lake.root, *options])


def test_pipeline_stages_run_individually(spark, lake, run, odd_dir, tmp_path, capsys):
    source_args = ("--source", odd_dir, "--start", "2026-01-01")
    assert run("extract", *source_args, "--triggered-by", "nightly") == 0
    assert run("silver", *source_args, "--no-json") == 0
    assert run("gold", "--day", "2025-07-01") == 0
    assert lake.gold("hourly_stats").partitions() == {date(2025, 7, 1)}
    assert run("marts") == 1
    assert run("export", "--to", str(tmp_path / "out")) == 0
    assert not read_song_weights(spark, str(tmp_path / "out/song_weights")).isEmpty()
    assert not read_segments(spark, str(tmp_path / "out/user_segments")).isEmpty()
    assert run("audit") == 0
    assert "nightly" in capsys.readouterr().out
    failed_steps_df = lake.audit.steps().filter("status = 'failed'")
    assert collect_sorted_rows(failed_steps_df, "table_name") == [
        ("user_plan_distribution",),
        ("user_plan_monthly",),
    ]


def test_stream_processes_available_data_and_stops(lake, run, odd_dir, tmp_path):
    (tmp_path / "ad_impressions").mkdir()
    shutil.copy(f"{odd_dir}/ad_impressions.parquet", tmp_path / "ad_impressions")
    assert run("stream", "daily_ad_stats", "--deliveries", str(tmp_path)) == 0
    assert not DailyAdStats(lake).result().isEmpty()


def test_missing_source_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="--source"):
        run("etl")


def test_conflicting_options_are_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("gold", "--day", "2025-03-01", "--since", "2025-01-01")
    assert "not allowed with" in capsys.readouterr().err


def test_missing_lake_fails_without_creating_directory(run, lake, caplog):
    assert run("marts") == 1
    assert "no lake" in caplog.text and not Path(lake.root).exists()
