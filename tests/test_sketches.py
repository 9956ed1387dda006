"""Test approximate queries against exact results."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.support import get_data_dir, run_reference_query, collect_sorted_rows, table
from tunemill.insights import queries as insights
from tunemill.insights.sketches import (
    MAX_TRACKED_SONGS,
    PERCENTILES,
    estimate_monthly_hits,
)


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_data_dir(request.param)


@pytest.fixture(scope="module")
def plays(folder) -> pd.DataFrame:
    plays = run_reference_query(folder, "silver_play_history")
    return plays.assign(
        month_start=plays.played_at.dt.to_period("M").dt.start_time.dt.date
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder, plays):
    estimates = table(insights.approx_listen_percentiles(spark, folder))
    groups = plays.groupby(["month_start", "genre_id"]).duration_played
    assert len(estimates) == len(groups.size())
    for row in estimates.to_dict("records"):
        durations = groups.get_group((row["month_start"], row["genre_id"])).to_numpy()
        assert row["plays"] == len(durations)
        for column, quantile in PERCENTILES.items():
            assert row[column] in durations
            assert (durations <= row[column]).mean() >= quantile - 0.005
            assert (durations < row[column]).mean() <= quantile + 0.005


def test_heavy_hitters_include_all_frequent_songs_and_exclude_infrequent_songs(
    spark, folder, plays
):
    key_cols = ["month_start", "song_id"]
    estimates = table(insights.approx_heavy_songs(spark, folder)).set_index(key_cols)
    exact_counts = plays.groupby(key_cols).size()
    monthly_totals = exact_counts.groupby("month_start").transform("sum")
    shares = exact_counts / monthly_totals
    assert set(shares.index[shares >= 0.005]) <= set(estimates.index)
    assert (shares[estimates.index] >= 0.003).all()
    assert (estimates.month_plays == monthly_totals[estimates.index]).all()
    assert (
        (estimates.estimated_plays - exact_counts[estimates.index]).abs()
        <= 0.001 * estimates.month_plays
    ).all()


def test_heavy_hitter_error_is_bounded_when_cardinality_exceeds_sketch_capacity(spark):
    total_plays = 100 * MAX_TRACKED_SONGS
    song_id_expr = "case when id % 10000 < 50 then -1 when id % 10000 < 79 then -2 else id end as song_id"
    plays_df = spark.range(total_plays).selectExpr(
        song_id_expr, "timestamp_seconds(0) as played_at"
    )
    (heavy_hitter,) = estimate_monthly_hits(plays_df).collect()
    assert (
        heavy_hitter.song_id == -1
        and abs(heavy_hitter.estimated_plays - 0.005 * total_plays)
        <= 0.001 * total_plays
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_approx_similar_listeners_has_no_false_positives_and_90_percent_recall(
    spark, odd_dir, scale
):
    data_dir = odd_dir if scale == "odd" else get_data_dir(scale)
    expected = set(
        run_reference_query(data_dir, "similar_listeners").itertuples(
            index=False, name=None
        )
    )
    actual = collect_sorted_rows(insights.approx_similar_listeners(spark, data_dir))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= len(expected) * 9 // 10 > 0
