"""Example-based tests for the boundary conditions of the reports."""

from __future__ import annotations

from datetime import date

import pandas as pd

from tests.records import make_payment, make_play
from tests.support import (
    InMemorySource,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    table,
)
from tunemill.days import utc
from tunemill.insights import networks, subscriptions
from tunemill.insights import queries as insights
from tunemill.plans.late_data import missed_by_daily_extraction
from tunemill.silver.events import clean_payments


def make_subscriptions(spark, *periods: tuple):
    rows = [
        (subscription_id, 1, "solo", utc(start), end and utc(end), status)
        for subscription_id, (start, end, status) in enumerate(periods, 1)
    ]
    return InMemorySource(spark, subscriptions=rows).read("subscriptions")


def test_subscription_periods_merge_when_contiguous_and_split_on_gaps(spark):
    subscriptions_df = make_subscriptions(
        spark,
        ("2025-01-01", "2025-03-01", "expired"),
        ("2025-01-10", "2025-01-20", "active"),
        ("2025-03-01", "2025-04-01", "active"),
        ("2025-03-15", "2025-06-01", "cancelled"),
        ("2025-04-01 00:00:00.000001", None, "active"),
        ("2025-09-01", "2025-10-01", "active"),
        ("2025-11-01", "2025-11-01", "active"),
    )
    assert collect_sorted_rows(
        subscriptions.merge_subscription_periods(subscriptions_df)
    ) == [
        (1, 1, utc("2025-01-01"), utc("2025-04-01"), 3),
        (1, 2, utc("2025-04-01 00:00:00.000001"), None, 2),
    ]


def test_payment_reconciliation_prefers_subscription_with_matching_end_date(spark):
    source = InMemorySource(
        spark, payments=[make_payment(n, f"2025-0{n}-01") for n in (1, 2, 3)]
    )
    subscriptions_df = make_subscriptions(
        spark,
        ("2025-01-01", "2025-02-01", "active"),
        ("2025-01-01", "2025-01-31", "cancelled"),
        ("2025-02-01", None, "active"),
    )
    reconciled_df = subscriptions.reconcile_payments(
        clean_payments(source.read("payments")).rows, subscriptions_df
    )
    assert collect_sorted_rows(
        reconciled_df, "payment_id", "subscription_id", "outcome"
    ) == [
        (1, 2, "ok"),
        (2, 3, "wrong_end"),
        (3, None, "missing"),
    ]


def test_midnight_event_is_due_in_same_day_extraction(spark):
    arrivals = ["2025-03-02", "2025-03-05", "2025-03-05 00:00:01"]
    plays = [
        make_play(1, "2025-03-02", arrived_at=utc(arrival)) for arrival in arrivals
    ]
    plays += [
        make_play(2, "2025-03-02 00:00:00.000001"),
        make_play(3, "2025-03-02", played_at=None),
    ]
    raw_df = InMemorySource(spark, play_history=plays).read("play_history")
    assert collect_sorted_rows(
        missed_by_daily_extraction({"play_history": raw_df}).drop("source_table")
    ) == [
        (date(2025, 3, 2), 3, 2, 1, utc(arrivals[-1])),
        (date(2025, 3, 3), 1, 0, 0, None),
    ]


def test_artist_clusters_are_transitive_and_require_two_shared_followers(spark):
    audiences = {
        1: [1, 2],
        2: [1, 2, 3, 4],
        3: [3, 4],
        4: [3, 4],
        5: [9],
        6: [9],
        7: range(3, 20),
    }
    rows = [(artist, user) for artist, users in audiences.items() for user in users]
    clusters_df = networks.cluster_artists_by_audience(
        create_df(spark, "artist_id long, user_id long", rows)
    )
    expected = [(artist, 1, 4) for artist in (1, 2, 3, 4)] + [
        (n, n, 1) for n in (5, 6, 7)
    ]
    assert (
        collect_sorted_rows(clusters_df, "artist_id", "cluster_id", "cluster_size")
        == expected
    )


def test_song_flow_scores_converge_to_pagerank_fixed_point(spark, odd_dir):
    ranks = (
        table(insights.song_flow_rank(spark, odd_dir)).set_index("song_id").sort_index()
    )
    edges = run_reference_query(odd_dir, "song_transitions")
    assert set(ranks.index) == set(
        run_reference_query(odd_dir, "silver_play_history").song_id
    )

    def sum_by_node(values: pd.Series, node_column: str) -> pd.Series:
        return (
            values.groupby(edges[node_column]).sum().reindex(ranks.index, fill_value=0)
        )

    assert ranks.in_weight.equals(sum_by_node(edges.weight, "target"))
    assert ranks.out_weight.equals(sum_by_node(edges.weight, "origin"))
    inflow = 0.85 * sum_by_node(
        edges.weight * edges.origin.map(ranks.score / ranks.out_weight), "target"
    )
    assert (inflow + (1 - inflow.sum()) / len(ranks) - ranks.score).abs().sum() < 1e-7
