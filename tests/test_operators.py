"""Test the generic operators against brute-force results on random data with a hot key."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tunemill.operators import graphs, overlaps, upserts
from tunemill.operators.ranking import keep_latest
from tunemill.operators.similarity import (
    SimilarityThresholds,
    find_lsh_candidates,
    find_similar_sets,
)
from tunemill.operators.upserts import refresh_changed_days, upsert_first
from tunemill.storage.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_grouped_values(seed: int) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    return [
        (rng.choice([1, 5, 5, 5, n % 9]), n, rng.randint(-5, n)) for n in range(400)
    ]


def make_random_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets of widely varying size, with near and exact duplicates and high-frequency members."""
    rng, sets = random.Random(seed), {}
    for set_id in range(90):
        size = rng.choice([1, 2, 3, 8, 12, 30, 150])
        members = {int(rng.paretovariate(0.35)) % 500 for _ in range(size)}
        if set_id % 3 == 2:
            sample_rate = rng.choice([0.4, 0.7, 1])
            members = {
                m for m in sets[set_id - 1] if rng.random() < sample_rate
            } or members
        sets[set_id] = members
    return sets


def sets_to_df(spark, sets: dict[int, set[int]]):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return create_df(spark, "set_id long, member long", rows)


def test_keep_latest_breaks_ties_by_smallest_row_with_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "🎵"),
        (1, 5, "ｚ"),
        (1, 4, "a"),
        (2, None, None),
    ]
    versions_df = create_df(spark, "id int, changed int, text string", rows)
    assert collect_sorted_rows(keep_latest(versions_df, ["id"], "changed")) == [
        (1, 5, "ｚ"),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "kept"),
    [(10, [*range(5, 1024), *range(87 * 1024, 90_001)]), (1, range(5, 90_001))],
)
def test_candidate_matches_are_pruned_to_batch_id_ranges(
    spark, lake, monkeypatch, broadcast_limit, kept
):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_BLOCKS", broadcast_limit)
    batch_df = create_df(spark, "id long, day int", [(5, 1), (90_000, 1), (None, 1)])
    table = lake.table("events", "day")
    table.append(spark.range(100_000).withColumn("day", F.lit(2)))
    table.append(create_df(spark, batch_df.schema, [(None, 1), (None, 2)]))
    assert collect_sorted_rows(
        upserts.find_candidate_matches(table, batch_df, "id")
    ) == [(None, 1), *((n, 2) for n in kept)]


def test_upsert_and_downstream_refresh_rewrite_only_changed_partitions(spark, lake):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    events_table = lake.gold("events")
    counts_table = lake.gold("counts")

    def upsert_and_refresh(*rows) -> set[date]:
        batch_df = create_df(spark, "id long, day date", list(rows))
        upsert_first(
            events_table,
            batch_df.withColumn("process_date", F.col("day")),
            ["id"],
            ["day"],
        )
        return refresh_changed_days(
            counts_table, events_table, lambda df: df.groupBy("process_date").count()
        )

    assert upsert_and_refresh((1, day2), (2, day3), (2, day3)) == {day2, day3}
    assert upsert_and_refresh((1, day1), (2, day3)) == {day1, day2}
    assert upsert_and_refresh((1, day1), (1, day3)) == set()
    assert upsert_and_refresh() == set()
    assert collect_sorted_rows(counts_table.read()) == [(day1, 1), (day3, 1)]


@pytest.mark.parametrize(
    ("threshold", "min_shared", "min_size"),
    [(Fraction(3, 10), 1, 10), (Fraction(15, 100), 2, 1), (Fraction(2, 3), 1, 1)],
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, threshold, min_shared, min_size
):
    monkeypatch.setattr("tunemill.operators.sets.TILE_ROWS", 3)
    sets = make_random_sets(min_shared + min_size)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= min_size
        and len(x & y) >= max(min_shared, threshold * len(x | y))
    ]
    assert len(expected) > 5
    pairs_df = find_similar_sets(
        sets_to_df(spark, sets), SimilarityThresholds(threshold, min_shared, min_size)
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_minhash_lsh_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(1)
    sets = {
        n: {0, *(n // 4 * 30 + x for x in rng.sample(range(30), 14))}
        for n in range(400)
    }
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if 10 * len(x & y) >= 3 * len(x | y)
    }
    actual = set(
        collect_sorted_rows(
            find_similar_sets(
                sets_to_df(spark, sets), SimilarityThresholds(Fraction(3, 10)), 0.005
            )
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 200


def test_lsh_candidate_count_grows_subquadratically(spark):
    def count_candidates(num_sets: int) -> int:
        base_df = spark.range(num_sets * 20).select(
            F.floor(F.col("id") / 20).alias("set_id"), "id"
        )
        hashed_member = F.pmod(F.xxhash64("id"), F.lit(500))
        sets_df = base_df.select(
            "set_id",
            F.when(F.col("id") % 20 > 1, hashed_member).otherwise(F.col("id") % 20),
        )
        sets_df = sets_df.toDF("set_id", "member")
        return find_lsh_candidates(
            sets_df, sets_df.select("set_id").distinct(), 0.3, 0.05
        ).count()

    assert count_candidates(3200) < 16 * count_candidates(400)


@pytest.mark.parametrize(
    "rare_up_to, listed", [(1, 16), (12, 16), (12, 3), (30, 0), (1000, 16)]
)
def test_top_overlaps_matches_brute_force_for_any_limits(
    spark, monkeypatch, rare_up_to, listed
):
    monkeypatch.setattr(overlaps, "MAX_LISTED_MEMBERS", listed)
    sets, expected = make_random_sets(rare_up_to), []
    for a, members in sets.items():
        candidates = sorted((-len(members & sets[b]), b) for b in sets if b != a)
        expected += [
            (a, b, -n, rank) for rank, (n, b) in enumerate(candidates[:3], 1) if -n >= 2
        ]
    assert collect_sorted_rows(
        overlaps.top_overlaps(sets_to_df(spark, sets), 3, rare_up_to)
    ) == sorted(expected)


def test_top_overlaps_does_not_materialize_all_pairs_for_frequent_members(
    spark, monkeypatch
):
    membership = np.random.default_rng(1).random((2000, 20)) < 0.25
    overlap_matrix = membership.astype(int) @ membership.T
    expected = []
    materialized_dfs = []
    np.fill_diagonal(overlap_matrix, 0)
    for a, counts in enumerate(overlap_matrix):
        top_matches = enumerate(np.argsort(-counts, kind="stable")[:10], 1)
        expected += [
            (a, b, counts[b], rank) for rank, b in top_matches if counts[b] >= 2
        ]

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(overlaps, "materialize", materialize_and_record)
    sets_df = create_df(
        spark, "set_id long, member long", np.argwhere(membership).tolist()
    )
    assert collect_sorted_rows(overlaps.top_overlaps(sets_df, 10)) == sorted(expected)
    assert max(df.count() for df in materialized_dfs) <= 11 * 2000


def test_top_overlaps_avoids_cross_join_when_all_sets_share_two_members(spark):
    sets_df = spark.range(100_000).select(
        F.col("id").alias("set_id"), F.explode(F.lit([1, 2])).alias("member")
    )
    overlaps_df = overlaps.top_overlaps(sets_df, 2)
    assert collect_sorted_rows(overlaps_df.groupBy("b").count()) == [
        (0, 99_999),
        (1, 99_999),
        (2, 2),
    ]


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(10, 60)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    components_df = graphs.connected_components(
        create_df(spark, "a long, b long", edges)
    )
    expected = [
        (2, 1),
        *((n, 10) for n in range(11, 60)),
        *((n, 100) for n in range(101, 400)),
    ]
    assert collect_sorted_rows(components_df) == expected


def test_page_rank_matches_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_SHARD", 4)
    rng = random.Random(4)
    num_nodes = 30
    weights = defaultdict(int)
    for _ in range(300):
        weights[rng.choice([0, rng.randrange(24)]), rng.randrange(28)] += 1
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores_df = graphs.page_rank(
        spark.range(num_nodes).toDF("node"),
        create_df(spark, "origin long, target long, weight long", edges),
    )

    transition_matrix = np.zeros((num_nodes, num_nodes))
    for origin, target, weight in edges:
        transition_matrix[origin, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    assert (
        np.abs(expected - [score for _, score in collect_sorted_rows(scores_df)]).sum()
        < 1e-7
    )
