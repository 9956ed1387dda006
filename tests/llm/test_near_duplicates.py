from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    make_documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tunemill.llm.buckets import assign_tiles
from tunemill.llm.embeddings import find_near_duplicate_vectors
from tunemill.llm.hyperplanes import SIGNATURE_BITS, LshTables
from tunemill.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def shingles(text: str | None) -> set:
    words = split_on_whitespace(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("tile_rows", [4, 512])
def test_document_clusters_match_brute_force(spark, tile_rows):
    rng = random.Random(1)
    edit_chain = [generate_text(1, 120)]
    for _ in range(15):
        edit_chain.append(mutate_text(edit_chain[-1], 2, rng))
    variants = [mutate_text(generate_text(2, 150), i % 6, rng) for i in range(80)]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(10 + size, size)}"
        for size in range(5, 35)
    ]
    long_texts = [
        generate_text(4, 30_000),
        generate_text(4, 36_000),
        generate_text(4, 20_000),
    ]
    at_and_below_threshold = [
        generate_text(5, 7),
        generate_text(5, 8),
        generate_text(6, 78),
        generate_text(6, 104),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *long_texts,
        *at_and_below_threshold,
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(find_components(len(texts), edges))
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), MinHash(tile_rows=tile_rows)
    )
    assert collect_sorted_rows(result_df) == expected


def test_handles_duplicate_and_null_document_ids(spark):
    rows = [("a", 1), ("a", 1), ("A", 2), ("A", 2), ("a", None)]
    rows += [("b", 3), ("c", 3), ("", 4), ("", 5)]
    docs_df = with_conflicting_columns(
        create_df(spark, "text string, doc_id long", rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, "a"), (1, "a"), (3, "b"), (3, "c"), (4, ""), (5, "")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected


def test_keeps_one_row_per_redelivered_document(spark):
    rows = [(1, "a", "web"), (1, "a", "books"), (1, "a", "web"), (2, None, "web")] * 2
    docs_df = create_df(spark, "doc_id long, text string, source string", rows)
    deduped_df = drop_near_duplicates(
        docs_df.withColumn("count", F.create_map("source", "doc_id"))
    )
    assert collect_sorted_rows(deduped_df, *docs_df.columns) == [
        (1, "a", "books"),
        (2, None, "web"),
    ]


@pytest.mark.parametrize("tile_rows", [8, 512])
def test_vector_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=16) + rng.normal(0, noise, (size, 16))
        for noise, size in [(0, 20), (0.02, 60), (0.2, 60), (0.35, 60), (9, 60)]
    ]
    vectors = rng.permutation(np.concatenate([*clusters, clusters[2][:10]]))
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(
            find_components(len(vectors), np.argwhere(adjacency).tolist())
        )
    ]
    vectors_df = create_df(
        spark, EMBEDDING_SCHEMA, list(zip(range(len(vectors)), vectors, labels))
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, within="label", miss_rate=1e-6, tile_rows=tile_rows
    )
    assert collect_sorted_rows(result_df) == expected


def test_links_pairs_just_above_cosine_threshold_but_not_below(spark):
    n_pairs = 1500
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(2 * n_pairs, 64, 2))).Q
    angles = np.arccos(np.repeat([0.93001, 0.92999], n_pairs))[:, None]
    rotated = planes[..., 0] * np.cos(angles) + planes[..., 1] * np.sin(angles)
    vectors = np.stack([planes[..., 0], rotated], axis=1).reshape(-1, 64)
    vectors_df = create_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(vectors.tolist()))
    )
    link_counts = [
        count
        for _, count in collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df), "vec_id", "n_links"
        )
    ]
    assert link_counts[: 2 * n_pairs].count(1) >= 0.995 * 2 * n_pairs
    assert not any(link_counts[2 * n_pairs :])


@pytest.mark.parametrize("vectors", [100, 10**6, 10**10])
def test_lsh_tables_meet_target_miss_rate_across_dataset_sizes(vectors):
    tables = LshTables.for_search(vectors, threshold=0.93, miss_rate=0.01, seed=0)
    flipped_bits = (
        np.random.default_rng(3).random((50_000, SIGNATURE_BITS))
        < math.acos(0.93) / math.pi
    )
    signature_xor = np.packbits(flipped_bits, axis=1).view(np.int64)
    no_shared_bucket = np.logical_and.reduce(
        [(signature_xor & mask).any(axis=1) for mask in tables.masks]
    )
    missed = no_shared_bucket | (flipped_bits.sum(axis=1) > tables.most_differing)
    assert 0.004 < missed.mean() < 0.013


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [3.0, 4.0], None), (31, [3.0, 4.0], None), (32, [3.0, 4.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(1, [3.0, 4.0], 1), (1, [3.0, 4.0], 1), (None, [3.0, 4.0], 1)]
    rows += [(2, [3e300, 4e300], 1), (3, [3e-300, 4e-300], 1)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows)),
        within="label",
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents(spark, []))) == []
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(create_df(spark, EMBEDDING_SCHEMA, []))
        )
        == []
    )


def test_tiles_are_bounded_and_cover_each_cross_cluster_pair_once(spark):
    cluster_by_id = {
        member_id: 0 if member_id < 400 else member_id for member_id in range(430)
    }
    members = [(member_id, 1, cluster) for member_id, cluster in cluster_by_id.items()]
    members += [(member_id, 2, 0) for member_id in range(400)]
    tiled_df = assign_tiles(
        create_df(spark, "id long, bucket long, cluster long", members), tile_rows=10
    )
    tiles = defaultdict(list)
    for tile, member_id, side in collect_sorted_rows(tiled_df, "tile", "id", "side"):
        tiles[tile].append((member_id, side))
    pair_counts = Counter(
        (a, b)
        for tile in tiles.values()
        for (a, side), (b, other_side) in combinations(tile, 2)
        if side == -other_side and cluster_by_id[a] != cluster_by_id[b]
    )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(cluster_by_id, 2) if b >= 400
    }
    assert max(map(len, tiles.values())) < 40
    assert sum(map(len, tiles.values())) == 400 * 3 + 30 * 43
