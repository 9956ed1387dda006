"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets a small set of half keys, each built from a few minhashes. Every pair of half
keys forms the key of one LSH table (Andoni and Indyk, 2006). With the defaults, 60 minhashes give
190 tables of six hashes each, where standard banding would need 1,140. Only half keys shared with
another document are paired, so a document with no collisions costs just 20 narrow rows.

Every edge is verified against the full shingle sets, with shingles identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.buckets import (
    TILE_ROWS,
    select_most_frequent_leaders,
    assign_tiles,
    find_shared_buckets,
)
from tunemill.llm.columns import sanitize_text
from tunemill.llm.tasks import map_texts, map_tiles, find_run_boundaries
from tunemill.llm.words import mix64, hash_words_per_text
from tunemill.operators.graphs import connected_components
from tunemill.operators.joins import lookup_join
from tunemill.operators.ranking import top_per_group
from tunemill.storage.scratch import materialize

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    Each shingle is `shingle_words` words long. With the defaults, the false negative rate is 3 in
    10,000 at exactly 75% similarity and under one in a million at 85%. `tile_rows` controls memory
    use per task and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    half_keys: int = 20
    hashes_per_half: int = 3
    seed: int = 0
    tile_rows: int = TILE_ROWS

    def signature(self, text: Column | str) -> Column:
        """Return the shingle count, plus digest, half keys and parity sketch (null if empty)."""
        permutations = self._odd_numbers(self.half_keys * self.hashes_per_half)[:, None]

        def compute_signature(shingles: np.ndarray) -> tuple:
            if not len(shingles):
                return 0, None, None, None
            batch_starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
            min_hashes = np.minimum.reduce(
                [
                    (permutations * shingles[i : i + _SHINGLE_BATCH_SIZE]).min(1)
                    for i in batch_starts
                ]
            )
            half_keys = (
                mix64(min_hashes).reshape(self.half_keys, -1).sum(axis=1).view(np.int64)
            )
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                half_keys,
                _compute_parity_sketch(shingles),
            )

        return map_texts(
            text,
            lambda: lambda texts: list(
                map(compute_signature, self.shingle_sets(texts))
            ),
            "n_shingles long, digest binary, halves array<long>, parities binary",
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes.

        A non-blank text with fewer than `shingle_words` words produces one shorter shingle.
        """
        weights = self._odd_numbers(self.shingle_words)
        for hashes in hash_words_per_text(texts):
            if len(hashes):
                hashes = np.sort(mix64(np.correlate(hashes, weights[: len(hashes)])))
            yield hashes[find_run_boundaries(hashes)[:-1]]

    def shortlist(self, tile: SimpleNamespace) -> Iterator[tuple]:
        """Yield each tile member in a candidate pair, with its candidates of equal or larger size.

        The size and parity filters only prune pairs that cannot reach the threshold. Each pair is
        handled only in the first LSH table where it collides.
        """
        order = np.argsort(tile.n_shingles, kind="stable")
        tile = SimpleNamespace(
            **{name: values[order] for name, values in vars(tile).items()}
        )
        sizes = tile.n_shingles
        is_candidate = np.triu(
            (tile.side[:, None] == -tile.side)
            & (tile.cluster[:, None] != tile.cluster)
            & (100 * sizes[:, None] >= self.percent * sizes)
        )
        if not is_candidate.any():
            return
        for half_key in np.stack(tile.earlier_halves).T:
            is_candidate &= half_key[:, None] != half_key

        @cache
        def fold_sketches(width: int) -> tuple[np.ndarray, np.ndarray]:
            rows = np.flatnonzero(
                (widths == width) | is_candidate[widths == width].any(axis=0)
            )
            return rows, np.stack(
                [_fold_parity_sketch(sketch, width) for sketch in tile.parities[rows]]
            )

        widths = np.array([len(sketch) for sketch in tile.parities])
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            (rows, sketches), candidates = fold_sketches(widths[row]), np.flatnonzero(
                is_candidate[row]
            )
            diff_bits = (
                sketches[rows.searchsorted(candidates)]
                ^ sketches[rows.searchsorted(row)]
            )
            hamming_distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            is_candidate[row, candidates] = self._close(
                sizes[row] + sizes[candidates], hamming_distances
            )
        for row in np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1)):
            yield tile.tile[row], tile.id[row], tile.cluster[row], tile.id[
                is_candidate[row]
            ]

    def confirm(self, tile: SimpleNamespace) -> Iterator[tuple]:
        """Yield edges verified on the full shingle sets, skipping already connected pairs."""
        shingle_sets = list(self.shingle_sets(pa.array(tile.text, pa.large_string())))
        clusters = tile.cluster.copy()
        for row, candidate_ids in enumerate(tile.partners):
            candidates = np.searchsorted(tile.id, candidate_ids)
            for other in candidates[clusters[candidates] != clusters[row]]:
                if clusters[other] == clusters[row]:
                    continue
                diff_size = len(
                    np.setxor1d(
                        shingle_sets[row], shingle_sets[other], assume_unique=True
                    )
                )
                if self._close(
                    len(shingle_sets[row]) + len(shingle_sets[other]), diff_size
                ):
                    clusters[clusters == clusters[other]] = clusters[row]
                    yield tile.cluster[row], tile.cluster[other]

    def _close(self, total_size, diff_size):
        """Check the Jaccard threshold from two sets' total size and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)

    def _odd_numbers(self, count: int) -> np.ndarray:
        return mix64(np.arange(1, count + 1, dtype=np.uint64) + (self.seed << 32)) | 1


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) document.

    Text is split on ASCII whitespace and only A-Z is lowercased. `component_id` is the smallest id
    in the connected component, and that document is marked as `kept`.

    Null or blank texts have no shingles and match nothing. Long texts are not truncated, and the
    threshold is inclusive. Rows with the same id are deduplicated, keeping the text with the
    smallest hash; rows with a null id are dropped. Empty input gives empty output, and other
    columns are ignored.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    signatures = texts.select(
        "id", "version", minhash.signature("text").alias("signature")
    )
    signatures = top_per_group(signatures, ["id"], ["version"], 1).select(
        "id", "version", "signature.*"
    )
    signatures = materialize(signatures)
    # Deduplicate identical shingle sets so each is searched once, under its smallest id.
    unique_signatures = top_per_group(
        signatures.filter(F.col("digest").isNotNull()), ["digest"], ["id"], 1
    )
    unique_signatures = materialize(unique_signatures.drop("rank"))

    components = connected_components(
        _find_verified_edges(unique_signatures, texts, minhash)
    ).toDF("id", "component")
    digest_components = unique_signatures.join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component_id = F.coalesce("component", "id")
    return lookup_join(signatures, digest_components, "digest").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows whose id is null or kept by `find_near_duplicates`, with all columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON sorts first.
    """
    dropped_ids = (
        find_near_duplicates(documents, minhash).filter(~F.col("kept")).select("doc_id")
    )
    dropped_ids = materialize(dropped_ids)
    id_counts = documents.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = (
        id_counts.filter(F.col("count") > 1)
        .select("doc_id")
        .join(dropped_ids, "doc_id", "left_anti")
    )
    duplicate_ids = materialize(duplicate_ids)
    unique_rows = documents.join(
        dropped_ids.union(duplicate_ids), "doc_id", "left_anti"
    ).select(documents["*"])
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id"
    )
    deduplicated = top_per_group(
        duplicate_rows, ["doc_id", F.xxhash64("row.text")], [F.to_json("row")], 1
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _find_verified_edges(
    signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges (a, b) to connect all colliding sets that meet the threshold."""
    members = find_shared_buckets(_build_lsh_keys(signatures), weight="centrality")
    members = materialize(members.drop("centrality", "bucket_size"))
    leaders = select_most_frequent_leaders(members).join(
        signatures.select("id", "version"), "id"
    )
    # Shuffle the full corpus text only once; later steps read just the colliding documents.
    colliding_docs = top_per_group(
        texts.join(leaders, ["id", "version"]), ["id", "version"], ["id"], 1
    )
    colliding_docs = materialize(
        colliding_docs.select("id", "leader", sanitize_text("text").alias("text"))
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        with_texts = candidates.join(colliding_docs.drop("leader"), "id")
        return map_tiles(with_texts, minhash.confirm, "a long, b long")

    pair_rows = F.array(
        F.struct("id", F.array("leader").alias("partners")),
        F.struct(F.col("leader").alias("id"), F.array().alias("partners")),
    )
    followers = colliding_docs.filter(F.col("id") != F.col("leader"))
    leader_pairs = followers.select(F.col("id").alias("tile"), F.inline(pair_rows))
    leader_edges = materialize(
        verify_candidates(leader_pairs.withColumn("cluster", F.col("id")))
    )

    clustered = members.join(leader_edges.toDF("id", "cluster"), "id", "left").select(
        "id", "bucket", "first", "second", F.coalesce("cluster", "id").alias("cluster")
    )
    first_index = F.col("first")
    gap_length = F.col("second") - F.col("first") - 1
    earlier_keys = F.concat(
        F.slice("halves", 1, first_index),
        F.slice("halves", first_index + 2, gap_length),
    )
    tiles = assign_tiles(clustered, minhash.tile_rows).join(signatures, "id")
    tiles = tiles.select(
        "tile",
        "side",
        "id",
        "cluster",
        "n_shingles",
        "parities",
        earlier_keys.alias("earlier_halves"),
    )
    candidates = map_tiles(
        tiles,
        minhash.shortlist,
        "tile long, id long, cluster long, partners array<long>",
    )
    return leader_edges.unionByName(verify_candidates(candidates))


def _build_lsh_keys(signatures: DataFrame) -> DataFrame:
    """Return (id, bucket, first, second) for each pair of a set's shared half keys.

    `centrality` measures how widely a set's half keys are shared with other sets. Among edited
    copies it is highest for the least edited one, which matches most of them when used as leader.
    """
    half_keys = signatures.select("id", F.posexplode("halves").alias("index", "bucket"))
    grouped_by_id = find_shared_buckets(half_keys).groupBy("id")
    shared_keys = grouped_by_id.agg(
        F.sort_array(F.collect_list(F.struct("index", "bucket"))).alias("halves"),
        F.sum("bucket_size").alias("centrality"),
    )
    second_keys = materialize(shared_keys.filter(F.size("halves") > 1)).select(
        "*", F.posexplode("halves").alias("before", "second")
    )
    key_pairs = second_keys.withColumn(
        "first", F.explode(F.slice("halves", 1, F.col("before")))
    )
    return key_pairs.select(
        "id",
        F.xxhash64("first", "second").alias("bucket"),
        F.col("first.index").alias("first"),
        F.col("second.index").alias("second"),
        "centrality",
    )


def _compute_parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a parity sketch with two to four bits per shingle.

    The Hamming distance of two sketches is a lower bound on the sets' symmetric difference size.
    """
    num_bits = max(512, 1 << (2 * len(shingles) - 1).bit_length())
    bit_indices = (shingles & np.uint64(num_bits - 1)).view(np.int64)
    return np.packbits(np.bincount(bit_indices, minlength=num_bits) & 1).tobytes()


def _fold_parity_sketch(sketch: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a parity sketch into the equivalent sketch of `num_bytes` bytes."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, num_bytes // 8)
    )
