"""Random-hyperplane locality-sensitive hashing (Charikar, 2002) and exact cosine similarity.

A vector's signature holds the sign bits of 256 random projections: 32 bytes in any dimension. Each
bit differs between two vectors with probability angle / pi. Every table is keyed on a random subset
of these bits, so signatures alone show whether two members of a bucket may be similar and whether
they already collided in an earlier table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNATURE_COLUMNS = ("signs_0", "signs_1", "signs_2", "signs_3")
SIGNATURE_BITS = 64 * len(SIGNATURE_COLUMNS)

# Comparing signatures is far cheaper than shuffling them for an extra table, so keys are just
# long enough to leave about 2 ** 8 unrelated vectors per bucket.
_BUCKET_BITS = 8
_MIN_KEY_BITS = 6
# Fraction of the false-negative budget allocated to the Hamming distance filter on full signatures.
_FILTER_SHARE = 0.02
_VECTOR_BATCH_SIZE = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision. Zero or non-finite rows become NaN."""
    vectors = vectors.astype(np.float64)
    with np.errstate(invalid="ignore"):
        # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def signature(vector: Column | str, seed: int) -> Column:
    """Return a `SIGNATURE_COLUMNS` struct, or null for a null, empty, zero or non-finite vector."""

    def compute_signatures(vectors):
        signs = np.zeros((len(vectors), SIGNATURE_BITS), bool)
        is_valid = np.zeros(len(vectors), bool)
        for rows, unit_vectors in _iter_normalized_batches(vectors):
            normals = np.random.default_rng(seed).normal(
                size=(unit_vectors.shape[1], SIGNATURE_BITS)
            )
            signs[rows], is_valid[rows] = unit_vectors @ normals > 0, np.isfinite(
                unit_vectors
            ).all(axis=1)
        return pa.StructArray.from_arrays(
            _pack_sign_bits(signs).T, SIGNATURE_COLUMNS, mask=pa.array(~is_valid)
        )

    return F.arrow_udf(
        compute_signatures, ", ".join(f"{name} long" for name in SIGNATURE_COLUMNS)
    )(vector)


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """Compute cosine similarity in double precision.

    Both vectors must have the same dimension and a non-null signature.
    """

    def compute_similarities(left_vectors, right_vectors):
        similarities = np.zeros(len(left_vectors))
        for (rows, left), (_, right) in zip(
            _iter_normalized_batches(left_vectors),
            _iter_normalized_batches(right_vectors),
        ):
            similarities[rows] = (left * right).sum(axis=1)
        return pa.array(similarities)

    return F.arrow_udf(compute_similarities, "double")(a, b)


@dataclass(frozen=True, eq=False)
class LshTables:
    """The key bitmask for each LSH table and the maximum Hamming distance for candidate pairs."""

    masks: np.ndarray
    most_differing: int

    @classmethod
    def for_search(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> LshTables:
        """Build enough tables to limit the false-negative rate at the threshold to `miss_rate`."""
        key_bits = max(num_vectors.bit_length() - _BUCKET_BITS, _MIN_KEY_BITS)
        flip_prob = math.acos(threshold) / math.pi
        distances = range(SIGNATURE_BITS + 1)
        # Conditional on a pair's Hamming distance d, each table misses it independently.
        distance_probs = [
            math.comb(SIGNATURE_BITS, d)
            * flip_prob**d
            * (1 - flip_prob) ** (SIGNATURE_BITS - d)
            for d in distances
        ]
        num_possible_masks = math.comb(SIGNATURE_BITS, key_bits)
        miss_probs = np.array(
            [
                1 - math.comb(SIGNATURE_BITS - d, key_bits) / num_possible_masks
                for d in distances
            ]
        )
        max_distance = next(
            d
            for d in distances
            if sum(distance_probs[d + 1 :]) <= _FILTER_SHARE * miss_rate
        )
        miss_probs[max_distance + 1 :] = 1
        num_tables = bisect_left(
            range(2**31),
            True,
            key=lambda n: miss_probs**n @ distance_probs <= miss_rate,
        )
        mask_bits = np.tile(np.arange(SIGNATURE_BITS) < key_bits, (num_tables, 1))
        return cls(
            _pack_sign_bits(
                np.random.default_rng([seed, key_bits]).permuted(mask_bits, axis=1)
            ),
            max_distance,
        )

    def members(self, points: DataFrame) -> DataFrame:
        """Explode each (scope, signs, ...) row by `table`, replacing `scope` with `bucket`."""
        masks = F.posexplode(F.lit(self.masks.tolist()).cast("array<array<long>>"))
        key_cols = (
            F.col(name).bitwiseAND(F.col("mask")[i])
            for i, name in enumerate(SIGNATURE_COLUMNS)
        )
        exploded_df = points.select("*", masks.alias("table", "mask"))
        return exploded_df.withColumn(
            "bucket", F.xxhash64("scope", "table", *key_cols)
        ).drop("scope", "mask")

    def candidates(self, tile: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's candidate pairs.

        Candidates are cross-cluster pairs assigned to this tile that pass the Hamming distance
        filter and did not collide in an earlier table.
        """
        signs = np.column_stack([getattr(tile, name) for name in SIGNATURE_COLUMNS])
        distances = np.zeros((len(signs), len(signs)), np.uint16)
        for word in signs.view(np.uint64).T:
            distances += np.bitwise_count(word[:, None] ^ word)
        a, b = np.nonzero(distances <= self.most_differing)
        is_eligible = (tile.side[a] == -tile.side[b]) & (
            tile.cluster[a] < tile.cluster[b]
        )
        a, b = a[is_eligible], b[is_eligible]
        for mask in self.masks[: tile.table[0]]:
            if not len(a):
                break
            keys_differ = ((signs[a] ^ signs[b]) & mask).any(axis=1)
            a, b = a[keys_differ], b[keys_differ]
        return a, b


def _pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.int64)


def _iter_normalized_batches(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) batches by dimension, skipping null and empty vectors."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
        ):
            values = vectors.take(rows).flatten().to_numpy(zero_copy_only=False)
            yield rows, normalize_rows(values.reshape(-1, dim))
