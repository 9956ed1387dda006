"""Set similarity joins that avoid comparing every pair of sets with a shared member.

The exact search uses prefix filtering: with members ordered from rare to common, two sets with
enough overlap must share a member in their prefixes (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). This works well when most members are rare.

When most members are fairly common and the threshold is low, even the prefixes match for nearly
every pair. MinHash LSH then trades a configurable miss rate for a cost well below quadratic. In
both modes, every reported pair is verified against the full sets.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.frames import union_all
from tunemill.operators.joins import lookup_join
from tunemill.operators.ordered import ranked
from tunemill.operators.sets import (
    SET_PAIR,
    count_shared_members,
    join_on_member,
    with_member_frequency,
)
from tunemill.storage.scratch import materialize

_BITMAP_WORDS = 4
_MINHASHES = 240
_TRIAL_BANDS = 64
_PAIRS_PER_SET_AND_BAND = 0.1
_MIN_GAIN = 2


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum Jaccard similarity, overlap and set size for two sets to count as similar."""

    jaccard: Fraction
    min_shared: int = 1
    min_size: int = 1

    def needed(self, total_size: Column) -> Column:
        """Return the minimum overlap required for two sets of this combined size."""
        overlap_ratio = self.jaccard / (1 + self.jaccard)
        return F.greatest(
            _ceil_fraction(total_size, overlap_ratio), F.lit(self.min_shared)
        )

    def smallest_partner(self, size: Column) -> Column:
        return F.greatest(_ceil_fraction(size, self.jaccard), F.lit(self.min_size))


def find_similar_sets(
    sets: DataFrame, thresholds: SimilarityThresholds, miss_rate: float = 0.0
) -> DataFrame:
    """Return similar pairs as (a, b, shared, similarity), with a < b.

    The search is exact by default. A nonzero `miss_rate` is the approximate false negative rate for
    pairs right at the threshold; more similar pairs are missed less often.
    """
    # Co-locate each set's members, or many tasks would each emit a partial signature for it.
    sets = materialize(sets.select("set_id", "member").hint("rebalance", "set_id"))
    summaries = materialize(
        sets.groupBy("set_id")
        .agg(F.count("*").alias("size"), *_parity_bitmap())
        .filter(F.col("size") >= max(thresholds.min_size, thresholds.min_shared))
    )
    if miss_rate:
        matches = find_lsh_candidates(
            sets, summaries, float(thresholds.jaccard), miss_rate
        )
    else:
        matches = _find_prefix_candidates(sets, summaries, thresholds)

    overlap = F.col("shared")
    total_size = F.col("a_size") + F.col("b_size")
    min_overlap = thresholds.needed(total_size)
    hamming_distance = sum(
        F.bit_count(F.col(f"a_bits{word}").bitwiseXOR(F.col(f"b_bits{word}")))
        for word in range(_BITMAP_WORDS)
    )
    might_match = (F.col("b_size") >= min_overlap) & (
        hamming_distance <= total_size - 2 * min_overlap
    )
    candidates = matches.filter(_b_is_smaller() & might_match).select(
        *SET_PAIR, "a_size", "b_size"
    )
    overlaps = count_shared_members(candidates.distinct(), sets)
    return overlaps.filter(overlap >= min_overlap).select(
        F.least(*SET_PAIR).alias("a"),
        F.greatest(*SET_PAIR).alias("b"),
        overlap,
        (overlap / (total_size - overlap)).alias("similarity"),
    )


def find_lsh_candidates(
    sets: DataFrame, summaries: DataFrame, jaccard: float, miss_rate: float
) -> DataFrame:
    """Return pairs of `summaries` rows whose sets collide in at least two MinHash bands.

    Band length and count increase until a single band pairs only a small fraction of the sets.
    Buckets therefore split as the number of sets grows, and matches never outnumber band keys.
    Tuning stops early if sets are too similar for longer bands to separate, since those pairs are
    true matches. Requiring a second band avoids verifying pairs that collided by chance.
    """
    minhashes = (F.min(F.xxhash64(F.lit(seed), "member")) for seed in range(_MINHASHES))
    signatures = sets.groupBy("set_id").agg(F.array(*minhashes).alias("signature"))
    signatures = materialize(signatures.join(summaries, "set_id", "left_semi"))

    def build_band_keys(length: int, num_bands: int) -> DataFrame:
        # Each band position samples its own signature segment, so no hash repeats within a band.
        segment_size = _MINHASHES // length
        band = F.col("band")
        indices = (
            pos * segment_size + F.pmod(F.hash(band, F.lit(pos)), segment_size)
            for pos in range(length)
        )
        band_key = F.xxhash64(band, *(F.get("signature", index) for index in indices))
        banded = signatures.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
        )
        return banded.select("set_id", band_key.alias("member"))

    @cache
    def estimate_band_pairs(length: int) -> float:
        bucket_sizes = build_band_keys(length, _TRIAL_BANDS).groupBy("member").count()
        size = F.col("count")
        return (
            bucket_sizes.agg(F.sum(size / 2 * (size - 1))).first()[0] or 0
        ) / _TRIAL_BANDS

    length, pair_budget = 2, signatures.count() * _PAIRS_PER_SET_AND_BAND
    while estimate_band_pairs(length) > pair_budget:
        if estimate_band_pairs(length) < _MIN_GAIN * estimate_band_pairs(length + 1):
            break
        length += 1
    # Use the remaining pair budget for some shorter bands, each of which replaces several others.
    remaining_budget = (
        max(pair_budget - estimate_band_pairs(length), 0) if length > 2 else 0
    )
    short_ratio = remaining_budget and remaining_budget / (
        estimate_band_pairs(length - 1) - estimate_band_pairs(length)
    )
    num_bands = (
        _required_mean_collisions(miss_rate)
        / jaccard**length
        / (1 - short_ratio + short_ratio / jaccard)
    )
    ratio_by_length = {length: 1 - short_ratio, length - 1: short_ratio}
    band_keys = union_all(
        build_band_keys(size, math.ceil(num_bands * ratio))
        for size, ratio in ratio_by_length.items()
        if ratio
    )
    # Band keys far outnumber sets, so shuffle them once and carry only the set id.
    keys_with_counts = band_keys.withColumn(
        "frequency", F.count("*").over(Window.partitionBy("member"))
    )
    colliding_keys = materialize(
        keys_with_counts.filter(F.col("frequency") > 1).drop("frequency")
    )
    collisions = join_on_member(colliding_keys, colliding_keys).filter(
        F.col("a_set_id") < F.col("b_set_id")
    )
    pairs = collisions.groupBy(SET_PAIR).count().filter(F.col("count") >= 2)
    symmetric_pairs = F.stack(F.lit(2), *SET_PAIR, *reversed(SET_PAIR))
    pairs = pairs.select(symmetric_pairs.alias(*SET_PAIR))
    for side in "ab":
        prefixed_summaries = summaries.toDF(
            *(f"{side}_{name}" for name in summaries.columns)
        )
        pairs = pairs.join(prefixed_summaries, f"{side}_set_id")
    return pairs.select(
        [f"{side}_{name}" for side in "ab" for name in summaries.columns]
    )


def _required_mean_collisions(miss_rate: float) -> float:
    """Return the Poisson mean needed for P(fewer than two collisions) <= `miss_rate`."""
    means = itertools.count(1, 0.1)
    return next(mean for mean in means if (1 + mean) * math.exp(-mean) <= miss_rate)


def _find_prefix_candidates(
    sets: DataFrame, summaries: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return pairs that share a member early enough in both sets to reach the required overlap.

    The join key includes the size class, so a member of a only matches the sizes of b for which it
    falls within a's prefix.
    """

    def can_reach_overlap(remaining: Column, total_size: Column) -> Column:
        return remaining + 1 >= thresholds.needed(total_size)

    def to_size_class(size: Column) -> Column:
        return F.length(F.bin(size)) - 1

    size, remaining = F.col("size"), F.col("room")
    ranked_members = ranked(
        with_member_frequency(sets), ["set_id"], ["frequency", "member"], "place"
    )
    memberships = lookup_join(ranked_members, summaries, "set_id", "inner").filter(
        F.col("frequency") > 1
    )
    memberships = memberships.withColumn("room", size - F.col("place"))

    min_match_size = thresholds.smallest_partner(size)
    size_classes = F.explode(
        F.sequence(to_size_class(min_match_size), to_size_class(size))
    )
    min_size_in_class = F.greatest(min_match_size, F.pow(2, "class").cast("long"))
    larger = memberships.withColumn("class", size_classes).filter(
        can_reach_overlap(remaining, size + min_size_in_class)
    )
    smaller = memberships.withColumn("class", to_size_class(size)).filter(
        can_reach_overlap(remaining, size + size)
    )
    matches = join_on_member(
        *(
            side.withColumn("member", F.xxhash64("member", "class"))
            for side in (larger, smaller)
        )
    )
    total_size = F.col("a_size") + F.col("b_size")
    return matches.filter(can_reach_overlap(F.least("a_room", "b_room"), total_size))


def _parity_bitmap() -> list[Column]:
    """Return aggregates for a bitmap in which each member toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing members.
    """
    bit_index = F.pmod(F.xxhash64("member"), 64 * _BITMAP_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    return [
        F.bit_xor(F.when(F.shiftright(bit_index, 6) == word, mask).otherwise(0)).alias(
            f"bits{word}"
        )
        for word in range(_BITMAP_WORDS)
    ]


def _b_is_smaller() -> Column:
    tie_breaker = (F.col("b_size") == F.col("a_size")) & (
        F.col("b_set_id") < F.col("a_set_id")
    )
    return (F.col("b_size") < F.col("a_size")) | tie_breaker


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ceil(count * fraction).

    Multiplying first prevents floating-point error from rounding up an exact integer result.
    """
    return F.ceil(count * fraction.numerator / fraction.denominator)
