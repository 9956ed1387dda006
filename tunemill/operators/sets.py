"""Building blocks for comparing sets.

Sets are represented as distinct (set_id, member) rows throughout, so neither a very large set nor
a member of almost every set has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import lookup_join

SET_PAIR = ["a_set_id", "b_set_id"]
# Approximate number of one member's rows per salted join key.
TILE_ROWS = 500


def as_sets(df: DataFrame, set_id_col: str, member_col: str) -> DataFrame:
    return df.select(
        F.col(set_id_col).alias("set_id"), F.col(member_col).alias("member")
    )


def with_member_frequency(sets: DataFrame) -> DataFrame:
    """Add `frequency`, the number of sets that contain each row's member."""
    return lookup_join(
        sets, sets.groupBy("member").agg(F.count("*").alias("frequency")), "member"
    )


def find_identical_sets(sets: DataFrame) -> DataFrame:
    """Return (set_id, twin), where `twin` is the smallest id of a set with the same members.

    Sets are compared by a 128-bit hash.
    """
    hash_cols = ["mark0", "mark1"]
    fingerprints = sets.groupBy("set_id").agg(
        *(
            F.bit_xor(F.xxhash64("member", F.lit(name))).alias(name)
            for name in hash_cols
        )
    )
    canonical_ids = fingerprints.groupBy(hash_cols).agg(F.min("set_id").alias("twin"))
    return lookup_join(fingerprints, canonical_ids, hash_cols).select("set_id", "twin")


def deduplicate_sets(sets: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Keep only the rows of the canonical set in each group from `find_identical_sets`."""
    canonical_ids = id_mapping.filter(F.col("set_id") == F.col("twin")).select("set_id")
    return lookup_join(sets, canonical_ids, "set_id", "left_semi")


def join_on_member(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join set rows on `member`, prefixing their columns with a_ and b_.

    Adaptive query execution balances a join's input but not its output, so the key is salted: a
    frequent member's rows in b are hashed into tiles, and its rows in a are replicated to each tile.
    """
    tile_counts = b.groupBy("member").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    )
    tile_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    a = lookup_join(a, tile_counts, "member", "inner").withColumn("tile", tile_ids)
    b = lookup_join(b, tile_counts, "member").withColumn(
        "tile", F.pmod(F.xxhash64("set_id"), "tiles")
    )
    join_condition = [
        F.col(f"a_{name}") == F.col(f"b_{name}") for name in ("member", "tile")
    ]
    return _prefix_columns(a, "a").join(
        _prefix_columns(b, "b").hint("merge"), join_condition
    )


def count_shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add a `shared` member count to distinct `pairs`, dropping pairs with no overlap.

    The members of b are looked up in a, so b should be the smaller set.
    """
    b_members = pairs.join(sets.toDF("b_set_id", "member"), "b_set_id")
    shared_members = b_members.join(
        sets.toDF("a_set_id", "member"), ["a_set_id", "member"]
    )
    return shared_members.groupBy(pairs.columns).agg(F.count("*").alias("shared"))


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))
