"""Top-k matches per set by number of shared members, exact regardless of member frequency.

Sets that share a rare member are paired directly, at a bounded cost per row. Common members would
generate too many pairs, so sets with identical common members are grouped into an equivalence
class, and overlaps are counted between classes. Only a class's smallest ids can reach a top k
through common members alone, so the rest of the class is never enumerated.

Pairwise comparison of classes is usually avoided too. A class's top matches must be among the
smallest ids that contain some subset of its members, so a class with few common members enumerates
its subsets instead, regardless of how many sets contain those members. A class is joined with the
others only when enumeration would cost more. Pairs are never materialized for common members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.frames import union_all
from tunemill.operators.joins import lookup_join
from tunemill.operators.ranking import keep_first, top_per_group
from tunemill.operators.sets import (
    SET_PAIR,
    count_shared_members,
    find_identical_sets,
    join_on_member,
    with_member_frequency,
    deduplicate_sets,
)
from tunemill.storage.scratch import materialize

# A member is rare if it occurs in at most this many sets. Affects performance only, not results.
MAX_RARE_FREQUENCY = 200
# Maximum common members in a class for subset enumeration. Also affects performance only.
MAX_LISTED_MEMBERS = 16


def top_overlaps(
    sets: DataFrame, limit: int, max_rare_frequency: int = MAX_RARE_FREQUENCY
) -> DataFrame:
    """For each set a, find the top `limit` other sets b by shared members (at least two).

    Returns (a, b, shared, rank); ties go to the smaller b.
    """
    sets = materialize(sets)
    eligible_ids = (
        sets.groupBy("set_id").count().filter(F.col("count") >= 2).select("set_id")
    )
    memberships = materialize(
        with_member_frequency(lookup_join(sets, eligible_ids, "set_id", "left_semi"))
    )
    is_common = F.col("frequency") > max_rare_frequency
    pairs = (
        memberships.filter(~is_common)
        .groupBy("member")
        .agg(F.collect_list("set_id").alias("ids"))
        .select(F.explode("ids").alias("a"), "ids")
        .select("a", F.explode("ids").alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    common_members = memberships.filter(is_common).select("set_id", "member")
    if not common_members.isEmpty():
        pairs = _add_common_members(pairs, common_members, limit)
    pairs = pairs.filter((F.col("a") != F.col("b")) & (F.col("shared") >= 2))
    return top_per_group(pairs, ["a"], [F.desc("shared"), "b"], limit)


def _add_common_members(
    pairs: DataFrame, common_members: DataFrame, limit: int
) -> DataFrame:
    """Add common members to the counts in `pairs`, and append the top common-only pairs."""
    classes = materialize(find_identical_sets(common_members))
    a_classes = classes.toDF("a", "a_set_id")
    b_classes = classes.toDF("b", "b_set_id")
    pairs = materialize(lookup_join(lookup_join(pairs, a_classes, "a"), b_classes, "b"))
    class_members = materialize(
        deduplicate_sets(common_members, classes).select("set_id", "member")
    )
    class_pairs = count_shared_members(
        pairs.select(SET_PAIR).dropna().distinct(), class_members
    )
    total_overlaps = lookup_join(
        pairs, class_pairs.toDF(*SET_PAIR, "common"), SET_PAIR
    ).select(
        "a", "b", (F.col("shared") + F.coalesce("common", F.lit(0))).alias("shared")
    )

    # Keep limit + 1 rows because self-matches are filtered out later.
    smallest_ids = top_per_group(b_classes, ["b_set_id"], ["b"], limit + 1).drop("rank")
    candidates = lookup_join(
        _top_class_overlaps(class_members, limit + 1), smallest_ids, "b_set_id"
    )
    top_matches = top_per_group(
        candidates, ["a_set_id"], [F.desc("common"), "b"], limit + 1
    )
    common_only = lookup_join(a_classes, top_matches, "a_set_id", "inner").select(
        "a", "b", "common"
    )
    return (
        total_overlaps.union(common_only)
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
    )


def _top_class_overlaps(sets: DataFrame, limit: int) -> DataFrame:
    """Return each class's top `limit` matches by `common` count (at least two), including itself."""
    memberships = with_member_frequency(sets)
    is_enumeration_cheaper = F.pow(2, F.count("*")) <= F.sum("frequency")
    strategies = memberships.groupBy("set_id").agg(
        (is_enumeration_cheaper & (F.count("*") <= MAX_LISTED_MEMBERS)).alias("lists")
    )
    memberships = materialize(lookup_join(memberships, strategies, "set_id"))
    candidates = union_all(
        [
            _overlaps_by_subsets(memberships.filter("lists"), limit),
            _overlaps_by_join(memberships.filter("not lists"), memberships),
        ]
    )
    overlaps = candidates.groupBy(SET_PAIR).agg(F.max("common").alias("common"))
    top_matches = top_per_group(
        overlaps, ["a_set_id"], [F.desc("common"), "b_set_id"], limit
    )
    return materialize(top_matches.drop("rank"))


def _overlaps_by_subsets(memberships: DataFrame, limit: int) -> DataFrame:
    """Pair each set with the smallest ids containing each subset; `common` is the subset size."""

    def extend_subsets(acc: Column, member: Column) -> Column:
        def add_member(subset: Column) -> Column:
            fingerprint = subset["mark"].bitwiseXOR(F.xxhash64(member))
            return F.struct(
                fingerprint.alias("mark"), (subset["common"] + 1).alias("common")
            )

        return F.concat(acc, F.transform(acc, add_member))

    zero = F.lit(0).cast("long")
    key = ["mark", "common"]
    initial_subsets = F.array(F.struct(zero.alias("mark"), zero.alias("common")))
    subsets = (
        memberships.groupBy("set_id")
        .agg(F.collect_list("member").alias("members"))
        .select(
            "set_id", F.inline(F.aggregate("members", initial_subsets, extend_subsets))
        )
        .filter(F.col("common") >= 2)
    )
    smallest_ids = top_per_group(subsets, key, ["set_id"], limit).select("set_id", *key)
    return lookup_join(
        subsets.toDF("a_set_id", *key), smallest_ids.toDF("b_set_id", *key), key
    ).drop("mark")


def _overlaps_by_join(query_sets: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pair each query set, in both directions, with every set that shares at least two members.

    Sets that share two members share at least one besides a's most frequent. That member is
    therefore excluded from candidate generation and only checked against the resulting pairs.
    """
    most_frequent = keep_first(query_sets, ["set_id"], [F.desc("frequency")]).select(
        "set_id", "member"
    )
    remaining = query_sets.join(most_frequent, ["set_id", "member"], "left_anti")
    pair_counts = (
        join_on_member(remaining, memberships)
        .groupBy(SET_PAIR)
        .agg(F.count("*").alias("common"))
    )
    excluded = most_frequent.withColumnRenamed("set_id", "a_set_id")
    b_members = memberships.select(
        F.col("set_id").alias("b_set_id"), "member", F.lit(1).alias("in_b")
    )
    candidates = lookup_join(pair_counts, excluded, "a_set_id").join(
        b_members, ["b_set_id", "member"], "left"
    )
    overlap = F.col("common") + F.coalesce("in_b", F.lit(0))
    symmetric_pairs = F.stack(F.lit(2), *SET_PAIR, *reversed(SET_PAIR)).alias(*SET_PAIR)
    return candidates.filter(overlap >= 2).select(
        symmetric_pairs, overlap.alias("common")
    )
