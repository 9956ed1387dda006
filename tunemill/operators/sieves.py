"""Pre-filtering for joins and duplicate detection, so that only candidate rows are shuffled.

The relevant keys are aggregated into a fixed-size Bloom filter, which is broadcast. Adding keys
only raises the false positive rate; there are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import Key
from tunemill.storage.scratch import materialize

BLOOM_FILTER_WORDS = 1 << 19
_BIT_OFFSETS = (40, 48, 56)


def find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return keys that occur more than once, with one column per key part. Nulls compare equal."""
    keys_df = df.select(*key).toDF(*(f"_key_{index}" for index in range(len(key))))
    return (
        keys_df.groupBy(keys_df.columns)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Key, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    The columns of `keys_df` must match `key` in order and type. Each output scans `df`, so it
    should be materialized.
    """
    word_index, mask = _bloom_word_and_mask(keys_df.columns, num_words)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(key, num_words)
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def _bloom_word_and_mask(key: Key, num_words: int) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word and its bit mask within that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    return F.pmod(key_hash, num_words), reduce(Column.bitwiseOR, masks)
