"""Words as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of `texts` in order, and the number of words of each text.

    Words are separated by ASCII white space, and A to Z count as a to z.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(lists.flatten(), "")
    words = lists.flatten().filter(is_word).dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(owners, minlength=len(texts))


def hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words, counts = hash_words(texts)
    return np.split(words, np.cumsum(counts))[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
