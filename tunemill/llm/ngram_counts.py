"""Compute corpus-wide n-gram counts for each block of documents without a broadcast.

One row per n-gram would shuffle many times the corpus size. Instead, each block pre-aggregates its
n-grams and sends them as compressed runs, one per hash range. The group that owns a range sums the
counts and returns the totals in request order, so responses do not need to include the hashes.

With more than `fan_out` blocks, runs are merged over several levels (the sparse butterfly of Zhao
and Canny, "Kylix", 2014). Each group therefore holds about one block's worth of hashes and receives
even the most frequent word at most `fan_out` times.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# The lowest hash bit marks unigrams, so range owners can compute the vocabulary size.
UNIGRAM_FLAG = np.uint64(1)
REQUEST_SCHEMA = "block long, sender long, hashes binary, counts binary"
_RESPONSE_SCHEMA = (
    "block long, sender long, counts binary, tokens long, vocabulary long"
)


class CorpusCounts(NamedTuple):
    """The counts requested by a block, plus the corpus token count and vocabulary size."""

    counts: np.ndarray
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountExchange:
    """Butterfly exchange of n-gram counts between blocks.

    Block ids have `levels` digits in base `width`, and each level routes on one digit.
    """

    width: int
    levels: int

    @classmethod
    def among(cls, num_blocks: int, fan_out: int) -> CountExchange:
        levels = next(levels for levels in count(1) if fan_out**levels >= num_blocks)
        return cls(math.ceil(num_blocks ** (1 / levels)), levels)

    @property
    def blocks(self) -> int:
        return self.width**self.levels

    def ask(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build one request per hash range from a group's sorted, distinct hashes and counts."""
        stride = self.width ** (self.levels - level)
        owners = (hashes >> 32) * np.uint64(self.blocks) >> 32
        digits = np.arange(self.width)
        boundaries = np.searchsorted(
            (owners // stride % self.width).astype(np.int64), digits[1:]
        )
        return pa.table(
            {
                "block": sender + (digits - sender // stride % self.width) * stride,
                "sender": np.full(self.width, sender),
                "hashes": [
                    _compress_array(_delta_encode(run))
                    for run in np.split(hashes, boundaries)
                ],
                "counts": [
                    _compress_array(run) for run in np.split(counts, boundaries)
                ],
            }
        )

    def answers(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return a response to each request's sender; combine them with `decode_corpus_counts`."""

        def aggregate_counts(block_requests):
            merged = _MergedRequests(block_requests)
            unigram_counts = merged.counts[(merged.hashes & UNIGRAM_FLAG) > 0]
            return merged.answer(
                CorpusCounts(
                    merged.counts,
                    unigram_counts.sum(),
                    np.count_nonzero(unigram_counts),
                )
            )

        def forward_requests(block_requests):
            merged = _MergedRequests(block_requests)
            return self.ask(
                block_requests["block"][0].as_py(),
                merged.hashes,
                merged.counts,
                level + 1,
            )

        def relay_responses(block_requests, block_responses):
            return _MergedRequests(block_requests).answer(
                decode_corpus_counts(block_responses)
            )

        if level == self.levels:
            return requests.groupBy("block").applyInArrow(
                aggregate_counts, _RESPONSE_SCHEMA
            )
        responses = self.answers(
            requests.groupBy("block").applyInArrow(forward_requests, REQUEST_SCHEMA),
            level + 1,
        )
        return apply_with_responses(
            requests, responses, relay_responses, _RESPONSE_SCHEMA
        )


def apply_with_responses(
    df: DataFrame, responses: DataFrame, func, schema: str
) -> DataFrame:
    """Cogroup `df` and `responses` by block and apply `func` to each group."""
    # Both sides share lineage, so re-alias the columns to avoid an ambiguous self-join.
    grouped = df.toDF(*df.columns).groupBy("block")
    return grouped.cogroup(responses.groupBy("block")).applyInArrow(func, schema)


def decode_corpus_counts(responses: pa.Table) -> CorpusCounts:
    runs = responses.sort_by("sender")["counts"].to_pylist()
    num_tokens, vocab_size = (
        int(responses[name].to_numpy().sum()) for name in ("tokens", "vocabulary")
    )
    return CorpusCounts(
        np.concatenate([_decompress_array(run) for run in runs]), num_tokens, vocab_size
    )


class _MergedRequests:
    """The distinct hashes of a group's requests, with their summed counts."""

    def __init__(self, requests: pa.Table):
        runs = [
            np.cumsum(_decompress_array(run)) for run in requests["hashes"].to_pylist()
        ]
        counts = np.concatenate(
            [_decompress_array(run) for run in requests["counts"].to_pylist()]
        )
        self.hashes, inverse_indices = np.unique(
            np.concatenate(runs), return_inverse=True
        )
        self.counts = np.bincount(inverse_indices, counts, len(self.hashes)).astype(
            np.int64
        )
        self._asked = np.split(
            inverse_indices, np.cumsum([len(run) for run in runs])[:-1]
        )
        self._inbox = requests

    def answer(self, totals: CorpusCounts) -> pa.Table:
        return pa.table(
            {
                "block": self._inbox["sender"],
                "sender": self._inbox["block"],
                "counts": [
                    _compress_array(totals.counts[indices]) for indices in self._asked
                ],
                "tokens": np.full(len(self._asked), totals.tokens),
                "vocabulary": np.full(len(self._asked), totals.vocabulary),
            }
        )


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=np.uint64(0))


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress the values; grouping the zero high bytes improves compression."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_array(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<u8")
