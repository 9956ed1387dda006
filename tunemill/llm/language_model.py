"""Score documents with an n-gram language model represented as a weighted backoff automaton.

The model uses every training n-gram without pruning, so it is never collected on one node. Each
block of documents receives only the states and arcs reachable from its own texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.columns import sanitize_text
from tunemill.llm.ngram_counts import (
    REQUEST_SCHEMA,
    UNIGRAM_FLAG,
    CountExchange,
    CorpusCounts,
    decode_corpus_counts,
    apply_with_responses,
)
from tunemill.llm.words import hash_words, mix64

# Heaps' law: a history seen c times has about NOVELTY * c ** NOVELTY_GROWTH distinct next words.
NOVELTY = 4.0
NOVELTY_GROWTH = 0.75

_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
_LANE_TOKENS = 128
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    block_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Train on the (doc_id, text) rows that are not `held_out`, then score every document.

    Text is split on ASCII whitespace, with ASCII letters lowercased and an end token appended.
    Returns, per row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under an add-one unigram model), score (under the full model) and
    perplexity. Higher orders use Witten-Bell interpolation, with the number of distinct words that
    follow a history estimated from its count. N-grams are identified by 63-bit hashes.

    Null or empty text has only the end token. Each text is scored in full by a single task. A null
    `held_out` is treated as false. Duplicate rows and rows with null ids are all counted and
    returned. Without training rows, every token has probability 1. Empty input produces empty
    output; other columns are ignored. `block_bytes` and `fan_out` control per-task memory and do
    not affect results.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1 and fan_out at least 2")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 1
    )
    exchange = CountExchange.among(math.ceil(total_bytes / block_bytes), fan_out)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(exchange.blocks))
    )

    def build_requests(block):
        ngrams = _NgramIndex(block["text"].combine_chunks(), order)
        counts = ngrams.counts(~block["held_out"].to_numpy())
        return exchange.ask(block["block"][0].as_py(), ngrams.hashes, counts)

    def score_block(block, responses):
        ngrams = _NgramIndex(block["text"].combine_chunks(), order)
        corpus_counts = decode_corpus_counts(responses)
        automaton = _BackoffAutomaton(ngrams, corpus_counts)
        unigram_ids = ngrams.ending_at[0]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": ngrams.lengths,
                "n_known": ngrams.per_text(
                    (corpus_counts.counts[unigram_ids] > 0).astype(np.int64)
                ),
                "train_tokens": np.full(len(block), corpus_counts.tokens),
                "base_score": ngrams.per_text(automaton.arc_weight[unigram_ids]),
                "score": ngrams.per_text(automaton.traverse(ngrams.tokens)),
            }
        )

    responses = exchange.answers(
        blocks.groupBy("block").applyInArrow(build_requests, REQUEST_SCHEMA)
    )
    scores = apply_with_responses(blocks, responses, score_block, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _extend_hashes(history: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each history extended by its next token. The empty history has hash 0."""
    return mix64(history + tokens) & ~UNIGRAM_FLAG | (history == 0)


class _NgramIndex:
    """Index of the distinct n-grams in a block's texts, concatenated into one token sequence.

    For each token, `ending_at[k]` holds the index in `hashes` of the (k + 1)-gram ending there, or
    -1 if there is none. The end token of one text also serves as the start token of the next.
    """

    def __init__(self, texts: pa.Array, order: int):
        word_hashes, word_counts = hash_words(texts)
        self.tokens = np.insert(word_hashes, np.cumsum(word_counts), _END_TOKEN_HASH)
        self.lengths = word_counts + 1
        self._starts = np.cumsum(self.lengths) - self.lengths
        position = np.arange(len(self.tokens)) - np.repeat(self._starts, self.lengths)
        hashes = np.zeros((order + 1, len(self.tokens)), np.uint64)
        for history_length in range(order):
            hashes[history_length + 1] = _extend_hashes(
                np.roll(hashes[history_length], 1), self.tokens
            )
        within_text = np.arange(order)[:, None] <= position + 1
        self.ending_at = np.full(within_text.shape, -1)
        self.hashes, self.ending_at[within_text] = np.unique(
            hashes[1:][within_text], return_inverse=True
        )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        ngram_ids = self.ending_at[:, np.repeat(text_mask, self.lengths)]
        return np.bincount(ngram_ids[ngram_ids >= 0], minlength=len(self.hashes))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)


class _BackoffAutomaton:
    """Weighted backoff automaton over a block's n-grams, with log10 weights.

    An n-gram's index identifies both the arc that consumes its last token and the state that has
    it as its history. A state with no arc for the next token backs off along its failure arc to
    the history that is one token shorter. The root (the empty history) has an arc for every token.
    """

    def __init__(self, ngrams: _NgramIndex, corpus_counts: CorpusCounts):
        self.root = len(ngrams.hashes)
        self.labels = ngrams.hashes
        self.histories = np.append(ngrams.hashes, np.uint64(0))
        counts = corpus_counts.counts.astype(float)
        pseudocounts = NOVELTY * np.maximum(counts, 1) ** NOVELTY_GROWTH
        self.failure_weight = np.log10(pseudocounts / (counts + pseudocounts))
        self.failure_target = np.full(self.root, self.root)

        probs = (counts + 1) / (corpus_counts.tokens + corpus_counts.vocabulary + 1)
        for lower_order, higher_order in zip(ngrams.ending_at, ngrams.ending_at[1:]):
            is_valid = higher_order >= 0
            arc = higher_order[is_valid]
            history = np.roll(lower_order, 1)[is_valid]
            suffix = lower_order[is_valid]
            pseudocount = pseudocounts[history]
            probs[arc] = (counts[arc] + pseudocount * probs[suffix]) / (
                counts[history] + pseudocount
            )
            self.failure_target[arc] = suffix
        self.arc_weight = np.log10(probs)
        self.has_arc = (counts > 0) | (self.failure_target == self.root)

        self.arc_target = np.arange(self.root)
        max_order_arcs = ngrams.ending_at[-1][ngrams.ending_at[-1] >= 0]
        end_arcs = ngrams.ending_at[:, ngrams.tokens == _END_TOKEN_HASH]
        self.arc_target[max_order_arcs] = self.failure_target[max_order_arcs]
        self.arc_target[end_arcs[end_arcs >= 0]] = self.arc_target[end_arcs[0, 0]]
        self.memory = len(ngrams.ending_at) - 1

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Consume the tokens from left to right and return the log10 probability of each.

        A state depends only on the last `memory` tokens, so the sequence is split into vectorised
        lanes that advance in lockstep. Each starts `memory` tokens early to initialise its state.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), self.root)
        log_probs = [
            self._step(states, tokens.take(starts + offset, mode="wrap"))
            for offset in range(-self.memory, _LANE_TOKENS)
        ]
        return np.column_stack(log_probs[self.memory :]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            query_hashes = _extend_hashes(self.histories[states[lanes]], tokens[lanes])
            arcs = np.searchsorted(self.labels, query_hashes).clip(max=self.root - 1)
            is_match = (self.labels[arcs] == query_hashes) & self.has_arc[arcs]
            log_probs[lanes[is_match]] += self.arc_weight[arcs[is_match]]
            states[lanes[is_match]] = self.arc_target[arcs[is_match]]
            lanes = lanes[~is_match]
            log_probs[lanes] += self.failure_weight[states[lanes]]
            states[lanes] = self.failure_target[states[lanes]]
        return log_probs
