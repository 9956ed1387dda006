from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows, table
from tunemill.llm.language_model import NOVELTY, NOVELTY_GROWTH, score_documents
from tunemill.llm.queries import language_model_scores

END_TOKEN = " end"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, seed * 7, 30) for seed in range(40)),
    generate_text(99, 30_000, 400),
]


class ReferenceModel:
    """N-gram model that computes the same smoothing recursively from counts, without an automaton."""

    def __init__(self, texts: list, order: int):
        ngrams = [ngram for text in texts for ngram in self.ngrams(text, order)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = len(ngrams)

    @staticmethod
    def ngrams(text: str | None, order: int) -> list[tuple]:
        tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        pseudocount = NOVELTY * max(context_count, 1) ** NOVELTY_GROWTH
        return (self.counts[ngram] + pseudocount * self.chance(ngram[1:])) / (
            context_count + pseudocount
        )

    def score(self, text: str | None, order: int) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.ngrams(text, order))


@pytest.mark.parametrize(
    "order, block_bytes, fan_out",
    [(1, 10**7, 8), (2, 20_000, 64), (3, 9000, 3), (4, 2000, 10)],
)
def test_scores_match_reference_model(spark, order, block_bytes, fan_out):
    is_held_out = F.col("doc_id") % 3 == 0
    actual = collect_sorted_rows(
        score_documents(
            make_documents(spark, TEXTS), is_held_out, order, block_bytes, fan_out
        )
    )
    model = ReferenceModel(
        [text for doc_id, text in enumerate(TEXTS) if doc_id % 3], order
    )
    assert len(actual) == len(TEXTS)
    for doc_id, (text, row) in enumerate(zip(TEXTS, actual)):
        tokens = model.ngrams(text, 1)
        n_in_vocab = sum(token in model.counts for token in tokens)
        assert row[:5] == (
            doc_id,
            doc_id % 3 == 0,
            len(tokens),
            n_in_vocab,
            model.tokens,
        )
        assert row[5:7] == pytest.approx(
            (model.score(text, 1), model.score(text, order))
        )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(TEXTS[:30], 3)
    for history in [
        (),
        (END_TOKEN,),
        (END_TOKEN, "same"),
        ("o", "u"),
        ("never", "seen"),
    ]:
        probabilities = [
            model.chance((*history, word)) for word in [*model.words, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_counts_duplicate_rows_and_null_ids(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, "b")]
    )
    scores_df = score_documents(docs_df, F.col("doc_id") < 0)
    actual = collect_sorted_rows(scores_df, "doc_id", "held_out", "train_tokens")
    assert actual == [(None, False, 6), (1, False, 6), (1, False, 6)]


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        collect_sorted_rows(score_documents(make_documents(spark, []), F.lit(False)))
        == []
    )
    untrained_scores_df = score_documents(make_documents(spark, ["a b"]), F.lit(True))
    assert collect_sorted_rows(untrained_scores_df) == [
        (0, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out_pdf = table(
        language_model_scores(spark, get_data_dir("sf0.01")).filter("held_out")
    )
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()
