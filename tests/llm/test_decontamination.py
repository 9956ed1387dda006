from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, plain_words, generate_text
from tests.support import create_df, collect_sorted_rows
from tunemill.llm.decontamination import drop_contaminated, find_benchmark_passages

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("automaton_bytes", [200, 10**6])
def test_passages_match_brute_force_search(spark, automaton_bytes):
    items = [(seed, generate_text(seed, 2 + seed % 9, 5)) for seed in range(1, 14)]
    items += [(1, "same words"), (1, "same words"), (None, "ONE")]
    items += [(20, None), (21, "?!"), (22, "É é")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed, 5) for seed in range(20, 90)),
        generate_text(1, 20_000, 9),
    ]
    result_df = find_benchmark_passages(
        make_documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        ("text",),
        4,
        automaton_bytes,
    )
    for text, (_, n_words, item_ids, passages) in zip(
        texts, collect_sorted_rows(result_df), strict=True
    ):
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            item_words = plain_words(item_text)
            ngram_size = min(len(item_words), 4)
            ngrams = {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
            }
            for i in range(len(words) if ngram_size else 0):
                if tuple(words[i : i + ngram_size]) in ngrams:
                    matched_positions.update(range(i, i + ngram_size))
                    matched_item_ids.add(item_id)
        covered_positions = [
            i for p in passages for i in range(p["first_word"], p["last_word"] + 1)
        ]
        assert (n_words, covered_positions) == (len(words), sorted(matched_positions))
        assert item_ids == sorted(map(str, matched_item_ids - {None}))
        for first_word, last_word, start, end in (
            passage.values() for passage in passages
        ):
            assert plain_words(text[start:end]) == words[first_word : last_word + 1]


def test_offsets_refer_to_original_text(spark):
    text = "😀 Q: WHAT   is the capital,\nof Peru?! -- Lima's centre. Limas centre"
    benchmark_df = create_df(
        spark,
        "item_id string, question string, answer string",
        [("geo-1", "What is the capital of Peru?", "Lima's centre")],
    )
    result_df = find_benchmark_passages(
        make_documents(spark, [text]), benchmark_df, ("question", "answer")
    )
    ((_, _, item_ids, passages),) = collect_sorted_rows(result_df)
    assert item_ids == ["geo-1"]
    matched_texts = [text[passage["start"] : passage["end"]] for passage in passages]
    assert matched_texts == ["WHAT   is the capital,\nof Peru", "Lima's centre"]


@pytest.mark.parametrize("automaton_bytes", [100, 10**6])
def test_drops_only_documents_with_full_ngram_match(spark, automaton_bytes):
    docs_df = make_documents(
        spark, [generate_text(1, 9), generate_text(1, 10), None, generate_text(2, 10)]
    )
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 12)), (2, generate_text(2, 11))]
    )
    clean_df = drop_contaminated(
        docs_df.union(docs_df), benchmark_df, automaton_bytes=automaton_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (0,), (2,), (2,)]


def test_handles_empty_tables(spark):
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert (
        collect_sorted_rows(
            find_benchmark_passages(make_documents(spark, []), benchmark_df)
        )
        == []
    )
    unmatched_df = find_benchmark_passages(
        make_documents(spark, ["a"]), benchmark_df.limit(0)
    )
    assert collect_sorted_rows(unmatched_df) == [(0, 1, [], [])]
