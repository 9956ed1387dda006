from __future__ import annotations

import re
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    plain_words,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows
from tunemill.llm.license_texts import LicenseTemplate
from tunemill.llm.licenses import find_matching_blocks, scan_licenses


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    templates = [
        LicenseTemplate(f"t{seed}", generate_text(seed, 3 + 2 * seed, 6))
        for seed in range(6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(100 + seed, 5 * seed, 6) for seed in range(30)),
    ]
    expected, stride = [], 13
    for doc_id, words in enumerate(map(plain_words, texts)):
        bigrams = list(pairwise(words))
        for block, start in enumerate(range(0, len(bigrams), stride)):
            for template_id, template in enumerate(templates):
                template_bigrams = set(pairwise(plain_words(template.text)))
                containment = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                ) / len(template_bigrams)
                if containment >= threshold:
                    expected.append((doc_id, block, template_id, containment))
    matches_df = find_matching_blocks(
        make_documents(spark, texts), templates, threshold
    )
    assert (
        collect_sorted_rows(
            matches_df.select("row_key.doc_id", "block", "template", "containment")
        )
        == expected
    )
    assert expected


def test_detects_wrapped_and_reworded_notices(spark):
    wrapped_notice = (
        "# Redistribution and use in source and object\n# forms, with or without modification,\n"
        "# are permitted provided that the following conditions are met:"
    )
    texts = [
        f"{generate_text(1, 50_000)} {wrapped_notice}",
        "Licensed under CC BY-NC 4.0.",
        "a license to drive",
    ]
    result_df = scan_licenses(make_documents(spark, texts)).selectExpr(
        "doc_id", "array_distinct(notices.label)", "array_min(notices.first_word)"
    )
    assert collect_sorted_rows(result_df) == [
        (0, ["bsd"], 50_000),
        (1, ["cc-by-nc"], 2),
        (2, [], None),
    ]


def test_mentions_match_consecutive_whole_words(spark):
    texts = [
        "MIT-license, the General\nPublic LICENSE; mit license",
        "submit license MİT license",
    ]
    scanned_df = scan_licenses(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    actual = collect_sorted_rows(
        scanned_df.select("doc_id", "n_words", "mentions.word", "mentions.label")
    )
    assert actual[0] == (0, 8, [0, 3, 6], ["mit", "gpl", "mit"])
    unmatched_docs = enumerate([texts[1], *EDGE_CASE_TEXTS], 1)
    assert actual[1:] == [
        (doc_id, len(plain_words(text)), [], []) for doc_id, text in unmatched_docs
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned_df))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    notice = "All rights reserved"
    rows = [(1, notice), (1, notice), (1, "other"), (None, notice)]
    scanned_df = scan_licenses(create_df(spark, "doc_id long, text string", rows))
    notice_counts = collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "size(notices)")
    )
    assert notice_counts == [(None, 1), (1, 0), (1, 1), (1, 1)]
    assert collect_sorted_rows(scan_licenses(make_documents(spark, []))) == []
