"""All PII in this file is synthetic test data."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_physical_plan
from tests.support import create_df, collect_sorted_rows
from tunemill.llm.pii import find_pii, redact_pii


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def collect_spans(df, column: str) -> list[list[tuple]]:
    rows = collect_sorted_rows(df, "doc_id", column)
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def collect_discovered_pii(spark, texts: list[str], seeds_df=None) -> set[tuple]:
    spans_per_doc = collect_spans(
        find_pii(make_documents(spark, texts), seeds_df), "discovered"
    )
    return {
        (kind, text[start:end])
        for text, spans in zip(texts, spans_per_doc)
        for kind, start, end in spans
    }


def test_formatted_pii_matches_reference_regexes(spark):
    fragments = "a b.c @ @x.y . - + +1 ( ) _ 0 25.5 256 1.2.3 é 😀".split()
    fragments += ["4111111111111111", "000000000000255"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=25)) for _ in range(1000)
    ] + EDGE_CASE_TEXTS
    expected = [
        [
            (kind, *match.span())
            for kind, pattern, is_valid in REFERENCE_FORMATS
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for text in texts
    ]
    result_df = find_pii(make_documents(spark, texts))
    assert collect_spans(result_df, "formatted") == expected
    assert len({span[0] for spans in expected for span in spans}) == 4
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " 1",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "é x@y.z " * 20_000,
    ]
    redacted_rows = collect_sorted_rows(
        redact_pii(make_documents(spark, texts)), "doc_id", "text"
    )
    assert redacted_rows == list(
        enumerate([*texts[:2], "<EMAIL>", "é <EMAIL> " * 20_000])
    )


def test_pattern_bootstrapping_discovers_unseen_identifiers(spark):
    texts = [f"Call me at +1 202 555 {number:04}." for number in range(400)]
    # The "call me at" pattern discovers the local numbers, which then seed the "fax" pattern.
    local_numbers = [f"555-{number:04}" for number in range(60)]
    texts += [
        f"{prefix} {number}."
        for number in local_numbers
        for prefix in ("call me at:", "Fax")
    ]
    texts += [
        "Fax 0301 234 567",
        "it was 0301 234 567",
        "Order 555-9999",
        "call me at gate12345",
    ]
    expected = {("phone", number) for number in [*local_numbers, "0301 234 567"]}
    assert collect_discovered_pii(spark, texts) == expected
    redacted_rows = collect_sorted_rows(
        redact_pii(make_documents(spark, texts)), "doc_id", "text"
    )
    assert [text for _, text in redacted_rows[-4:]] == [
        "Fax <PHONE>",
        "it was <PHONE>",
        *texts[-2:],
    ]


def test_custom_seeds_bootstrap_new_pii_type(spark):
    badges = [f"EMP-{number:05}" for number in range(22)]
    seeds_df = create_df(
        spark, "value string, kind string", [(badge, "staff") for badge in badges[:20]]
    )
    texts = [f"staff badge {badge}" for badge in badges] + ["part EMP-99999"]
    assert collect_discovered_pii(spark, texts, seeds_df) == {
        ("staff", badge) for badge in badges
    }


def test_discovers_no_pii_from_weak_evidence(spark):
    duplicates = ["ring +1 202 555 0100"] * 50 + ["ring 20240101"]
    failing_validation = [f"host 10.0.0.{octet}" for octet in [*range(50), 999]]
    ambiguous = [
        f"the {prefix}{n:02}"
        for n in range(40)
        for prefix in ("+1 202 555 01", "2024-01-")
    ]
    assert (
        collect_discovered_pii(spark, duplicates + failing_validation + ambiguous)
        == set()
    )


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [
        (1, "😀 a@b.cc, 10.0.0.1!"),
        (1, "😀 a@b.cc, 10.0.0.1!"),
        (2, "+4222222222222 and 1.2.3.4@host.example"),
        (3, None),
        (None, "clean"),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).withColumns(
        {"n_chars": F.lit(-1), "spans": F.lit("x")}
    )
    assert collect_sorted_rows(redact_pii(docs_df, length_column="n_chars")) == [
        (None, "clean", -1, "x"),
        (1, "😀 <EMAIL>, <IP>!", 16, "x"),
        (1, "😀 <EMAIL>, <IP>!", 16, "x"),
        (2, "<PHONE> and <EMAIL>", 19, "x"),
        (3, None, -1, "x"),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_pii(make_documents(spark, []))) == []
