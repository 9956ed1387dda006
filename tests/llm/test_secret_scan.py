"""All credentials in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_sorted_rows
from tunemill.llm.checksums import BASE58, BASE62, has_bech32_check
from tunemill.llm.secret_scan import scan_secrets

ASSIGNMENT_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def collect_secret_spans(spark, texts: list) -> list[list[tuple]]:
    rows = collect_sorted_rows(
        scan_secrets(make_documents(spark, texts)), "doc_id", "secrets"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def searched_everywhere(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in GENERIC_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(length))
    )


def test_prefilter_has_no_false_negatives(spark):
    fragments = "token= Secret: PASSWD api_key apiKey toKen ſecret AKIA akia = : ' \" é 😀 x".split()
    fragments += [" ", "\n", "0123456789ab", "ABCDEF012345"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "a" * 300_000,
        "token=" * 50_000,
    ]
    actual = collect_secret_spans(spark, texts)
    assert actual == list(map(searched_everywhere, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_checksum_validation_rejects_false_positives(spark):
    body = "MadeUpForThisTestOnlyXyzXyzXyz"
    token = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(range(74))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    valid_secrets = [
        f"ghp_{token}",
        f"npm_{token}",
        encode_base_n(int.from_bytes(key), BASE58, 111),
    ]
    corrupted_secrets = [f"{text[:10]}z{text[11:]}" for text in valid_secrets]
    assert collect_secret_spans(
        spark, [f"😀 {text}." for text in valid_secrets + corrupted_secrets]
    ) == [
        [("github", 2, 42)],
        [("npm", 2, 42)],
        [("wallet", 2, 113)],
        *[[]] * 3,
    ]


def test_bech32_checksum_on_published_test_vector():
    assert has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxq")


def test_preserves_columns_on_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert scan_secrets(empty_df).columns == [*empty_df.columns, "secrets"]
    assert collect_sorted_rows(scan_secrets(empty_df)) == []
