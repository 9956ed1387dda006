"""Detect credentials in text, in three stages of increasing cost.

An Aho-Corasick automaton finds the keywords of all rules in a single pass. A rule's regular
expression is tried only where one of its keywords starts. Each match is then validated, using its
embedded checksum if the format has one.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from tunemill.llm.checksums import (
    BASE58,
    BECH32,
    has_base58_check,
    has_bech32_check,
    has_crc32,
)
from tunemill.llm.tasks import map_texts

# Lowercase the automaton's input and map every hex digit to "0". A bare digest, which has no
# keyword, can then be matched as a run of zeros.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else bytes([code]).lower()[0]
    for code in range(256)
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    Matches of `pattern` must start with one of `keywords`. `valid` checks the last capture group,
    or the whole match if there is none.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    valid: Callable[[str], bool] = bool


# Generic patterns, followed by the published formats of some widely used credentials.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        has_base58_check,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        has_bech32_check,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans in `text`, sorted by start, then rule.

    Offsets are in code points, and the end is exclusive. Each rule's matches are leftmost and
    non-overlapping, and those that fail validation are dropped. Different rules may overlap.

    Null or empty text has no secrets, and long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, except that an existing `secrets` column is replaced. No shuffle is needed.
    """

    def make_scan_fn():
        scanner = _Scanner(rules)
        return lambda texts: list(map(scanner.spans, texts.to_pylist()))

    spans = map_texts(
        "text", make_scan_fn, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("secrets", spans)


def _normalize_text(text: str) -> str:
    """Normalize text for the automaton. One character per code point keeps offsets aligned."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_text(keyword)].append(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        candidates = [
            (end_index + 1 - length, rule_id)
            for end_index, (length, rule_ids) in self.automaton.iter(
                _normalize_text(text)
            )
            for rule_id in rule_ids
        ]
        spans, prev_ends = [], [0] * len(self.rules)
        for start, rule_id in sorted(candidates):
            if start >= prev_ends[rule_id] and (
                match := self.patterns[rule_id].match(text, start)
            ):
                prev_ends[rule_id] = match.end()
                if self.rules[rule_id].valid(match[match.lastindex or 0]):
                    spans.append((self.rules[rule_id].kind, start, match.end()))
        return spans
