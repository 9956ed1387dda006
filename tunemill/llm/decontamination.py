"""Detect benchmark contamination: document passages that match benchmark questions or answers.

Sliding windows from all benchmark items are normalised and indexed in an Aho-Corasick automaton.
Each document is normalised the same way and scanned once, and matches are mapped back to offsets
in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.columns import let, row_key, prefix_scan
from tunemill.llm.tasks import map_texts
from tunemill.operators.frames import union_all
from tunemill.storage.scratch import materialize

WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 4 << 20

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_MATCH_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "passages array<struct<first_word: int, last_word: int, start: int, end: int>>"
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, item_ids and passages for each (doc_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is `window_words` consecutive words from one of the `fields` of a `benchmark` row, or
    the whole field if it is shorter. `item_ids` contains the sorted, distinct `item_id`s of the
    matched windows, as strings. Overlapping matches are merged into one passage, with zero-based
    word indices (first_word, last_word) and code point offsets [start, end) in the original text.

    The automaton is broadcast and uses about 60 bytes of memory per byte of window text. If the
    windows exceed `automaton_bytes`, they are hash-partitioned across several automata, each of
    which requires its own scan.

    Null or empty text has no words in either input, and long text is not truncated. An item with a
    null id contributes passages but no id. Duplicate items count once. Duplicate documents and
    documents with null ids are preserved. Either input may be empty; other columns are ignored.
    """
    scan_cols = _build_scan_columns(benchmark, fields, window_words, automaton_bytes)
    keyed_dfs = (
        documents.select(row_key().alias("row_key"), col.alias("found"))
        for col in scan_cols
    )
    result_df, *other_dfs = (df.select("row_key", "found.*") for df in keyed_dfs)
    if other_dfs:
        match_dfs = (materialize(df.filter(F.size("passages") > 0)) for df in other_dfs)
        result_df = _merge_scan_results(result_df, union_all(match_dfs))
    return result_df.select("row_key.doc_id", "n_words", "item_ids", "passages")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop rows in which `find_benchmark_passages` finds a match, preserving all columns."""
    for i, scan_col in enumerate(
        _build_scan_columns(benchmark, fields, window_words, automaton_bytes)
    ):
        # Materialize between scans so that no task has to load more than one automaton.
        documents = materialize(documents) if i else documents
        documents = documents.filter(F.size(scan_col["passages"]) == 0)
    return documents


def _build_scan_columns(
    benchmark: DataFrame, fields: Sequence[str], window_words: int, automaton_bytes: int
) -> Iterator[Column]:
    """Yield an expression that scans the `text` column for each partition of benchmark windows."""
    windows = materialize(_extract_benchmark_windows(benchmark, fields, window_words))
    total_bytes = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / automaton_bytes)
    for partition_id in range(num_partitions):
        partition = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_partitions))
            == partition_id
        )
        yield _build_scan_column(
            benchmark.sparkSession.sparkContext.broadcast(
                _build_automaton(partition.collect())
            )
        )


def _build_scan_column(automaton: Broadcast) -> Column:
    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            _scan_text(text, automaton.value)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts("text", lambda: scan_batch, _MATCH_SCHEMA)


def _extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (window, item_id) rows, with each window normalised and space-padded."""

    def extract_windows(text: bytes) -> list[bytes]:
        words = _tokenize(text)
        starts = range(max(len(words) - window_words + 1, 1) if words else 0)
        return [_join_and_pad(words[start : start + window_words]) for start in starts]

    def extract_batch_windows(texts: pa.Array) -> list[list[bytes]]:
        return list(map(extract_windows, texts.cast(pa.binary()).to_pylist()))

    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    windows = F.explode(
        map_texts("text", lambda: extract_batch_windows, "array<binary>")
    )
    return texts.select(windows.alias("window"), "item_id").distinct()


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _build_automaton(
    windows: Iterable[tuple[bytes, str | None]],
) -> ahocorasick.Automaton:
    """Build an automaton mapping windows to (word count, item ids), with one character per byte."""
    item_ids_by_window = defaultdict(set)
    for window, item_id in windows:
        item_ids_by_window[window.decode("latin-1")].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = _tokenize(text)
    normalized = _join_and_pad(words).decode("latin-1")
    item_ids = set()
    ranges = []
    last_word = -1
    prev_end = 0
    for end, (word_count, matched_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        last_word += normalized.count(" ", prev_end, end)
        first_word = last_word + 1 - word_count
        prev_end = end
        while ranges and ranges[-1][1] >= first_word:
            first_word = min(first_word, ranges.pop()[0])
        ranges.append((first_word, last_word))
        item_ids.update(matched_ids)
    word_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        if ranges
        else []
    )
    passages = [
        (first, last, word_spans[first][0], word_spans[last][1])
        for first, last in ranges
    ]
    return len(words), sorted(item_ids), passages


def _merge_scan_results(first_scan: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Merge matches from the other automata into the first scan's row for each document."""
    array_cols = ("item_ids", "passages")
    matches_by_doc = other_matches.groupBy("row_key").agg(
        *(
            F.flatten(F.collect_set(name)).alias(f"further_{name}")
            for name in array_cols
        )
    )
    item_ids, passages = (
        F.sort_array(F.array_union(name, F.coalesce(f"further_{name}", F.array())))
        for name in array_cols
    )
    joined_df = first_scan.join(matches_by_doc, "row_key", "left")
    return joined_df.withColumns(
        {"item_ids": item_ids, "passages": let(passages, _merge_overlapping_passages)}
    )


def _merge_overlapping_passages(passages: Column) -> Column:
    """Merge overlapping passages in a sorted array."""

    def merge_intervals(running_max_ends: Column) -> Column:
        def has_boundary_after(i: Column) -> Column:
            is_disjoint = (
                F.get(passages, i + 1)["first_word"]
                > F.get(running_max_ends, i)["last_word"]
            )
            return F.coalesce(is_disjoint, F.lit(True))

        return F.zip_with(
            F.filter(passages, lambda _, i: has_boundary_after(i - 1)),
            F.filter(running_max_ends, lambda _, i: has_boundary_after(i)),
            lambda first, last: first.withField(
                "last_word", last["last_word"]
            ).withField("end", last["end"]),
        )

    ends = F.transform(
        passages, lambda passage: passage.dropFields("first_word", "start")
    )
    return let(prefix_scan(ends, F.greatest), merge_intervals)
