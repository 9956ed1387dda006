"""PII detection by bootstrapped contextual extraction, using only built-in Spark functions.

Values in well-known formats act as seeds. The words around each identifier-like value form lexical
patterns, such as "call me at" before a number. Patterns and values form a bipartite graph that is
scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern is trusted if most of
its values are known to be of one kind, and its remaining values are labelled for the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tunemill.llm.columns import let, row_key, sanitize_text
from tunemill.llm.pii_spans import (
    match_formats,
    find_formatted_spans,
    mask_spans,
    matches,
    may_have_identifiers,
    span,
)
from tunemill.operators.joins import lookup_join
from tunemill.operators.ranking import top_per_group
from tunemill.storage.scratch import materialize

MIN_CONFIDENCE = 0.6

# Candidate identifiers: user@host, six or more digits with optional separators, or a code of six
# or more characters that contains a digit.
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9._%+-])(?:{}|{}|{})".format(
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+[A-Za-z0-9]*+",
    r"(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_-]{4,}[A-Za-z0-9]",
)
# Context windows: two words before the value, one word before it, or two words after it.
_CONTEXT_PATTERNS = (
    ("before", r"(?<!\p{L})\p{L}++\P{L}++\p{L}++\P{L}*+\z"),
    ("before", r"(?<!\p{L})\p{L}++\P{L}*+\z"),
    ("after", r"\A\P{L}*+\p{L}++\P{L}++\p{L}++"),
)
_NORMAL_QUANTILE = 1.96


def find_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return doc_id and the `formatted` and `discovered` span lists for each (doc_id, text) row.

    A span is (kind, start, end), in code points with an exclusive end. `formatted` contains valid
    email addresses, IP addresses, card numbers and phone numbers. `discovered` contains every
    mention of the additional values accepted by `learn_identifiers`. Spans may overlap.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids
    are preserved, but duplicates do not increase confidence. Empty input gives empty output, and
    other columns are ignored.
    """
    formatted = documents.select(
        row_key().alias("row_key"),
        find_formatted_spans(sanitize_text("text")).alias("formatted"),
    )
    return formatted.join(
        _discover_spans(documents, seeds, min_confidence), "row_key", "left"
    ).select(
        "row_key.doc_id",
        "formatted",
        F.coalesce("spans", F.array()).alias("discovered"),
    )


def redact_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each `find_pii` span in `text` with `<KIND>`, preserving all rows and columns.

    Rows without spans, including those with null text, are unchanged. In redacted rows,
    `length_column` (if present) is set to the character count of the redacted text.
    """
    keyed = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    with_spans = keyed.join(
        _discover_spans(documents, seeds, min_confidence), "row_key", "left"
    )
    text = sanitize_text("row.text")
    all_spans = F.concat(find_formatted_spans(text), F.coalesce("spans", F.array()))
    redacted = with_spans.select(
        "row", let(all_spans, lambda spans: mask_spans(text, spans)).alias("masked")
    )
    updates = {"text": F.col("masked"), length_column: F.length("masked")}

    def build_output_column(field: StructField) -> Column:
        new_value = updates.get(field.name, F.lit(None)).cast(field.dataType)
        return F.coalesce(new_value, F.col("row")[field.name]).alias(field.name)

    return redacted.select(*map(build_output_column, documents.schema))


def extract_candidate_mentions(documents: DataFrame) -> DataFrame:
    """Return (row_key, start, end, value, patterns) for each candidate identifier, lowercased."""
    texts = documents.filter(may_have_identifiers(F.col("text")))
    mentions = texts.select(
        row_key().alias("row_key"),
        F.inline(matches(sanitize_text("text"), _CANDIDATE_PATTERN)),
    )
    value = F.col("value")
    shape = F.when(value.contains("@"), "<address>").when(
        value.rlike("[A-Za-z]"), "<code>"
    )
    shape = shape.otherwise("<number>")

    def build_pattern(side: str, context_regex: str) -> Column:
        context_text = F.lower(F.regexp_extract(side, context_regex, 0))
        words = F.nullif(
            F.trim(F.regexp_replace(context_text, r"\P{L}+", " ")), F.lit("")
        )
        first, second = (words, shape) if side == "before" else (shape, words)
        return F.concat(first, F.lit(" "), second)

    patterns = F.array_compact(
        F.array(*(build_pattern(*context) for context in _CONTEXT_PATTERNS))
    )
    return mentions.select(
        "row_key",
        "start",
        "end",
        F.lower(value).alias("value"),
        patterns.alias("patterns"),
    )


def learn_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return (value, kind, confidence) for `seeds` (value, kind) and values learned from patterns.

    A pattern's confidence for a kind is the Wilson lower bound on the fraction of its distinct
    values with that kind, which discounts chance co-occurrences. A new value inherits the kind and
    confidence of its best pattern, with ties broken by kind name, but is never assigned a kind
    whose validation it fails. Confidence decays with each hop from the seeds, and iteration stops
    when no new value reaches `min_confidence`.
    """
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    # Prune patterns that miss the threshold even with all but one value known; they add nothing.
    can_reach_threshold = (
        _wilson_lower_bound(F.col("degree") - 1, F.col("degree")) >= min_confidence
    )
    edges = materialize(
        lookup_join(edges, degrees.filter(can_reach_threshold), "pattern", "inner")
    )

    formatted = edges.select(
        "value", F.get(match_formats(F.col("value"), True), 0).alias("kind")
    )
    formatted = _with_full_confidence(formatted)
    learned = formatted.limit(0) if seeds is None else _with_full_confidence(seeds)
    known = (
        formatted if seeds is None else _with_full_confidence(formatted.union(learned))
    )
    while True:
        new_identifiers = materialize(
            _expand_known_identifiers(edges, known, min_confidence)
        )
        if new_identifiers.isEmpty():
            return learned
        known = known.union(new_identifiers)
        learned = learned.union(new_identifiers)


def _with_full_confidence(identifiers: DataFrame) -> DataFrame:
    grouped = identifiers.dropna(subset=["value", "kind"]).groupBy(
        F.lower("value").alias("value")
    )
    return grouped.agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))


def _expand_known_identifiers(
    edges: DataFrame, known: DataFrame, min_confidence: float
) -> DataFrame:
    """Score patterns by their known values, then score unlabelled values by their patterns."""
    labelled = lookup_join(edges, known, "value")
    confidence = _wilson_lower_bound(F.sum("confidence"), F.max("degree"))
    pattern_groups = labelled.dropna(subset="kind").groupBy("pattern", "kind")
    trusted_patterns = pattern_groups.agg(confidence.alias("confidence"))
    trusted_patterns = trusted_patterns.filter(F.col("confidence") >= min_confidence)
    unlabelled = labelled.filter(F.col("kind").isNull()).select("value", "pattern")
    fails_validation = F.array_contains(
        match_formats(F.col("value"), False), F.col("kind")
    )
    candidates = lookup_join(unlabelled, trusted_patterns, "pattern", "inner").filter(
        ~fails_validation
    )
    best_candidates = top_per_group(
        candidates, ["value"], [F.desc("confidence"), "kind"], 1
    )
    return best_candidates.select("value", "kind", "confidence")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _NORMAL_QUANTILE**2
    margin = _NORMAL_QUANTILE * F.sqrt(
        successes * (1 - successes / trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _discover_spans(
    documents: DataFrame, seeds: DataFrame | None, min_confidence: float
) -> DataFrame:
    """Return (row_key, spans) for each document that mentions a learned value."""
    mentions = materialize(extract_candidate_mentions(documents))
    learned = learn_identifiers(mentions, seeds, min_confidence)
    unformatted = learned.filter(F.size(match_formats(F.col("value"), True)) == 0)
    spans = F.collect_set(span(F.col("kind"), F.col("start"), F.col("end")))
    mentions_by_row = lookup_join(mentions, unformatted, "value", "inner").groupBy(
        "row_key"
    )
    return materialize(mentions_by_row.agg(F.sort_array(spans).alias("spans")))
