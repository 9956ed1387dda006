"""Locating, validating and masking personal data within one text, by built-in expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.llm.columns import let, prefix_scan

_CONTEXT_CHARACTERS = 64


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(character: Column, place: Column) -> Column:
        digit = character.cast("int") * (place % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes = F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(13, 19), passes).otherwise(
        False
    )


# The look-behinds and possessive repeats change no match. They keep the search linear, and off the
# stack, in very long runs of letters or digits.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)


def matches(text: Column, pattern: str) -> Column:
    """Each leftmost match: start and end in code points, value, and the text before and after."""

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, operator.add),
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[at + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        found = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def may_have_identifiers(text: Column) -> Column:
    return text.rlike("[0-9@]")


def find_formatted_spans(text: Column) -> Column:
    """The (kind, start, end) of each valid match of `FORMATS`, by format and then by start."""

    def spans(known: PiiFormat) -> Column:
        valid = F.filter(
            matches(text, known.pattern), lambda match: known.valid(match["value"])
        )
        kind = F.lit(known.kind)
        return F.transform(
            valid, lambda match: span(kind, match["start"], match["end"])
        )

    return F.when(
        may_have_identifiers(text), F.concat(*map(spans, PII_FORMATS))
    ).otherwise(F.array())


def match_formats(value: Column, valid: bool) -> Column:
    """The kinds whose pattern the whole value fits, and whose validation it passes (or fails)."""

    def kind(known: PiiFormat) -> Column:
        verdict = F.when(known.valid(value) == valid, known.kind)
        return F.when(value.rlike(rf"\A(?:{known.pattern})\z"), verdict)

    return F.array_compact(F.array(*map(kind, PII_FORMATS)))


def span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with `<KIND>` for each span, or null without any. Overlaps get the first's mark."""

    def rewrite(ordered: Column, hidden_to: Column, characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_mark(found: Column, at: Column) -> Column:
            start = found["start"]
            resumed = F.coalesce(F.get(hidden_to, at - 1), F.lit(0))
            mark = F.concat(F.lit("<"), F.upper(found["kind"]), F.lit(">"))
            return F.when(start >= resumed, F.concat(between(resumed, start), mark))

        tail = between(F.element_at(hidden_to, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(ordered, up_to_mark), ""), tail)

    def with_order(ordered: Column) -> Column:
        # Substrings are found by counting from the start; slices of an array are not.
        parts = F.struct(prefix_scan(ordered["end"], F.greatest), F.split(text, ""))
        return let(parts, lambda both: rewrite(ordered, both["col1"], both["col2"]))

    def sortable(found: Column) -> Column:
        start, end, kind = (
            found[name].alias(name) for name in ("start", "end", "kind")
        )
        return F.struct(start, (-found["end"]).alias("longest_first"), end, kind)

    ordered = F.sort_array(F.transform(spans, sortable))
    return F.when(F.size(spans) > 0, let(ordered, with_order))
