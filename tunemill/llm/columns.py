"""Built-in expressions over whole texts, and over arrays of spans in them."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty, and with U+FFFD for any bytes that aren't UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    only_ascii = F.octet_length(text) == F.length(text)
    by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(by_letter)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals (or maxima, and so on) of an array, by doubling in n log n steps."""

    def widen(totals: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            totals,
            lambda own, at: F.coalesce(combine(F.get(totals, at - reach), own), own),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, widen)

    return let(values, scan)


def row_key() -> Column:
    """Tells documents apart even where `doc_id` is null or comes with several texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
