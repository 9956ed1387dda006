"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE\ttwo  Three\n",
    "É é K k İ i x 梦　梦 😀 \x00\x1c\x85",
    "same words again",
    "same words again",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id words label score kept row row_key spans value start end block bucket cluster tile rank "
    "digest statistics found masked payload original version component unit scope"
).split()


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", list(enumerate(texts)))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "ouimnrstlk")
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the lowest node ID in the connected component of each node, 0 to `n_nodes` - 1."""
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low < high:
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
