"""Detect license notices with an exact set-containment join, using only built-in Spark functions.

Each text is split into overlapping blocks of words, with word bigrams as tokens. A block matches a
template if it contains enough of the template's tokens, so matching ignores line wrapping and
punctuation and tolerates a few changed words. Candidates come from the prefix, length and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), which produce no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.columns import ascii_lower, row_key, sanitize_text
from tunemill.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES, LicenseTemplate
from tunemill.operators.frames import literal_frame
from tunemill.storage.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    names: Sequence[LicenseTemplate] = LICENSE_NAMES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return doc_id, n_words, mentions and notices for each (doc_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Word indices are zero-based. `mentions` contains a (word, label) for each exact phrase match of
    one of `names`. `notices` contains a (first_word, last_word, label, containment) for each result
    of `find_matching_blocks`; if several templates match, all are listed.

    Null or empty text produces zero words and empty arrays. Long text is not truncated. Duplicate
    rows and rows with null ids are preserved. Empty input produces empty output; other columns are
    ignored.
    """
    notice = F.struct("first_word", "last_word", "label", "containment")
    notices = find_matching_blocks(documents, templates, threshold).groupBy("row_key")
    notices = notices.agg(F.array_sort(F.collect_set(notice)).alias("notices"))
    doc_summaries = _tokenize_documents(documents).select(
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        _find_mentions(F.col("words"), names).alias("mentions"),
    )
    return doc_summaries.join(notices, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return every block that contains at least a `threshold` fraction of a template's tokens.

    Blocks are 2s words long with stride s, where s is the length of the longest template, so every
    notice fits entirely in at least one block. Returns row_key (including doc_id), block, template
    (its index), label, containment, and the first_word and last_word of the shared tokens. Only
    small lookup tables derived from `templates` are broadcast.
    """
    spark = documents.sparkSession
    template_words = [_tokenize(template.text) for template in templates]
    if not 0 < threshold <= 1 or min(map(len, template_words), default=0) < 2:
        raise ValueError(
            "Give a threshold in (0, 1] and templates of two words or more"
        )
    token_sets = [set(pairwise(words)) for words in template_words]
    token_ids = {
        bigram: token_id
        for token_id, bigram in enumerate(sorted(set().union(*token_sets)))
    }
    vocabulary = literal_frame(
        spark,
        [(*bigram, token_id) for bigram, token_id in token_ids.items()],
        "word string, next_word string, token int",
    )
    # Out-of-vocabulary tokens cannot contribute to any overlap, so drop them before the shuffle.
    matched_tokens = materialize(
        _extract_bigrams(documents)
        .join(F.broadcast(vocabulary), ["word", "next_word"])
        .select("row_key", "at", "token")
    )
    token_counts = dict(matched_tokens.groupBy("token").count().collect())
    sorted_tokens = sorted(
        token_ids.values(), key=lambda token: (token_counts.get(token, 0), token)
    )
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens)}
    ranks = literal_frame(spark, list(rank_by_token.items()), "token int, rank int")

    prefix_rows = []
    for index, (template, tokens) in enumerate(zip(templates, token_sets)):
        template_ranks = sorted(rank_by_token[token_ids[bigram]] for bigram in tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template_ranks))
        prefix = template_ranks[: len(template_ranks) - min_overlap + 1]
        prefix_rows += [
            (rank, index, template.label, template_ranks, min_overlap)
            for rank in prefix
        ]
    prefix_schema = (
        "rank int, template int, label string, wanted array<int>, needed int"
    )
    blocks = _build_blocks(
        matched_tokens.join(F.broadcast(ranks), "token"), max(map(len, template_words))
    )
    return _compute_containment(
        blocks, literal_frame(spark, prefix_rows, prefix_schema)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        row_key().alias("row_key"), sanitize_text("text").alias("text")
    )
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    return texts.select("row_key", words.alias("words"))


def _extract_bigrams(documents: DataFrame) -> DataFrame:
    next_words = F.slice("words", 2, F.size("words")).alias("next_word")
    bigrams = F.arrays_zip(F.col("words").alias("word"), next_words)
    # posexplode_outer avoids tokenizing the text a second time just to filter out empty arrays.
    exploded_df = _tokenize_documents(documents).select(
        "row_key", F.posexplode_outer(bigrams).alias("at", "pair")
    )
    return exploded_df.select("row_key", "at", "pair.*")


def _build_blocks(tokens: DataFrame, stride: int) -> DataFrame:
    """Group tokens into overlapping blocks, with their positions and sorted distinct ranks."""
    last_block = F.floor(F.col("at") / stride)
    block_ids = F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)
    by_block = tokens.withColumn("block", F.explode(block_ids)).groupBy(
        "row_key", "block"
    )
    blocks = by_block.agg(F.collect_set(F.struct("at", "rank")).alias("places"))
    return blocks.withColumn("ranks", F.sort_array(F.array_distinct("places.rank")))


def _compute_containment(blocks: DataFrame, prefix_index: DataFrame) -> DataFrame:
    num_tokens = F.size("ranks")
    min_overlap = F.col("needed")
    length_filter = num_tokens >= min_overlap
    positional_filter = num_tokens - F.col("position") >= min_overlap
    candidates = (
        blocks.select("*", F.posexplode("ranks").alias("position", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .filter(length_filter & positional_filter)
        .withColumn("shared", F.array_intersect("ranks", "wanted"))
    )
    # A pair may join on several prefix tokens; deduplicate by keeping its rarest shared token.
    is_rarest_shared = F.array_min("shared") == F.col("rank")
    matches = candidates.filter(is_rarest_shared & (F.size("shared") >= min_overlap))
    positions = F.filter(
        "places", lambda token: F.array_contains("shared", token["rank"])
    )["at"]
    return matches.select(
        "row_key",
        "block",
        "template",
        "label",
        (F.size("shared") / F.size("wanted")).alias("containment"),
        F.array_min(positions).cast("long").alias("first_word"),
        (F.array_max(positions) + 1).cast("long").alias("last_word"),
    )


def _find_mentions(words: Column, names: Sequence[LicenseTemplate]) -> Column:
    def find_occurrences(name: LicenseTemplate) -> Column:
        phrase = _tokenize(name.text)
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase),
        )
        label = F.lit(name.label).alias("label")
        mentions = F.transform(
            starts, lambda start: F.struct(start.alias("word"), label)
        )
        return F.when(F.array_contains(words, phrase[-1]), mentions).otherwise(
            F.array()
        )

    mention_arrays = F.array(*map(find_occurrences, names)).cast(
        "array<array<struct<word: long, label: string>>>"
    )
    return F.sort_array(F.flatten(mention_arrays))
