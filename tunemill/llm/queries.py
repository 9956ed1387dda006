"""Queries that run each corpus operator on a full table and return one summary row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import RUN_TIME
from tunemill.llm.decontamination import find_benchmark_passages
from tunemill.llm.embeddings import find_near_duplicate_vectors
from tunemill.llm.language_model import score_documents
from tunemill.llm.licenses import scan_licenses
from tunemill.llm.minhash import find_near_duplicates
from tunemill.llm.pieces import encode_documents, load_model
from tunemill.llm.pii import find_pii
from tunemill.llm.pii_spans import PII_FORMATS
from tunemill.llm.quality import score_quality
from tunemill.llm.secret_scan import scan_secrets
from tunemill.llm.warc_pages import read_archive_inventory, archive_pages
from tunemill.session import tune_session
from tunemill.storage.scratch import scratch_folder

GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the quality labels. A fifth are held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return labels.select("doc_id", F.col("quality").alias("label"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a bigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_assign_fold(7) == 2
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license mentions (the base columns) and quoted license notices.

    `score` is the containment of the best matching notice, or 0 if there is none.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(F.col("mentions")).alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _format_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _format_distinct_labels(F.concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        F.zeroifnull(F.array_max("notices.containment")).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, read_training_labels(spark, data_dir)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def page_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a temporary directory and read back the archive's inventory."""
    archive_dir = f"{scratch_folder(spark)}/archive"
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir, RUN_TIME)
    return read_archive_inventory(spark, archive_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic kinds."""
    secrets = F.col("secrets")
    generic_secrets = F.filter(
        secrets, lambda span: span["kind"].isin(*GENERIC_SECRET_KINDS)
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count_spans_of_kind(secrets, kind) for kind in GENERIC_SECRET_KINDS),
        F.sha2(_format_spans(generic_secrets), 256).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = encode_documents(read_table(spark, data_dir, "documents"), load_model())
    n_tokens = _array_size(F.col("token_ids")).alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trips")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the well-known formats."""
    formatted_spans = F.col("formatted")
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _count_spans_of_kind(formatted_spans, pii_format.kind)
            for pii_format in PII_FORMATS
        ),
        F.sha2(_format_spans(formatted_spans), 256).alias("base_sha256"),
        _format_spans(
            _sort_spans_by_format(F.array_union(formatted_spans, "discovered"))
        ).alias("spans"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    matched_word_count = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["last_word"] - passage["first_word"] + 1,
    )
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        matched_word_count.alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return _array_size(F.filter(spans, lambda span: span["kind"] == kind)).alias(
        f"n_{kind}"
    )


def _format_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    fields = ("kind", "start", "end")
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(parts, ",")


def _sort_spans_by_format(spans: Column) -> Column:
    kinds = F.lit([pii_format.kind for pii_format in PII_FORMATS])
    ranked = F.transform(
        spans,
        lambda span: F.struct(
            F.array_position(kinds, span["kind"]), span.alias("span")
        ),
    )
    return F.sort_array(ranked)["span"]
