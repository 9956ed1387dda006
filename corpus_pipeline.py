"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves its input columns. Any
stage may receive or return an empty DataFrame.

Usage: `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.decontamination import drop_contaminated
from tunemill.llm.minhash import drop_near_duplicates
from tunemill.llm.pieces import encode_documents, load_model
from tunemill.llm.pii import redact_pii
from tunemill.llm.quality import drop_low_quality
from tunemill.llm.queries import read_table, read_training_labels
from tunemill.session import build_session
from tunemill.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled `docs`, treating null text as empty."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII, keeping every row and recomputing `n_chars` where the text changes."""
    return redact_pii(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `round_trips` and `n_tokens`. Null text yields no tokens."""
    encoded_df = encode_documents(docs, load_model())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
