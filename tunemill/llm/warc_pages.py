"""Archive web pages as WARC, with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.warc_source import read_warc, register
from tunemill.operators.joins import lookup_join
from tunemill.storage.scratch import materialize

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one WARC record per (page_id, url, html) row to the directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id is written as a
    response and the others as revisits that refer to it. Smaller payloads are always responses.

    Null html becomes an empty payload, and long html is not truncated. A null url becomes
    `about:blank`. Duplicate rows produce identical records, and a row with a null id is always a
    response. Empty input creates an empty directory, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Group only ids and digests to avoid shuffling heavily duplicated payloads.
    digests = hashed.filter(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    digests = materialize(digests)
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = lookup_join(digests, originals, "digest").filter(
        F.col("page_id") > F.col("original")
    )
    is_revisit = F.col("original").isNotNull()
    records = hashed.join(
        materialize(revisits.distinct()), ["page_id", "digest"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id"), captured_at).alias("record_id"),
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(F.col("original"), captured_at)).alias(
            "refers_to"
        ),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.concat(F.lit(_HTTP_HEADERS), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read (page_id, url, html) for each record written by `archive_pages`, resolving revisits."""
    responses = _read_responses(spark, path).withColumn(
        "html", F.col("payload").cast("string")
    )
    return _resolve_revisits(responses.drop("payload"), path).select(
        "page_id", "url", "html"
    )


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each record.

    Size and SHA-256 are computed from the stored payload. A revisit takes them from the response
    whose page_id is in `refers_to`; they are null if that response is missing.
    """
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    responses = _read_responses(spark, path).withColumns(
        {"payload_bytes": size, "payload_digest": digest}
    )
    records = _resolve_revisits(materialize(responses.drop("payload")), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _record_id(page_id: Column, captured_at: datetime) -> Column:
    """Build a deterministic, name-based UUID.

    This lets a revisit derive its response's id and keeps ids stable across task retries.
    """
    name = F.concat_ws(
        " ", F.lit(captured_at.isoformat()), page_id.cast("string"), "digest"
    )
    uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(F.md5(name), *uuid_format)


def _records(
    spark: SparkSession, path: str, record_type: str, extra_columns: str
) -> DataFrame:
    schema = f"record_type string, page_id string, target_uri string, {extra_columns}"
    records = read_warc(spark, path, F.col("record_type") == record_type, schema)
    typed_records = records.withColumn("page_id", F.col("page_id").try_cast("long"))
    return typed_records.withColumnRenamed("target_uri", "url")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return _records(spark, path, "response", "record_id string, payload binary")


def _resolve_revisits(responses: DataFrame, path: str) -> DataFrame:
    """Join each revisit to its response's content columns, then union with the responses."""
    revisits = _records(responses.sparkSession, path, "revisit", "refers_to string")
    originals = responses.drop("record_type", "url").withColumnRenamed(
        "page_id", "refers_to"
    )
    resolved_revisits = lookup_join(
        revisits.withColumnRenamed("refers_to", "record_id"),
        originals.dropDuplicates(["record_id"]),
        "record_id",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)
