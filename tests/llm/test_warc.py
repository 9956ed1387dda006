from __future__ import annotations

import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tunemill.days import utc
from tunemill.llm.warc_format import encode_record, read_records
from tunemill.llm.warc_pages import (
    read_archive_inventory,
    archive_pages,
    read_archived_pages,
)
from tunemill.llm.warc_source import SCHEMA, WarcReader, read_warc, register
from tunemill.parallel import parallel_map

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = utc("2026-01-01")


def make_warc_record(
    record_type: str, uri: str, block: bytes, compress: bool = False
) -> bytes:
    return encode_record(
        {"WARC-Type": record_type, "WARC-Target-URI": uri}, block, compress
    )


def read(content: bytes, with_blocks: bool = True) -> list:
    return list(read_records(io.BufferedReader(io.BytesIO(content)), bool, with_blocks))


def test_pages_round_trip_through_archive(spark, tmp_path):
    nested_record = make_warc_record("response", "inner", b"\r\n\r\n").decode()
    pages = [
        (9, "http://a.example/", "é" * 50),
        (5, "http://b.example/", "é" * 50),
        (7, "http://c.example/", "é" * 50),
        (7, "http://c.example/", "é" * 50),
        (None, "http://d.example/", "é" * 50),
        (1, "http://e.example/", "x" * 99),
        (2, "http://f.example/é", "x" * 99),
        (3, None, None),
        (4, "http://g.example/\r\nWARC-Type: revisit", f"\r\n\r\n{nested_record}"),
        (6, "http://h.example/", generate_text(1, 500_000)),
    ]
    archive_pages(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)),
        str(tmp_path),
        CAPTURE_TIME,
    )
    expected = []
    for page_id, _, html in sorted(pages, key=lambda page: page[0] or 0):
        payload = (html or "").encode()
        dedup_fields = ("revisit", 5) if page_id in (7, 9) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        )
    assert collect_sorted_rows(read_archive_inventory(spark, str(tmp_path))) == expected
    restored = {
        row[0]: row[1:]
        for row in collect_sorted_rows(read_archived_pages(spark, str(tmp_path)))
    }
    assert {key: html for key, (_, html) in restored.items()} == {
        p[0]: p[2] or "" for p in pages
    }
    assert restored[3][0] == "about:blank" and restored[2][0] == "http://f.example/é"
    for file in tmp_path.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")


def test_empty_input_produces_empty_inventory(spark, tmp_path):
    archive_pages(create_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/new", CAPTURE_TIME)
    assert collect_sorted_rows(read_archive_inventory(spark, f"{tmp_path}/new")) == []


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response'",
        "record_type != 'response' AND target_uri LIKE 'http://1%'",
        "record_type IN ('request', 'metadata') AND target_uri LIKE '%3'",
        "warc_ip_address >= '10.0.0.5' AND target_uri NOT LIKE '%2%'",
        "NOT warc_ip_address = '10.0.0.5'",
        "warc_ip_address IS NULL OR length(payload) > 20",
    ],
)
def test_filter_pushdown_matches_spark_filter(spark, tmp_path, condition):
    schema = (
        "record_type string, target_uri string, warc_ip_address string, payload binary"
    )
    record_types = ["request", "response", "metadata"]
    rows = [
        (record_types[n % 3], f"http://{n}", f"10.0.0.{n}" if n % 2 else None, b"x" * n)
        for n in range(30)
    ]
    input_df = create_df(register(spark), schema, rows)
    writer = input_df.coalesce(1).write.format("warc").mode("append")
    writer.save(str(tmp_path), compression="none", file_bytes=1000)
    loaded_df = spark.read.format("warc").schema(schema).load(str(tmp_path))
    assert (
        collect_sorted_rows(loaded_df.filter(condition))
        == collect_sorted_rows(input_df.filter(condition))
        != []
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(input_df)
    pushdown_df = read_warc(spark, str(tmp_path), condition, schema)
    assert collect_sorted_rows(pushdown_df.filter("target_uri = 'elsewhere'")) == []
    assert collect_sorted_rows(pushdown_df) == collect_sorted_rows(
        input_df.filter(condition)
    )


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    # The first record's payload is corrupted on purpose, so decompressing it would fail.
    corrupted = bytearray(
        make_warc_record(
            "resource", "a", random.Random(1).randbytes(9000), compress=True
        )
    )
    corrupted[5000] ^= 0xFF
    content = bytes(corrupted) + make_warc_record(
        "metadata", "b", b"wanted", compress=True
    )
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), F.col("record_type") == "metadata")
    assert collect_sorted_rows(records_df, "payload") == [(b"wanted",)]
    assert len(read(content, with_blocks=False)) == 2
    with pytest.raises(zlib.error):
        read(content)


def test_reader_bin_packs_small_files_and_skips_in_progress_files(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 40,
        "d.warc.open": 5,
    }.items():
        (tmp_path / name).write_bytes(b" " * size)
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL(SCHEMA), 100, push_filters=True
    )
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2]
    payload_filter = datasource.IsNotNull(("payload",))
    type_filter = datasource.EqualTo(("record_type",), "response")
    assert list(reader.pushFilters([type_filter, payload_filter])) == [payload_filter]


def test_reads_third_party_archives():
    uncompressed = b"WARC/1.0\r\nwarc-type: a\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    expected = [
        ({"warc-type": "a", "note": "one two", "content-length": "2"}, b"hi")
    ] * 2
    for content in (
        uncompressed * 2,
        gzip.compress(uncompressed) * 2,
        gzip.compress(uncompressed * 2),
    ):
        assert read(content) == expected
        assert [headers for headers, _ in read(content, False)] == [expected[0][0]] * 2


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("with_blocks", [False, True])
@pytest.mark.parametrize("length", [30, -30])
def test_truncated_file_raises(compress, with_blocks, length):
    with pytest.raises((ValueError, zlib.error)):
        read(
            make_warc_record("resource", "a", generate_text(1, 900).encode(), compress)[
                :length
            ],
            with_blocks,
        )


def test_archives_round_trip_from_worker_threads(spark, tmp_path):
    rows = [(1, "https://example.com/", "<p>one</p>")]
    pages_df = create_df(spark, PAGE_SCHEMA, rows)
    paths = [str(tmp_path / "archive")]
    parallel_map(spark, lambda path: archive_pages(pages_df, path, CAPTURE_TIME), paths)
    assert parallel_map(
        spark, lambda path: collect_sorted_rows(read_archived_pages(spark, path)), paths
    ) == [rows]
