"""The `warc` data source: use `read_warc`, or `register(spark)` and then `format("warc")`.

Each row is one record, with the columns of `SCHEMA`. `headers` holds all WARC headers, keyed by
lowercase name. HTTP messages are split into `http_headers` and `payload`; for any other record,
`payload` is the whole block. In a custom schema, each additional string column maps to the header
of that name (`warc_ip_address` is WARC-IP-Address), and omitting `payload` and `http_headers`
reads headers only.

A path is a file or directory on any filesystem that PyArrow supports. The read options are
`partition_bytes` and `push_filters` (see `read_warc`). The write options are `compression` (gzip or
none) and `file_bytes`. Writes are append-only.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tunemill.llm.warc_format import Headers, encode_record, read_records, split_http

# The standard WARC headers that have a dedicated column.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{column} string" for column in COLUMN_TO_HEADER) + (
    ", headers map<string, string>, http_headers string, payload binary"
)
PARTITION_BYTES = 128 << 20

_BLOCK_COLUMNS = {"http_headers", "payload"}
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 2 << 10
_BUFFER_BYTES = 256 << 10

_FILTER_PREDICATES = {
    datasource.EqualTo: lambda value, condition: value == condition.value,
    datasource.In: lambda value, condition: value in condition.value,
    datasource.GreaterThan: lambda value, condition: value > condition.value,
    datasource.GreaterThanOrEqual: lambda value, condition: value >= condition.value,
    datasource.LessThan: lambda value, condition: value < condition.value,
    datasource.LessThanOrEqual: lambda value, condition: value <= condition.value,
    datasource.StringStartsWith: lambda value, condition: value.startswith(
        condition.value
    ),
    datasource.StringEndsWith: lambda value, condition: value.endswith(condition.value),
    datasource.StringContains: lambda value, condition: condition.value in value,
    datasource.IsNotNull: lambda value, condition: True,
}


def register(spark: SparkSession) -> SparkSession:
    """Register the data source for this session and thread, and enable filter pushdown."""
    # Spark resolves Python sources through the thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", schema: str = SCHEMA
) -> DataFrame:
    """Read the records matching `where`. Header filters are evaluated before a block is read.

    In Spark 4.1, filters pushed into a Python source leak into other queries on the same loaded
    DataFrame, causing them to drop rows. Pushdown is therefore opt-in via `push_filters`, and this
    function loads a new DataFrame on each call and blocks pushdown of any downstream filters.
    """
    reader = (
        register(spark).read.format("warc").schema(schema).option("push_filters", True)
    )
    return (
        reader.load(path).where(where).observe(f"warc_{uuid.uuid4().hex}", F.count("*"))
    )


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", PARTITION_BYTES))
        push_filters = self.options.get("push_filters", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, partition_bytes, push_filters)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "Write archives in mode append, with compression gzip or none"
            )
        file_bytes = int(self.options.get("file_bytes", PARTITION_BYTES))
        return WarcWriter(self.options["path"], compression == "gzip", file_bytes)


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, push_filters: bool
    ):
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        header_columns = set(schema.names) - _BLOCK_COLUMNS - {"headers"}
        self.header_of = {
            column: _header_name(column).lower() for column in header_columns
        }
        self.push_filters = push_filters
        self.tests: list[Callable[[Headers], bool]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if self.push_filters and (predicate := self._header_test(condition)):
                self.tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack whole files into partitions, largest first.

        Files aren't split, because a payload may look exactly like the start of a record.
        """
        filesystem, root = _resolve_filesystem(self.path)
        entries = [filesystem.get_file_info(root)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            entries = [
                entry for entry in entries if entry.path.endswith((".warc", ".warc.gz"))
            ]
        groups, group_bytes = [[]], 0
        for entry in sorted(entries, key=lambda entry: (-entry.size, entry.path)):
            if group_bytes and group_bytes + entry.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(entry.path)
            group_bytes += entry.size
        return list(map(datasource.InputPartition, groups))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        buffered_bytes = 0
        for headers, block in self._records(partition.value):
            row = {column: headers.get(name) for column, name in self.header_of.items()}
            row |= {"headers": headers, "payload": block}
            if block and headers.get("content-type", "").startswith("application/http"):
                row["http_headers"], row["payload"] = split_http(block)
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(block or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, paths: Iterable[str]) -> Iterator[tuple[Headers, bytes | None]]:
        def matches_filters(headers: Headers) -> bool:
            return all(predicate(headers) for predicate in self.tests)

        filesystem, _ = _resolve_filesystem(self.path)
        include_blocks = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        for path in paths:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    yield from read_records(file, matches_filters, include_blocks)
                except Exception as error:
                    error.add_note(f"while reading {path}")
                    raise

    def _header_test(
        self, condition: datasource.Filter
    ) -> Callable[[Headers], bool] | None:
        negated = isinstance(condition, datasource.Not)
        base_filter = condition.child if negated else condition
        predicate = _FILTER_PREDICATES.get(type(base_filter))
        name = predicate and self.header_of.get(".".join(base_filter.attribute))
        if not name or (
            negated and isinstance(base_filter, (datasource.IsNotNull, datasource.In))
        ):
            return None
        # As with SQL nulls, a missing header satisfies neither a comparison nor its negation.
        return (
            lambda headers: name in headers
            and predicate(headers[name], base_filter) != negated
        )


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary `.open` files and renames those from successful tasks on commit."""

    path: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for message in messages:
            for path in message.paths:
                filesystem.move(f"{path}.open", path)

    def _encode(self, row: dict) -> bytes:
        block = row.pop("payload", None) or b""
        http_headers = row.pop("http_headers", None)
        fields = [*(row.pop("headers", None) or ())]
        fields += [(_header_name(column), value) for column, value in row.items()]
        headers = {
            name.lower(): (name, str(value))
            for name, value in fields
            if value is not None
        }
        headers.pop("content-length", None)
        headers.setdefault(
            "warc-type", ("WARC-Type", "response" if http_headers else "resource")
        )
        if "warc-record-id" not in headers:
            headers["warc-record-id"] = "WARC-Record-ID", f"<{uuid.uuid4().urn}>"
        if "warc-date" not in headers:
            headers["warc-date"] = (
                "WARC-Date",
                f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            )
        if http_headers:
            headers.setdefault("content-type", ("Content-Type", "application/http"))
            block = f"{http_headers}\r\n\r\n".encode() + block
        return encode_record(dict(headers.values()), block, self.compress)


def _header_name(column: str) -> str:
    return COLUMN_TO_HEADER.get(column) or column.replace("_", "-")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))
