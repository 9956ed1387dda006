"""Read JSON files landed by an upstream system as a table with one row per file.

A data file contains a JSON array of records, a single object, or JSON Lines. Anything else, such
as a truncated file, is unreadable and yields no records. Each `<name>.json` may have a sidecar
file, `<name>_metadata.json`, that declares its record count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tunemill.days import ALL_DATES, DayRange, utc
from tunemill.functions.parsing import (
    null_unless,
    parse_as,
    parse_time,
    parse_json_strict,
)
from tunemill.functions.text import has_text
from tunemill.functions.times import day_of
from tunemill.operators.frames import union_all
from tunemill.operators.joins import lookup_join
from tunemill.sources.base import (
    SourceBatch,
    Source,
    filter_by_days,
    get_latest_snapshot,
)
from tunemill.sources.schemas import SNAPSHOT_DATE, SOURCE_TABLES, SourceTable
from tunemill.storage.files import Folder
from tunemill.storage.scratch import materialize

FILE_COLUMNS = (
    "file_path string, source_table string, extracted_at timestamp, content string"
)
SIDECAR_SUFFIX = "_metadata.json"
UNREADABLE = "unreadable"

_SIDECAR = StructType([StructField("row_count", StringType())])
_NAME_WITH_TIME = r"\A(\d{4})_(\d\d)_(\d\d)_(\d\d)_(\d\d)_(\d\d).*"


class LandedFiles(Source):
    """Reads landed files: all files for an event table, the latest snapshot for a catalog table."""

    def __init__(self, files: DataFrame):
        super().__init__(files.sparkSession)
        self.files = files

    def tables_to_extract(self) -> list[str]:
        return []

    def scan(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        return read_file_records(self._current_files(table, date_range), table)

    def deliver(self, name: str, date_range: DayRange = ALL_DATES) -> SourceBatch:
        table = SOURCE_TABLES[name]
        parsed_files = materialize(
            parse_files(self._current_files(table, date_range), table)
        )
        df, unreadable_files = unpack_files(parsed_files, table)
        return SourceBatch(filter_by_days(date_range, table, df), unreadable_files)

    def snapshots(self, table: SourceTable) -> dict[datetime, DataFrame]:
        files = filter_data_files(self.files, table.name)
        epoch_micros = files.agg(F.collect_set(F.unix_micros("extracted_at"))).first()[
            0
        ]
        timestamps = (
            utc("1970-01-01") + timedelta(microseconds=micros)
            for micros in epoch_micros
        )
        return {
            ts: read_file_records(files.filter(F.col("extracted_at") == ts), table)
            for ts in timestamps
        }

    def _current_files(self, table: SourceTable, date_range: DayRange) -> DataFrame:
        files = filter_data_files(self.files, table.name)
        if table.event_time:
            return files.filter(
                DayRange(first=date_range.first).covers(F.col("extracted_at"))
            )
        return get_latest_snapshot(files, "extracted_at")


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file in `<root>/<events|catalog>/<table>/<yyyy_MM_dd_HH_mm_ss>*.json`.

    `extracted_at` falls back to the modification time if the file name has no timestamp. Each
    table's folder is scanned separately, so a filter on `source_table` prunes the other scans.
    """
    file_name = F.substring_index("path", "/", -1)
    file_name_ts = parse_time(
        F.regexp_replace(file_name, _NAME_WITH_TIME, "$1-$2-$3 $4:$5:$6")
    )
    table_dfs = [
        spark.read.load(
            f"{root}/{category}/{table}", "binaryFile", pathGlobFilter="*.json"
        ).select(
            F.concat(F.lit(f"{category}/{table}/"), file_name).alias("file_path"),
            F.lit(table).alias("source_table"),
            F.coalesce(file_name_ts, "modificationTime").alias("extracted_at"),
            F.col("content").cast("string"),
        )
        for category in ("events", "catalog")
        for table in Folder(spark, f"{root}/{category}").names()
    ]
    if not table_dfs:
        raise FileNotFoundError(f"No landed tables in {root}")
    return union_all(table_dfs)


def filter_data_files(files: DataFrame, table_name: str) -> DataFrame:
    return files.filter((F.col("source_table") == table_name) & ~_is_sidecar())


def read_file_records(files: DataFrame, table: SourceTable) -> DataFrame:
    """Parse data files into records with the table's schema; missing or invalid values are null.

    `file_path`, `extracted_at` and `record_no` track each record's lineage, and `landed_text`
    holds its raw field values. JSON objects and arrays are invalid even for string fields.
    """
    return _extract_typed_records(parse_files(files, table), table)


def unpack_files(files: DataFrame, table: SourceTable) -> SourceBatch:
    """Split the output of `parse_files` into typed records and unreadable files."""
    return SourceBatch(
        _extract_typed_records(files, table),
        files.filter(F.isnull("records")).drop("records"),
    )


def parse_files(files: DataFrame, table: SourceTable) -> DataFrame:
    """Add parsed `records` (null if unreadable) and drop `content`, which may contain secrets."""
    # Parsing as strings would not distinguish true from "true", or [] from "[]".
    json_schema = StructType()
    for field in table.schema:
        needs_variant = isinstance(field.dataType, (BooleanType, StringType))
        json_schema.add(field.name, VariantType() if needs_variant else StringType())
    records = F.coalesce(*_parse_by_format(json_schema).values())
    return files.withColumns(
        {"characters": F.length("content"), "records": records}
    ).drop("content")


def _extract_typed_records(files: DataFrame, table: SourceTable) -> DataFrame:
    lineage_cols = ["file_path", "extracted_at"]
    # With a non-outer explode, Spark would parse the JSON twice more just to skip empty arrays.
    exploded_df = files.select(
        *lineage_cols, F.posexplode_outer("records").alias("record_no", "record")
    )
    raw_values = {
        field.name: _as_text(F.col("record")[field.name], field)
        for field in table.schema
    }
    typed_values = {
        field.name: parse_as(raw_values[field.name], field.dataType)
        for field in table.schema
    }
    if table.has_snapshots:
        typed_values[SNAPSHOT_DATE] = F.coalesce(
            typed_values[SNAPSHOT_DATE], day_of("extracted_at")
        )
    return exploded_df.filter(F.col("record_no").isNotNull()).select(
        *(value.alias(name) for name, value in typed_values.items()),
        *lineage_cols,
        "record_no",
        F.struct([value.alias(name) for name, value in raw_values.items()]).alias(
            "landed_text"
        ),
    )


def _as_text(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, BooleanType):
        return F.to_json(value)
    if isinstance(field.dataType, StringType):
        return F.when(
            ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), value.cast("string")
        )
    return value


def audit_files(files: DataFrame) -> DataFrame:
    """Report each data file's format and record count, and reconcile the count with its sidecar."""
    data_files = files.filter(~_is_sidecar())
    format_stats = [
        null_unless(
            _format_and_count(file_format, F.array_size(records)),
            lambda stats: stats.record_count.isNotNull(),
        )
        for file_format, records in _parse_by_format(_SIDECAR).items()
    ]
    actual_counts = data_files.select(
        "file_path",
        "source_table",
        "extracted_at",
        F.inline(
            F.array(F.coalesce(*format_stats, _format_and_count(UNREADABLE, F.lit(0))))
        ),
    )
    row_count = parse_json_strict(F.col("content"), _SIDECAR)["row_count"]
    declared_counts = files.filter(_is_sidecar()).select(
        F.regexp_replace("file_path", r"_metadata\.json\z", ".json").alias("file_path"),
        parse_as(row_count, LongType()).alias("declared_count"),
    )
    latest_extracts = data_files.groupBy("source_table").agg(
        F.max("extracted_at").alias("newest")
    )
    return lookup_join(
        actual_counts.join(declared_counts, "file_path", "left"),
        latest_extracts,
        "source_table",
    ).select(
        *actual_counts.columns,
        "declared_count",
        (F.col("record_count") == F.col("declared_count")).alias("counts_match"),
        (F.col("extracted_at") == F.col("newest")).alias("is_latest"),
    )


def _parse_by_format(schema: StructType) -> dict[str, Column]:
    """Map each JSON format, in priority order, to the parsed records (null if parsing fails)."""

    def null_if_any_null(records: Column) -> Column:
        return null_unless(
            records, lambda items: F.forall(items, lambda item: item.isNotNull())
        )

    content = F.col("content")
    lines = null_unless(
        F.filter(F.split(content, "\n"), has_text), lambda items: F.size(items) > 0
    )
    return {
        "array": null_if_any_null(parse_json_strict(content, ArrayType(schema))),
        "object": null_if_any_null(F.array(parse_json_strict(content, schema))),
        "lines": null_if_any_null(
            F.transform(lines, lambda line: parse_json_strict(line, schema))
        ),
    }


def _format_and_count(file_format: str, record_count: Column) -> Column:
    return F.struct(
        F.lit(file_format).alias("form"),
        record_count.cast("long").alias("record_count"),
    )


def _is_sidecar() -> Column:
    return F.col("file_path").endswith(SIDECAR_SUFFIX)
