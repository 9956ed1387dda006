"""Versioned Parquet and JSON tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so readers and
interrupted jobs can see partial data, and a table cannot be overwritten from itself. Here every
write goes to a new directory, and a small versioned manifest then lists the active directories:

    <table>/_data/write=<id>/process_date=2025-03-01/part-*.parquet
    <table>/_versions/0000000007.json

Reading the table root directly skips both directories, so it fails instead of returning duplicates.
Nothing is deleted. `unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tunemill.operators.frames import empty_frame, unchanged
from tunemill.storage.files import (
    PARQUET_COMPRESSION,
    VersionedDocument,
    Folder,
    json_compression,
    unique_name,
    write_options,
)

Partition = date | int | str | None
PartitionRef = tuple[str, Partition]
Transform = Callable[[DataFrame], DataFrame]

# Metadata key under which a derived table records the version of its source table.
SOURCE_VERSION = "source_version"
# Appended to a write ID once for each time its rows have been compacted.
_COMPACTED_SUFFIX = "-c"


class Table:
    """A versioned table, optionally partitioned by one non-null date, number or simple string."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.file_format = file_format
        self._data = f"{path}/_data"
        self._versions = VersionedDocument(spark, f"{path}/_versions")

    def version(self) -> int:
        return self._versions.revision()

    def exists(self) -> bool:
        return self.version() > 0

    def has_rows(self) -> bool:
        return bool(self.partitions())

    def columns(self) -> list[str]:
        return StructType.fromJson(self._versions.read()["schema"]).names

    def notes(self) -> dict:
        """Return the custom metadata that jobs committed with the data."""
        return self._versions.read().get("notes", {})

    def partitions(self) -> set[Partition]:
        return {partition for _, partition in self._pieces(self._versions.read())}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        return set(df.agg(F.collect_set(self.partition_by)).first()[0])

    def changed_since(self, version: int) -> set[Partition]:
        """Return the partitions that were appended to, overwritten or emptied after `version`."""
        changed = self._pieces(self._versions.read()) ^ self._pieces(
            self._versions.read(version)
        )
        return {partition for _, partition in changed}

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions and failed or in-progress writes."""
        refs = self._pieces(self._versions.read())
        unused = []
        active = set(map(self._folder, refs))
        write_ids = {write_id for write_id, _ in refs}
        for name in Folder(self.spark, self._data).names():
            folder = Folder(self.spark, f"{self._data}/{name}")
            if name.removeprefix("write=") not in write_ids:
                unused.append(folder.path)
            elif self.partition_by:
                unused += sorted(
                    {f"{folder.path}/{child}" for child in folder.names()} - active
                )
        return unused

    def read(self, partitions: Container[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._versions.read()
        if not manifest:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        refs = self._pieces(manifest)
        if partitions is not None and self.partition_by:
            refs = {ref for ref in refs if ref[1] in partitions}
        return self._load(manifest, refs)

    def read_or_empty(
        self, schema: StructType, partitions: Container[Partition] | None = None
    ) -> DataFrame:
        return (
            self.read(partitions) if self.exists() else empty_frame(self.spark, schema)
        )

    def append(
        self, df: DataFrame, notes: Mapping | None = None, derive: Transform = unchanged
    ) -> int:
        """Append `df` and return the number of rows written."""
        return self.replace(df, (), notes, derive)

    def replace(
        self,
        df: DataFrame,
        partitions: Container[Partition] | None = None,
        notes: Mapping | None = None,
        derive: Transform = unchanged,
    ) -> int:
        """Drop `partitions` (default: all), append `df`, and return the number of rows written.

        `derive` computes additional columns after the rows have been shuffled by partition.
        """
        version = self.version()
        refs = self._pieces(self._versions.read(version))
        removed_refs = {
            ref for ref in refs if partitions is None or ref[1] in partitions
        }
        return self._exchange(version, removed_refs, df, unique_name(), notes, derive)

    def compact(self, max_writes: int = 16) -> None:
        """Merge a partition's writes in one compaction tier once there are more than `max_writes`.

        The output moves to the next tier, so small recent writes are compacted often and large
        old ones rarely. Each row is rewritten only a logarithmic number of times.
        """
        version = self.version()
        manifest = self._versions.read(version)
        refs = self._pieces(manifest)
        groups = {ref: (ref[0].count(_COMPACTED_SUFFIX), ref[1]) for ref in refs}
        eligible = {
            group
            for group, size in Counter(groups.values()).items()
            if size > max_writes
        }
        if eligible:
            lowest_tier = min(tier for tier, _ in eligible)
            eligible = {group for group in eligible if group[0] == lowest_tier}
            input_refs = {ref for ref, group in groups.items() if group in eligible}
            write_id = unique_name() + _COMPACTED_SUFFIX * (lowest_tier + 1)
            self._exchange(
                version, input_refs, self._load(manifest, input_refs), write_id, None
            )

    def _exchange(
        self,
        base_version: int,
        removed_refs: set[PartitionRef],
        df: DataFrame,
        write_id: str,
        notes: Mapping | None,
        derive: Transform = unchanged,
    ) -> int:
        base_manifest = self._versions.read(base_version)
        row_count, added_refs = self._write(df, write_id, derive)
        manifest = {
            "schema": derive(df).schema.jsonValue(),
            "pieces": sorted(self._pieces(base_manifest) - removed_refs | added_refs),
            "notes": {**base_manifest.get("notes", {}), **(notes or {})},
        }
        self._commit(manifest, base_version)
        return row_count

    def _load(self, manifest: dict, refs: set[PartitionRef]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not refs:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.load(sorted(map(self._folder, refs)), self.file_format).select(
            schema.names
        )

    def _commit(self, manifest: dict, base_version: int) -> None:
        self._versions.save(manifest, base_version)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by)

    def _compression(self, df: DataFrame) -> str:
        return (
            json_compression(df) if self.file_format == "json" else PARQUET_COMPRESSION
        )

    def _write(
        self, df: DataFrame, write_id: str, derive: Transform
    ) -> tuple[int, set[PartitionRef]]:
        observation = Observation()
        compression = self._compression(df)
        metric_exprs = [F.count("*").alias("rows")]
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols:
            df = self._arranged(df)
            metric_exprs.append(F.collect_set(*partition_cols).alias("partitions"))
            metric_exprs.append(F.count_if(F.isnull(*partition_cols)).alias("unplaced"))
        writer = derive(df).observe(observation, *metric_exprs).write
        writer = writer.options(**write_options(self.spark), compression=compression)
        writer.save(
            f"{self._data}/write={write_id}",
            self.file_format,
            partitionBy=partition_cols,
        )
        metrics = observation.get
        if metrics.get("unplaced"):
            raise ValueError(f"Some rows for {self.path} have no {self.partition_by}")
        partitions = metrics.get("partitions", [None]) if metrics["rows"] else []
        return metrics["rows"], {(write_id, partition) for partition in partitions}

    def _pieces(self, manifest: dict) -> set[PartitionRef]:
        refs = manifest.get("pieces", [])
        if refs and self.partition_by:
            partition_field = StructType.fromJson(manifest["schema"])[self.partition_by]
            if isinstance(partition_field.dataType, DateType):
                return {
                    (write_id, date.fromisoformat(iso_date))
                    for write_id, iso_date in refs
                }
        return set(map(tuple, refs))

    def _folder(self, ref: PartitionRef) -> str:
        write_id, partition = ref
        folder = f"{self._data}/write={write_id}"
        return (
            f"{folder}/{self.partition_by}={partition}" if self.partition_by else folder
        )
