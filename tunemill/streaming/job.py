"""Base class and helpers for streaming jobs.

Events can arrive weeks late and must still be counted, so no watermark could safely evict anything
from Spark's state store. The jobs therefore keep their state in lake tables partitioned by date.
Each micro-batch rewrites only the affected partitions, and old partitions use no executor memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunemill.days import PROCESS_DATE
from tunemill.operators.frames import cached
from tunemill.sources.landed import FILE_COLUMNS
from tunemill.sources.parquet import LANDED_FILES
from tunemill.sources.schemas import SOURCE_TABLES
from tunemill.storage.lake import Lake
from tunemill.storage.table import Table


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` using the table's declared schema."""
    schema = FILE_COLUMNS if table == LANDED_FILES else SOURCE_TABLES[table].schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class StreamJob(ABC):
    """Merges micro-batches into lake tables, with the Spark checkpoint stored alongside them.

    The last micro-batch may be replayed after a restart, so `take_in` must be idempotent.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, lake: Lake):
        self.lake = lake
        self._tables: list[Table] = []

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations to the `inputs` streams before `foreachBatch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval, e.g. "1 minute". If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .option(
                "checkpointLocation", self.lake.path(f"streams/{self.name}/progress")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        self.start(*streams).awaitTermination()

    def table(self, name: str, partition_by: str | None = PROCESS_DATE) -> Table:
        """Register and return a table managed by this job."""
        self._tables.append(
            self.lake.table(f"streams/{self.name}/{name}", partition_by)
        )
        return self._tables[-1]

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.take_in(batch_df, batch_id)
        for table in self._tables:
            table.compact()
