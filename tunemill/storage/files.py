"""Read and write small JSON documents on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# On local and mounted disks, the hidden .crc checksum files account for a third of write time.
SKIP_CHECKSUMS_SETTING = "spark.tunemill.skipLocalChecksums"
PARQUET_COMPRESSION = "zstd"
GZIP_MIN_ROWS = 1000


def write_options(spark: SparkSession) -> dict[str, str]:
    """Return the writer options used for all of the library's internal files."""
    options = {
        # Spark's default format would truncate JSON timestamps to milliseconds.
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        # Manifests and sidecars mark a write as complete, so _SUCCESS files aren't needed.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    if spark.conf.get(SKIP_CHECKSUMS_SETTING, "false") == "true":
        options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        options["fs.file.impl.disable.cache"] = "true"
    return options


def json_compression(df: DataFrame) -> str:
    """Choose the JSON compression codec by row count.

    Uncompressed JSON is many times larger than Parquet, so it is only used for outputs small
    enough to inspect manually.
    """
    is_large = len(df.select(F.lit(1)).take(GZIP_MIN_ROWS)) == GZIP_MIN_ROWS
    return "gzip" if is_large else "none"


def unique_name() -> str:
    return f"w{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or [] if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, or 0 if missing."""
        return (
            self._files.getContentSummary(self._root).getLength()
            if self.exists()
            else 0
        )

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f".{unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, default=str).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{unique_name()}"
        temp_dir = self._hadoop_path(self._root, name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"


class VersionedDocument:
    """A JSON object stored as numbered revisions, so an interrupted save can't corrupt it."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest = 0

    def revision(self) -> int:
        """Return the latest revision number, or 0 if nothing has been saved."""
        latest = self._newest
        # Streams add revisions continuously, so list the directory once, then probe for new ones.
        if not latest and (names := self._folder.names()):
            latest = int(names[-1].removesuffix(".json"))
        while latest and self._folder.has(_revision_file(latest + 1)):
            latest += 1
        self._newest = latest
        return latest

    def read(self, revision: int | None = None) -> dict:
        revision = self.revision() if revision is None else revision
        return self._folder.read_json(_revision_file(revision)) if revision else {}

    def save(self, content: dict, based_on: int | None = None) -> None:
        """Save a new revision. If `based_on` is given, fail if a later revision already exists."""
        revision = (self.revision() if based_on is None else based_on) + 1
        self._folder.create_json(_revision_file(revision), content)


def _revision_file(revision: int) -> str:
    return f"{revision:010d}.json"
