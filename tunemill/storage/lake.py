"""Directory layout of the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.days import PROCESS_DATE
from tunemill.session import size_tasks, tune_session
from tunemill.sources.schemas import EVENT_TABLES, SNAPSHOT_DATE
from tunemill.storage.audit import AuditLog
from tunemill.storage.files import Folder
from tunemill.storage.quarantine import Quarantine
from tunemill.storage.scratch import scratch_folder
from tunemill.storage.state import StateStore
from tunemill.storage.table import SOURCE_VERSION, Table

USER_SNAPSHOTS = "user_snapshots"
_SILVER_PARTITIONS = {
    **dict.fromkeys(EVENT_TABLES, PROCESS_DATE),
    USER_SNAPSHOTS: SNAPSHOT_DATE,
}


class Lake:
    """Provides access to the data layers, audit log and pipeline state under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = tune_session(spark)
        self.root = root.rstrip("/")
        self.audit = AuditLog(spark, self.path("audit"))
        self.state = StateStore(spark, self.path("state/etl"))
        size_tasks(spark, Folder(spark, self.silver("play_history").path).size())

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark))

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def table(self, relative_path: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(relative_path), partition_by)

    def silver(self, name: str) -> Table:
        return self.table(f"silver/{name}", _SILVER_PARTITIONS.get(name))

    def first_by_id(self, name: str) -> Table:
        """Return the table holding the first event per ID, before further silver deduplication."""
        return self.table(f"silver/{name}_by_id", PROCESS_DATE)

    def gold(self, name: str) -> Table:
        return self.table(f"gold/{name}", PROCESS_DATE)

    def warehouse(self, name: str) -> Table:
        return self.table(
            f"warehouse/{name}", "date_key" if name.startswith("fact_") else None
        )

    def pending(self, fact_name: str) -> Table:
        """Return the table of fact events waiting for a late-arriving dimension member."""
        return self.table(f"warehouse/pending_{fact_name}")

    def mart(self, name: str) -> Table:
        return self.table(f"marts/{name}")

    def quarantine(self, name: str) -> Quarantine:
        return Quarantine(self.spark, self.path(f"quarantine/{name}"))


class _MirrorTable(Table):
    def _arranged(self, df: DataFrame) -> DataFrame:
        """Skip the rebalance, since the source table's files are already partitioned."""
        return df


def json_mirror(table: Table) -> Table:
    """Return the JSON copy of a silver or gold table, for tools that can't read Parquet."""
    return _MirrorTable(table.spark, f"{table.path}_json", table.partition_by, "json")


def update_json_mirror(table: Table) -> None:
    """Update the JSON mirror with the partitions that changed since the last sync."""
    mirror = json_mirror(table)
    version = table.version()
    if changed := table.changed_since(mirror.notes().get(SOURCE_VERSION, 0)):
        mirror.replace(table.read(changed), changed, {SOURCE_VERSION: version})
