"""Audit log with one record per job run and one step per processed table."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.operators.frames import empty_frame
from tunemill.operators.ranking import top_per_group
from tunemill.parallel import parallel_map
from tunemill.storage.files import VersionedDocument, Folder

log = logging.getLogger(__name__)

_MAX_MESSAGE_LENGTH = 2000
_DONE_STATUSES = ("success", "skipped")
_OUTCOME_SCHEMA = (
    "status string, started_at timestamp, ended_at timestamp, seconds double, "
    "rows_in bigint, rows_out bigint, rows_error bigint, message string"
)
_RUN_RECORD_SCHEMA = (
    f"job string, run_id int, triggered_by string, {_OUTCOME_SCHEMA}, "
    f"steps array<struct<stage string, table_name string, {_OUTCOME_SCHEMA}, rows_held bigint>>"
)


class RunFailed(RuntimeError):
    """Raised when a run fails to process one or more tables."""


class Outcome(NamedTuple):
    """Result of processing one table. `rows_held` counts rows deferred to a later run."""

    rows_in: int = 0
    rows_out: int = 0
    rows_error: int = 0
    status: str = "success"
    message: str | None = None
    rows_held: int = 0


@dataclass(frozen=True)
class Step:
    """Audit entry for one table in a stage. Row counts are null until the step ends."""

    stage: str
    table_name: str
    started_at: datetime
    status: str = "running"
    ended_at: datetime | None = None
    seconds: float | None = None
    rows_in: int | None = None
    rows_out: int | None = None
    rows_error: int | None = None
    rows_held: int | None = None
    message: str | None = None


Totals = Callable[[Sequence[Step]], Outcome]


def summed(steps: Sequence[Step]) -> Outcome:
    return Outcome(
        sum(step.rows_in for step in steps),
        sum(step.rows_out for step in steps),
        sum(step.rows_error for step in steps),
    )


class Run:
    """An active job run. As a context manager, it records its final status even on an exception.

    The status changes from 'running' to 'success', to `failure_status` if a step failed, or to
    'error' if the job raised. Each step is saved when it starts and when it ends, so the record
    of a killed run still shows which steps completed.
    """

    def __init__(
        self,
        audit: AuditLog,
        job: str,
        run_id: int,
        triggered_by: str,
        failure_status: str,
        compute_totals: Totals,
    ):
        self.job = job
        self.run_id = run_id
        self.status = "running"
        self._steps: dict[tuple[str, str], Step | None] = {}
        self._spark = audit.spark
        self._record = VersionedDocument(
            audit.spark, f"{audit.path}/{job}/{run_id:010d}"
        )
        self._triggered_by = triggered_by
        self._failure_status = failure_status
        self._totals = compute_totals
        self._started_at = datetime.now(timezone.utc)
        self._saving = threading.Lock()
        self._save()

    def __enter__(self) -> Run:
        return self

    def __exit__(self, _type, error: BaseException | None, _traceback) -> None:
        self.finish(error)

    @property
    def steps(self) -> list[Step]:
        """The steps that have started, in the order their tables were submitted."""
        return list(filter(None, self._steps.values()))

    def for_each(
        self, stage: str, tables: Iterable[str], func: Callable[[str], Outcome]
    ) -> None:
        """Call `func` for each table in parallel. A failed table doesn't stop the others."""
        tables = list(tables)
        self._steps |= dict.fromkeys((stage, table) for table in tables)
        parallel_map(
            self._spark,
            lambda table: self.add([_run_step(self.begin(stage, table), func)]),
            tables,
        )

    def begin(self, stage: str, table: str) -> Step:
        """Record the start of a step for `table`."""
        step = Step(stage, table, datetime.now(timezone.utc))
        self.add([step])
        return step

    def add(self, steps: Iterable[Step]) -> None:
        with self._saving:
            self._steps.update({(step.stage, step.table_name): step for step in steps})
            self._save()

    def failures(self) -> dict[str, str | None]:
        """Return the error message for each failed table."""
        return {
            step.table_name: step.message
            for step in self.steps
            if step.status == "failed"
        }

    def raise_on_failure(self) -> None:
        if failures := self.failures():
            reasons = "; ".join(
                f"{table}: {message}" for table, message in failures.items()
            )
            raise RunFailed(f"{self.job} run {self.run_id} failed. {reasons}")

    def finish(self, error: BaseException | None = None) -> None:
        message = None
        if error is not None:
            self.status, message = "error", _summarize_error(error)
        elif failures := self.failures():
            self.status, message = (
                self._failure_status,
                f"Failed: {', '.join(failures)}",
            )
        else:
            self.status = "success"
        self._save(message)

    def _save(self, message: str | None = None) -> None:
        now = datetime.now(timezone.utc)
        totals = self._totals([step for step in self.steps if step.ended_at])
        self._record.save(
            {
                "job": self.job,
                "run_id": self.run_id,
                "triggered_by": self._triggered_by,
                "status": self.status,
                "started_at": self._started_at,
                "ended_at": None if self.status == "running" else now,
                "seconds": (now - self._started_at).total_seconds(),
                "rows_in": totals.rows_in,
                "rows_out": totals.rows_out,
                "rows_error": totals.rows_error,
                "message": message,
                "steps": [asdict(step) for step in self.steps],
            }
        )


class AuditLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self,
        job: str,
        triggered_by: str = "manual",
        run_id: int | None = None,
        failure_status: str = "failed",
        compute_totals: Totals = summed,
    ) -> Run:
        """Start the job's next run, or reuse the record of `run_id` for a rerun.

        `compute_totals` aggregates the row counts of finished steps. Override it for jobs whose
        steps share an input.
        """
        if run_id is None:
            previous_run_ids = Folder(self.spark, f"{self.path}/{job}").names()
            run_id = int(previous_run_ids[-1]) + 1 if previous_run_ids else 1
        return Run(self, job, run_id, triggered_by, failure_status, compute_totals)

    def finished_tables(self, job: str) -> set[str]:
        """Return the tables completed by interrupted or failed runs since the last success."""
        finished = set()
        for name in reversed(Folder(self.spark, f"{self.path}/{job}").names()):
            record = VersionedDocument(self.spark, f"{self.path}/{job}/{name}").read()
            if record.get("status") == "success":
                break
            done = (
                step
                for step in record.get("steps", [])
                if step["status"] in _DONE_STATUSES
            )
            finished.update(step["table_name"] for step in done)
        return finished

    def runs(self) -> DataFrame:
        """Return one row per job and run ID, with its latest status and totals."""
        return self._records().drop("steps")

    def steps(self) -> DataFrame:
        """Return one row per job, run ID, stage and table."""
        return self._records().select("job", "run_id", F.inline("steps"))

    def _records(self) -> DataFrame:
        schema = StructType.fromDDL(_RUN_RECORD_SCHEMA)
        if not Folder(self.spark, self.path).exists():
            return empty_frame(self.spark, schema)
        revisions = self.spark.read.json(self.path, schema, recursiveFileLookup=True)
        revisions = revisions.withColumn("revision", F.col("_metadata.file_name"))
        latest_revisions = top_per_group(
            revisions, ["job", "run_id"], [F.desc("revision")], 1
        )
        return latest_revisions.select(schema.names)


def _run_step(step: Step, func: Callable[[str], Outcome]) -> Step:
    stage, table = step.stage, step.table_name
    try:
        outcome = func(table)
    except Exception as error:
        log.exception("%s %s failed", stage, table)
        outcome = Outcome(status="failed", message=_summarize_error(error))
    now = datetime.now(timezone.utc)
    seconds = (now - step.started_at).total_seconds()
    log.info(
        "%s %s: %s, %d rows, %.1f s",
        stage,
        table,
        outcome.status,
        outcome.rows_out,
        seconds,
    )
    return replace(step, ended_at=now, seconds=seconds, **outcome._asdict())


def _summarize_error(error: BaseException) -> str:
    """Format the error without Spark's appended stack trace or plan; the log has the full text."""
    return f"{type(error).__name__}: {error}".partition("\n\tat ")[0][
        :_MAX_MESSAGE_LENGTH
    ]
