"""Pipeline state persisted between runs."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from tunemill.days import utc
from tunemill.storage.files import VersionedDocument

# The initial extraction starts from 2000-01-01 in the service's local time zone.
FIRST_WATERMARK = utc("2000-01-01T00:00:00+07:00")


@dataclass(frozen=True)
class Progress:
    """Incremental load state.

    `next_extract_from` is the watermark: events up to it have been extracted. `load_since` is the
    earliest date not yet processed by every stage; if it is None, all dates are processed.
    """

    last_run_id: int = 0
    next_extract_from: datetime = FIRST_WATERMARK
    load_since: date | None = None


class StateStore:
    def __init__(self, spark: SparkSession, path: str):
        self._document = VersionedDocument(spark, path)

    def read(self) -> Progress:
        state = self._document.read()
        if not state:
            return Progress()
        load_since = state["load_since"] and date.fromisoformat(state["load_since"])
        return Progress(
            state["last_run_id"], utc(state["next_extract_from"]), load_since
        )

    def update(self, **changes: object) -> None:
        """Update the given `Progress` fields, leaving the others unchanged."""
        self._document.save(asdict(replace(self.read(), **changes)))
