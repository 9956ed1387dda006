"""Reconcile derived values in the silver catalog with the underlying events and records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import count_or_zero
from tunemill.insights import upkeep
from tunemill.silver.store import SilverStore
from tunemill.storage.audit import Outcome, Run
from tunemill.storage.lake import Lake, json_mirror, update_json_mirror

JOB = "catalog_upkeep"


class RepairSpec(NamedTuple):
    """A table's repair function and input tables. A repair without `counters` is insert-only."""

    apply: Callable[..., int]
    inputs: Sequence[str]
    key: list[str]
    counters: Sequence[str] = ()


REPAIRS = {
    "songs": RepairSpec(
        upkeep.recount_songs,
        ("play_history", "likes"),
        ["song_id"],
        upkeep.SONG_COUNTER_COLUMNS,
    ),
    "playlists": RepairSpec(
        upkeep.retotal_playlists,
        ("playlist_songs", "songs"),
        ["playlist_id"],
        upkeep.PLAYLIST_TOTAL_COLUMNS,
    ),
    "song_genres": RepairSpec(
        upkeep.link_main_genres, ("songs", "genres"), upkeep.SONG_GENRE_KEY
    ),
}
UPKEEP_INPUTS = sorted(set(REPAIRS).union(*(spec.inputs for spec in REPAIRS.values())))


def repair_catalog(lake: Lake, triggered_by: str = "manual") -> Run:
    """Apply all repairs. Run after the silver stage, which reloads the source's stale values."""
    silver = SilverStore(lake)

    def repair_table(table_name: str) -> Outcome:
        table = lake.silver(table_name)
        if not table.exists():
            return Outcome(status="skipped", message="No such silver table")
        rows_written = REPAIRS[table_name].apply(
            table, *map(silver.read, REPAIRS[table_name].inputs)
        )
        if json_mirror(table).exists():
            update_json_mirror(table)
        return Outcome(rows_out=rows_written)

    with lake.audit.start(JOB, triggered_by) as run:
        run.for_each("silver", REPAIRS, repair_table)
    return run


def summarize_repair(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before/after row counts and totals, and the changed row count, per repaired column."""
    spec = REPAIRS[table_name]
    old = F.col("old")
    new = F.col("new")
    joined = before.select(*spec.key, F.struct("*").alias("old")).join(
        after.select(*spec.key, F.struct("*").alias("new")), spec.key, "full"
    )
    is_counter = F.lit(bool(spec.counters))
    column_metrics = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(old).alias("rows_before"),
            F.count(new).alias("rows_after"),
            F.count_if(~old[column].eqNullSafe(new[column])).alias("rows_changed"),
            F.when(is_counter, count_or_zero(F.sum(old[column]))).alias("total_before"),
            F.when(is_counter, count_or_zero(F.sum(new[column]))).alias("total_after"),
        )
        for column in spec.counters or spec.key[-1:]
    )
    summary = joined.agg(F.array(*column_metrics).alias("effects"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("effects"))
