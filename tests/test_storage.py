from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import list_data_files, create_df, collect_sorted_rows
from tunemill.days import DayRange, utc
from tunemill.storage.audit import Outcome, RunFailed
from tunemill.storage.files import VersionedDocument
from tunemill.storage.lake import json_mirror, update_json_mirror
from tunemill.storage.scratch import materialize, shared_folder
from tunemill.storage.state import FIRST_WATERMARK, Progress

ONE, TWO, THREE = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def days(spark):
    return lambda *rows: create_df(spark, "process_date date, value int", list(rows))


@pytest.fixture
def table(lake, days):
    table = lake.gold("example")
    assert table.append(days((ONE, 1), (TWO, 2), (THREE, 3))) == 3
    return table


def test_replace_overwrites_only_date_range_and_drops_empty_partitions(table, days):
    table.replace(days((ONE, 10)), DayRange(ONE, TWO))
    assert collect_sorted_rows(table.read()) == [(ONE, 10), (THREE, 3)]
    assert table.changed_since(1) == {ONE, TWO}
    assert sorted(folder[-10:] for folder in table.unused_folders()) == [
        str(ONE),
        str(TWO),
    ]


def test_read_with_date_range_prunes_partitions(table):
    (file,) = table.read(DayRange.single(TWO)).inputFiles()
    assert f"process_date={TWO}" in file


def test_self_overwrite_preserves_snapshot_for_existing_readers(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") * 2))
    assert collect_sorted_rows(snapshot_df, "value") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(table.read(), "value") == [(2,), (4,), (6,)]


def test_compaction_rewrites_only_fragmented_partitions(table, days):
    table.append(days((ONE, 4)))
    rows_before = collect_sorted_rows(table.read())
    table.compact(max_writes=1)
    assert table.changed_since(2) == {ONE} and len(table.read().inputFiles()) == 3
    assert collect_sorted_rows(table.read()) == rows_before


def test_compaction_skips_already_compacted_files(table, days):
    for value in (4, 5):
        table.append(days((ONE, value)))
    table.compact(max_writes=2)
    compacted_files = set(table.read([ONE]).inputFiles())
    for value in (6, 7, 8):
        table.append(days((ONE, value)))
        table.compact(max_writes=2)
    assert (
        compacted_files < set(table.read([ONE]).inputFiles())
        and len(table.read([ONE]).inputFiles()) == 2
    )
    assert table.read().count() == 8


def test_direct_parquet_read_fails_instead_of_returning_old_versions(spark, table):
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("value", F.raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert table.version() == 1 and table.read().count() == 3


def test_append_raises_on_null_partition_value(table, days):
    with pytest.raises(ValueError, match="process_date"):
        table.append(days((None, 4)))
    assert table.version() == 1 and len(table.unused_folders()) == 1


def test_empty_table_keeps_schema_and_missing_table_raises(lake, days):
    for table in (lake.gold("empty"), lake.mart("empty")):
        with pytest.raises(FileNotFoundError):
            table.read()
        assert table.replace(days()) == 0
        assert (
            table.read().columns == ["process_date", "value"] and table.read().isEmpty()
        )
    assert list_data_files(lake.gold("empty").path) == []


def test_json_mirror_syncs_changes_and_preserves_microseconds(spark, lake):
    timestamp = utc("2025-03-01 01:02:03.456789")
    df = create_df(
        spark, "process_date date, at timestamp", [(ONE, timestamp), (TWO, None)]
    )
    for table in (lake.gold("by_day"), lake.silver("whole")):
        for expected_df in (df, df.filter("at is not null")):
            table.replace(expected_df)
            update_json_mirror(table)
            assert collect_sorted_rows(
                json_mirror(table).read()
            ) == collect_sorted_rows(expected_df)


def test_conflicting_write_based_on_same_revision_fails(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    document.save({"writer": 1}, based_on=0)
    with pytest.raises(FileExistsError):
        document.save({"writer": 2}, based_on=0)
    assert document.read() == {"writer": 1}


def test_state_update_preserves_other_fields(lake):
    assert lake.state.read() == Progress(0, utc("1999-12-31 17:00"), None)
    lake.state.update(last_run_id=4)
    lake.state.update(load_since=ONE)
    assert lake.state.read() == Progress(4, FIRST_WATERMARK, ONE)


def test_run_has_single_audit_row_throughout_lifecycle(lake):
    def process_table(name: str) -> Outcome:
        return Outcome(5, 3, 1 // len(name.strip("x")))

    assert lake.audit.runs().isEmpty()
    with lake.audit.start("example", "nightly") as run:
        assert collect_sorted_rows(lake.audit.runs(), "status") == [("running",)]
        run.for_each("silver", ["a", "x", "b"], process_table)
    totals = collect_sorted_rows(
        lake.audit.runs(), "run_id", "triggered_by", "status", "rows_in", "rows_error"
    )
    assert totals == [(1, "nightly", "failed", 10, 2)]
    steps = collect_sorted_rows(
        lake.audit.steps().filter("started_at is not null"), "table_name", "status"
    )
    assert steps == [("a", "success"), ("b", "success"), ("x", "failed")]
    with pytest.raises(RunFailed, match="x: ZeroDivisionError"):
        run.raise_on_failure()
    assert lake.audit.start("example").run_id == 2


def test_audit_log_records_start_and_end_of_each_table(lake):
    def get_step_statuses() -> list[tuple]:
        return collect_sorted_rows(
            lake.audit.steps(), "table_name", "status", "rows_out"
        )

    interrupted_run = lake.audit.start("example")
    interrupted_run.for_each("silver", ["a"], lambda _: Outcome(rows_out=3))
    interrupted_run.for_each(
        "silver",
        ["b"],
        lambda _: Outcome(status="failed", message=str(get_step_statuses())),
    )
    assert interrupted_run.failures() == {
        "b": str([("a", "success", 3), ("b", "running", None)])
    }
    assert lake.audit.finished_tables("example") == {"a"}
    lake.audit.start("example").finish()
    assert lake.audit.finished_tables("example") == set()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )
