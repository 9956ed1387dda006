from __future__ import annotations

from tunemill.adhoc import read_plays
from tunemill.session import (
    INITIAL_PARTITIONS_SETTING,
    INPUT_BYTES_PER_PARTITION,
    size_tasks,
)


def test_shuffle_partitions_scale_with_source_size(spark, tmp_path):
    session = spark.newSession()
    for num_partitions in (30, 300):
        # Dummy sparse files: only their size is checked, and no job reads them.
        for table, size_bytes in ("songs", 0), (
            "play_history",
            num_partitions * INPUT_BYTES_PER_PARTITION,
        ):
            with (tmp_path / f"{table}.parquet").open("wb") as file:
                file.truncate(size_bytes)
        plan = (
            read_plays(session, str(tmp_path))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        shuffles = [
            line for line in plan.splitlines() if "Exchange hashpartitioning" in line
        ]
        assert shuffles and all(f", {num_partitions})" in line for line in shuffles)


def test_size_tasks_preserves_custom_partition_size_and_higher_partition_count(spark):
    session = spark.newSession()
    custom_conf = {
        INITIAL_PARTITIONS_SETTING: "500",
        "spark.sql.files.maxPartitionBytes": "64m",
    }
    for key, value in custom_conf.items():
        session.conf.set(key, value)
    size_tasks(session, 100 * INPUT_BYTES_PER_PARTITION)
    assert {key: session.conf.get(key) for key in custom_conf} == custom_conf
