from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tunemill.session import build_session
from tunemill.storage.files import SKIP_CHECKSUMS_SETTING
from tunemill.storage.lake import Lake
from tunemill.storage.scratch import SHARED_FOLDER_SETTING

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone far from UTC and with DST to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    SKIP_CHECKSUMS_SETTING: "true",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
