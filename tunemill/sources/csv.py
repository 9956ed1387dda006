"""Read and write CSV files for downstream tools, round-tripping any string losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_ROWS_PER_FILE = 5_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as CSV to `path`, which must not already exist."""
    writer = df.write.options(maxRecordsPerFile=_ROWS_PER_FILE, **_DIALECT)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # With the default nullValue, quoted empty strings would also be read as null.
    reader = spark.read.options(
        multiLine="true", nullValue="\0", mode="FAILFAST", **_DIALECT
    )
    return reader.csv(path, schema)
