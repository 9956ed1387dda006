from __future__ import annotations

import hashlib

import pytest

from tests.llm.corpus import make_documents
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows, run_sql
from tunemill.definitions import SqlDefinitions
from tunemill.llm import queries


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    # The credential and PII are synthetic test data.
    text = f"token={'a1' * 12} +1 202 555 0100 x@y.zz\nApache License, CC BY-SA, MIT license"
    path = tmp_path_factory.mktemp("corpus")
    make_documents(spark, [None, text]).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.page_archive_inventory,
        queries.document_duplicates,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, SqlDefinitions().sql(query.__name__))
    )


def test_license_summary(spark, folder):
    assert collect_sorted_rows(queries.license_findings(spark, folder)) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 16, 2, 9, 14, "apache,mit", "apache,cc-by-sa,mit", 1.0),
    ]


def test_secret_summary(spark, folder):
    spans = "assign:0:30,hex:6:30"
    assert collect_sorted_rows(queries.secret_findings(spark, folder)) == [
        (0, 0, 0, 0, sha256(""), ""),
        (1, 1, 0, 1, sha256(spans), spans),
    ]


def test_personal_data_summary(spark, folder):
    spans = "email:47:53,phone:31:46"
    assert collect_sorted_rows(queries.personal_data_findings(spark, folder)) == [
        (0, 0, 0, 0, 0, sha256(""), ""),
        (1, 1, 0, 0, 1, sha256(spans), spans),
    ]
