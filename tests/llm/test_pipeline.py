from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import create_df, collect_sorted_rows
from tunemill.llm.pieces import decode_documents, load_model

CLEAN_TEXTS = [generate_text(seed, 100 + seed) for seed in range(60)]
# The low-quality texts and the email address are synthetic.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 100).upper().replace(" ", "!! ") for seed in range(100, 130)
]
PII_TEXT = f"{generate_text(200, 60)} someone@mail.example.com {generate_text(201, 60)}"
BENCHMARK_QUESTION = generate_text(300, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    duplicates = [CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} more"]
    texts = [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        *duplicates,
        f"{generate_text(301, 90)} {BENCHMARK_QUESTION}",
        PII_TEXT,
    ]
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS))) for doc_id in range(85)]
    tables = {
        "documents": make_documents(spark, texts).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    redacted_text = PII_TEXT.replace("someone@mail.example.com", "<EMAIL>")
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [*enumerate(CLEAN_TEXTS), (93, redacted_text)]
    ]
    assert (
        collect_sorted_rows(
            decode_documents(encoded_df, load_model()), "doc_id", "text", "n_chars"
        )
        == expected
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    edge_case_df = make_documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    edge_case_df = edge_case_df.union(edge_case_df).union(
        edge_case_df.replace(3, None, "doc_id")
    )
    result_df = stage(spark, edge_case_df, folder)
    assert result_df.columns[: len(edge_case_df.columns)] == edge_case_df.columns
    assert set(collect_sorted_rows(result_df, *edge_case_df.columns)) <= set(
        collect_sorted_rows(edge_case_df)
    )
    assert collect_sorted_rows(stage(spark, edge_case_df.limit(0), folder)) == []
