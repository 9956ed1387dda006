from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import get_data_dir, create_df, collect_sorted_rows, table
from tunemill.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_isotonic_regression,
    score_quality,
)
from tunemill.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id long, label int"


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scores_pdf = table(quality_scores(spark, data_dir))
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    recall = (eval_pdf.predicted == eval_pdf.quality).groupby(eval_pdf.quality).mean()
    assert recall[1] > 0.99 and recall[0] > 0.8
    assert ((eval_pdf.score - eval_pdf.quality) ** 2).mean() < 0.03


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = FourierFeatures(
        np.zeros(3),
        np.ones(3),
        rng.normal(size=(3, 20_000)),
        rng.uniform(0, 6.283, 20_000),
    )
    points = rng.normal(size=(5, 3))
    features = feature_map(pa.array(list(points)))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    xs, ys = fit_isotonic_regression(
        [(0, 0.1, 1), (1, 0.8, 1), (2, 0.4, 3), (3, 0.9, 2)]
    )
    assert list(xs) == [0, 1, 2, 3]
    assert list(ys) == pytest.approx([0.1, 0.5, 0.5, 0.9])


def test_drops_low_quality_documents_and_preserves_columns(spark):
    # Simulate low-quality text by inserting symbols between words.
    texts = [
        generate_text(seed, 60).replace(" ", "### " if seed % 2 else " ")
        for seed in range(120)
    ]
    docs_df = make_documents(
        spark, [*texts, generate_text(1, 100_000), *EDGE_CASE_TEXTS]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [
        (80, None),
        (None, 1),
        (999, 0),
    ]
    filtered_df = drop_low_quality(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.where("doc_id < 120"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 120, 2)
    ]
    scores_pdf = table(
        score_quality(docs_df.union(docs_df), create_df(spark, LABEL_SCHEMA, labels))
    )
    assert (
        len(scores_pdf) == 2 * docs_df.count() and scores_pdf.score.between(0, 1).all()
    )


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = create_df(spark, LABEL_SCHEMA, [])
    assert collect_sorted_rows(
        score_quality(make_documents(spark, [None]), empty_labels_df)
    ) == [(0, 0.5, True)]
    assert (
        collect_sorted_rows(
            score_quality(
                make_documents(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
