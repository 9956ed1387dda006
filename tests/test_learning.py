"""Test the models against held-out labels, brute-force results and edge-case input."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import get_data_dir, run_reference_query, table
from tunemill.adhoc import read_plays, open_silver
from tunemill.learning import churn, responses, segments
from tunemill.learning import queries as learning
from tunemill.learning.queries import CHURN_CUTOFF, TRAINING_CUTOFF

CUTOFF = pd.Timestamp(TRAINING_CUTOFF).tz_localize(None)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def plays(folder) -> pd.DataFrame:
    return run_reference_query(folder, "silver_play_history")


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def predict_user_baseline(
    train_pdf: pd.DataFrame, label_col: str, test_pdf: pd.DataFrame
) -> pd.Series:
    user_rates = train_pdf.groupby("user_id")[label_col].mean()
    return test_pdf.user_id.map(user_rates).fillna(train_pdf[label_col].mean())


def test_skip_risk_outperforms_per_user_baseline(spark, folder, plays):
    predictions = table(learning.learned_skip_risk(spark, folder))
    assert len(predictions) == (plays.played_at >= CUTOFF).sum()
    baseline = predict_user_baseline(
        plays[plays.played_at < CUTOFF], "is_skipped", predictions
    )
    assert compute_auc(predictions.is_skipped, predictions.skip_risk) > compute_auc(
        predictions.is_skipped, baseline
    )


def test_click_probability_outperforms_per_user_and_global_baselines(spark, folder):
    predictions = table(learning.learned_ad_clicks(spark, folder))
    impressions = run_reference_query(folder, "silver_ad_impressions")
    train_pdf = impressions[impressions.shown_at < CUTOFF]
    clicked = predictions.is_clicked
    assert len(predictions) == len(impressions) - len(train_pdf)

    def log_loss(probability) -> float:
        return -np.log(np.where(clicked, probability, 1 - probability)).mean()

    assert log_loss(predictions.click_probability) < log_loss(
        train_pdf.is_clicked.mean()
    )
    baseline = predict_user_baseline(train_pdf, "is_clicked", predictions)
    assert compute_auc(clicked, predictions.click_probability) > compute_auc(
        clicked, baseline
    )


def test_churn_risk_outperforms_recency_baseline(spark, folder, plays):
    predictions = (
        table(learning.learned_churn_risk(spark, folder))
        .set_index("user_id")
        .sort_index()
    )
    days_ago = (pd.Timestamp(CHURN_CUTOFF) - plays.played_at.dt.normalize()).dt.days
    recency = days_ago[days_ago > 0].groupby(plays.user_id).min()
    assert predictions.recency_days.to_dict() == recency.to_dict()
    assert (
        predictions.churned
        != predictions.index.isin(plays.user_id[days_ago.between(-29, 0)])
    ).all()
    assert compute_auc(predictions.churned, predictions.churn_risk) > compute_auc(
        predictions.churned, predictions.recency_days
    )


def test_listener_segments_form_compact_clusters(spark, folder, plays):
    assignments = table(learning.learned_listener_segments(spark, folder)).sort_values(
        "user_id"
    )
    play_dates = plays.played_at.dt.normalize().groupby(plays.user_id)
    assert assignments.plays.tolist() == play_dates.size().tolist()
    assert assignments.active_days.tolist() == play_dates.nunique().tolist()
    assert (
        assignments.recency_days.tolist()
        == (play_dates.max().max() - play_dates.max()).dt.days.tolist()
    )

    counts = assignments[["plays", "active_days", "recency_days"]]
    features = np.log1p(counts).join(assignments.avg_completion_rate)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.cluster_no).mean()
    assert centroids.index.tolist() == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(assignments)), assignments.cluster_no].sum()
        <= 0.55 * features.size
    )


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, odd_dir):
    plays_df = read_plays(spark, odd_dir, with_origin=True)
    is_holdout = F.col("played_at") >= TRAINING_CUTOFF
    flipped_df = plays_df.withColumn("is_skipped", F.col("is_skipped") != is_holdout)
    predictions = [
        table(responses.skip_risk(df, TRAINING_CUTOFF)) for df in (plays_df, flipped_df)
    ]
    assert np.allclose(*(sorted(pdf.skip_risk) for pdf in predictions))

    pre_cutoff_df = plays_df.where(F.col("process_date") < CHURN_CUTOFF)
    predictions = [
        table(churn.churn_risk(df, CHURN_CUTOFF)) for df in (plays_df, pre_cutoff_df)
    ]
    assert np.allclose(*(pdf.sort_values("user_id").churn_risk for pdf in predictions))


def test_models_handle_empty_training_data(spark, odd_dir):
    impressions_df = open_silver(spark, odd_dir).read("ad_impressions")
    holdout_df = impressions_df.where(F.col("shown_at") >= TRAINING_CUTOFF)
    predictions = table(responses.click_probability(holdout_df, TRAINING_CUTOFF))
    assert len(predictions) > 0 and (predictions.click_probability == 0.5).all()
    assert segments.cluster_listeners(read_plays(spark, odd_dir).limit(0)).isEmpty()
