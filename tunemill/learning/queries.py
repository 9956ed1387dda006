"""Entry points that train each model on a data directory's earlier data and score later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.adhoc import read_plays, open_silver
from tunemill.days import utc
from tunemill.learning import churn, responses, segments

TRAINING_CUTOFF = utc("2025-11-01")
CHURN_CUTOFF = date(2025, 12, 1)


def learned_listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments and return each listener's features and segment."""
    return segments.cluster_listeners(read_plays(spark, data_dir))


def learned_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's probability of having no plays in the 30 days from the cutoff."""
    return churn.churn_risk(read_plays(spark, data_dir), CHURN_CUTOFF)


def learned_skip_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the skip probability for each play at or after the cutoff."""
    return responses.skip_risk(
        read_plays(spark, data_dir, with_origin=True), TRAINING_CUTOFF
    )


def learned_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability for each impression at or after the cutoff."""
    impressions = open_silver(spark, data_dir).read("ad_impressions")
    return responses.click_probability(impressions, TRAINING_CUTOFF)
