"""Response models that predict song skips and ad clicks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import hour_of
from tunemill.learning.classifier import predict_with_target_encoding
from tunemill.storage.scratch import materialize


def skip_risk(plays: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict skips for plays at or after `cutoff`, using only features known at play start."""
    key_cols = ["play_id", "user_id", "song_id", "played_at"]
    context_cols = ["artist_id", "source", "device_type"]
    plays = materialize(plays.select(*key_cols, *context_cols, "is_skipped"))
    is_training = F.col("played_at") < cutoff
    scored = predict_with_target_encoding(
        training=plays.filter(is_training),
        scored=plays.filter(~is_training),
        categories=["user_id", "song_id", *context_cols],
        label="is_skipped",
        identity=key_cols,
        prior_weight=15,
    )
    return scored.select(
        *key_cols, "is_skipped", F.col("probability").alias("skip_risk")
    )


def click_probability(impressions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict clicks for impressions at or after `cutoff` from the user, ad and hour of day."""
    impressions = materialize(
        impressions.withColumn("hour_of_day", hour_of("shown_at"))
    )
    is_training = F.col("shown_at") < cutoff
    scored = predict_with_target_encoding(
        training=impressions.filter(is_training),
        scored=impressions.filter(~is_training),
        categories=["user_id", "ad_id", "hour_of_day"],
        label="is_clicked",
        identity=["impression_id"],
        # Clicks are rare, so click rates need stronger smoothing than skip rates.
        prior_weight=40,
    )
    probability = F.col("probability").alias("click_probability")
    return scored.select("impression_id", "ad_id", "user_id", "is_clicked", probability)
