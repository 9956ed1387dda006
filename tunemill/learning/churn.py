"""Listener churn prediction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import day_of
from tunemill.learning.classifier import fit_classifier
from tunemill.storage.scratch import materialize

# A listener with no plays for this many days is considered churned.
CHURN_WINDOW_DAYS = 30
TRAINING_PERIODS = 4

_LOOKBACK_DAYS = (7, 30, 90)
_COUNT_COLUMNS = (
    "recency_days",
    "tenure_days",
    "active_days",
    *(f"last_{n}" for n in _LOOKBACK_DAYS),
)
_FEATURE_COLUMNS = [f"log_{name}" for name in _COUNT_COLUMNS]


def churn_risk(
    plays: DataFrame, cutoff: date, num_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Return the churn risk at `cutoff` and the actual outcome for each listener seen before it.

    The model is trained on earlier cutoffs whose labels were known by `cutoff`. `num_periods` limits
    the training set to one row per listener for each of that many cutoffs, `CHURN_WINDOW_DAYS`
    apart. Features still cover the full history, and every listener is scored.
    """
    user_days = materialize(
        plays.select("user_id", day_of("played_at").alias("day")).distinct()
    )
    training_cutoffs = [
        cutoff - timedelta(days=CHURN_WINDOW_DAYS * n)
        for n in range(1, num_periods + 1)
    ]
    risk = fit_classifier(
        materialize(build_churn_features(user_days, training_cutoffs)),
        _FEATURE_COLUMNS,
        "churned",
    )
    return build_churn_features(user_days, [cutoff]).select(
        "user_id", "recency_days", "churned", risk.alias("churn_risk")
    )


def build_churn_features(user_days: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build prior-activity features and the churn label per cutoff and user active before it."""
    days_ago = F.datediff("cutoff", "day")
    days_before_cutoff = F.when(days_ago > 0, days_ago)
    activity = (
        user_days.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(days_before_cutoff).alias("recency_days"),
            F.max(days_before_cutoff).alias("tenure_days"),
            F.count(days_before_cutoff).alias("active_days"),
            *(
                F.count_if(days_before_cutoff <= days).alias(f"last_{days}")
                for days in _LOOKBACK_DAYS
            ),
            (F.count_if(days_ago.between(1 - CHURN_WINDOW_DAYS, 0)) == 0).alias(
                "churned"
            ),
        )
        .filter(F.col("active_days") > 0)
    )
    return activity.withColumns(
        dict(zip(_FEATURE_COLUMNS, map(F.log1p, _COUNT_COLUMNS)))
    )
