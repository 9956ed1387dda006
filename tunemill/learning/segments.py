"""Listener segmentation using behavioural clustering instead of fixed thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.numbers import mean_rate
from tunemill.functions.times import day_of
from tunemill.storage.scratch import materialize

NUM_SEGMENTS = 6
_SEED = 1


def cluster_listeners(plays: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster listeners with k-means on play count, active days, recency and completion rate.

    Counts are long-tailed, so they are log-transformed; all four features are then standardised.
    """
    day = day_of("played_at")
    totals = materialize(
        plays.groupBy("user_id").agg(
            F.count("*").alias("plays"),
            F.count_distinct(day).alias("active_days"),
            F.max(day).alias("last_day"),
            mean_rate("completion_rate").alias("avg_completion_rate"),
        )
    )
    recency = F.datediff(totals.select(F.max("last_day")).scalar(), "last_day")
    users = totals.select(
        "user_id",
        "plays",
        "active_days",
        recency.alias("recency_days"),
        "avg_completion_rate",
    )
    if totals.isEmpty():
        return users.withColumn("cluster_no", F.lit(0))

    features = [
        *map(F.log1p, ("plays", "active_days", "recency_days")),
        F.col("avg_completion_rate"),
    ]
    feature_stats = users.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    user_vectors = users.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=_SEED, tol=1e-2, maxIter=100, predictionCol="cluster_no"
    )
    return kmeans.fit(user_vectors).transform(user_vectors).drop("features")
