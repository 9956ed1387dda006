"""Logistic regression and target encoding for ids too high-cardinality to one-hot encode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import lookup_join
from tunemill.storage.scratch import materialize

NUM_FOLDS = 5
_PROBABILITY_EPSILON = 1e-6


def fit_classifier(
    training: DataFrame, feature_cols: Sequence[str], label: str, rising: bool = False
) -> Column:
    """Fit a logistic regression on the boolean `label` and return a probability expression.

    Identical rows are aggregated into weighted rows, which does not affect the fit. `rising`
    constrains the coefficients to be non-negative. The probability is never exactly 0 or 1, and
    single-class training data yields the smoothed base rate.
    """
    label_expr = F.col(label).cast("int").alias("label")
    weighted_rows = materialize(training.groupBy(*feature_cols, label_expr).count())
    class_counts = dict(weighted_rows.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    if rising:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(feature_cols), [0] * len(feature_cols))
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(weighted_rows))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )


def predict_with_target_encoding(
    training: DataFrame,
    scored: DataFrame,
    categories: Sequence[str],
    label: str,
    identity: Sequence[str],
    prior_weight: float,
) -> DataFrame:
    """Fit on target-encoded `categories` from `training` and add `probability` to `scored`.

    Each value's rate is smoothed toward the base rate with `prior_weight` pseudo-observations, and
    unseen values get the base rate. Training rows are assigned to folds by hashing their `identity`
    columns and use out-of-fold encodings to prevent target leakage.
    """
    training = training.withColumn(
        "_fold", F.pmod(F.xxhash64(*identity), NUM_FOLDS).cast("int")
    )
    total, positives = training.agg(F.count("*"), F.count_if(label)).first()
    base_rate = (positives + 1) / (total + 2)

    def compute_out_of_fold_encoding(fold: int) -> Column:
        """Return a value's log odds excluding `fold`, relative to the overall log odds."""
        is_out_of_fold = F.col("_fold") != fold
        positive_weight = (
            F.count_if(is_out_of_fold & F.col(label)) / base_rate + prior_weight
        )
        negative_weight = (
            F.count_if(is_out_of_fold & ~F.col(label)) / (1 - base_rate) + prior_weight
        )
        return F.log(positive_weight / negative_weight)

    hashed_values = F.posexplode(F.array(*map(F.xxhash64, categories))).alias(
        "_category", "_value"
    )
    encodings = materialize(
        training.select("_fold", label, hashed_values)
        .groupBy("_category", "_value")
        .agg(
            F.array(*map(compute_out_of_fold_encoding, range(NUM_FOLDS + 1))).alias(
                "_effects"
            )
        )
    )
    feature_cols = [f"_{name}_effect" for name in categories]

    def encode_categories(df: DataFrame) -> DataFrame:
        for index, (name, feature_col) in enumerate(zip(categories, feature_cols)):
            category_encodings = encodings.filter(F.col("_category") == index).drop(
                "_category"
            )
            df = (
                lookup_join(
                    df.withColumn("_value", F.xxhash64(name)),
                    category_encodings,
                    "_value",
                )
                .withColumn(
                    feature_col, F.coalesce(F.get("_effects", "_fold"), F.lit(0.0))
                )
                .drop("_value", "_effects")
            )
        return df

    probability = fit_classifier(
        encode_categories(training), feature_cols, label, rising=True
    )
    holdout = scored.withColumn("_fold", F.lit(NUM_FOLDS))
    return encode_categories(holdout).select(
        *scored.columns, probability.alias("probability")
    )
