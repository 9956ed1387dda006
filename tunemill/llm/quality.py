"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

The Gaussian kernel is approximated by random Fourier features (Rahimi and Recht, 2007), so fitting
reduces to a sum of small matrices over all labelled rows. No sampling is needed, and the amount of
data collected to the driver depends only on the hyperparameters.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.tasks import map_texts, find_run_boundaries
from tunemill.llm.words import hash_words_per_text
from tunemill.storage.scratch import materialize

ACCEPTANCE_THRESHOLD = 0.3

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "line_breaks": "\n",
    "punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_STATISTICS = (
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "words",
    "word_length",
)
STATISTICS = (*_BYTE_CLASSES, *_WORD_STATISTICS)

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_NUM_FOLDS = 4
_CALIBRATION_BINS = 1000
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4.0


def compute_text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` vector over the full text.

    The vector holds square-rooted ratios followed by two log-scaled values. Empty text gives zeros.
    """

    def compute_batch(texts: pa.Array) -> list[np.ndarray]:
        contents = texts.cast(pa.binary()).to_pylist()
        return list(
            map(_compute_statistics_vector, contents, hash_words_per_text(texts))
        )

    return map_texts(text, lambda: compute_batch, "array<double>")


def _compute_statistics_vector(content: bytes, words: np.ndarray) -> np.ndarray:
    class_counts = (
        np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
    )
    freqs = np.diff(find_run_boundaries(np.sort(words)))
    word_stats = [
        len(freqs),
        freqs.max(initial=1) - 1,
        np.count_nonzero(words[1:] == words[:-1]),
    ]
    word_count = max(len(words), 1)
    ratios = np.append(
        class_counts / max(len(content), 1), np.divide(word_stats, word_count)
    )
    return np.append(np.sqrt(ratios), np.log1p([len(words), len(content) / word_count]))


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, with an intercept term."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        z_scores = ((values - self.center) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        cosines = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the calibrated probability that a text with these statistics has label 1."""

        def predict_proba(values):
            raw_scores = self.features(values) @ self.weights
            return pa.array(np.interp(raw_scores, self.ridge_scores, self.chances))

        return F.arrow_udf(predict_proba, "double")(statistics)


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Train on `labels` (doc_id, label 0 or 1) and return (doc_id, score, accepted) per row.

    Scores depend only on the text, so identical texts score the same. A row is accepted if its
    score is at least `threshold`. Null text is scored as empty, and long texts are not truncated.

    Null labels and labels for unknown ids are ignored; if none remain, every score is 0.5.
    Duplicate rows each count in training and are all returned, as are rows with null ids. Empty
    input gives empty output, and other columns are ignored.
    """
    doc_stats = materialize(_compute_document_statistics(documents))
    model = fit_quality_model(
        doc_stats.join(labels.select("doc_id", "label"), "doc_id")
    )
    scored = doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("accepted", F.col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` accepts, with all columns. Text is never shuffled."""
    model = fit_quality_model(
        _compute_document_statistics(documents).join(
            labels.select("doc_id", "label"), "doc_id"
        )
    )
    return documents.filter(model.score(compute_text_statistics("text")) >= threshold)


def fit_quality_model(
    examples: DataFrame,
    num_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all (statistics, label) rows and calibrate it on out-of-fold scores.

    `bandwidth` is the kernel bandwidth, in standard deviations.
    """
    examples = materialize(
        examples.filter(F.col("label").isNotNull()).select(
            "statistics",
            (F.col("label").cast("double") > 0).cast("double").alias("label"),
            # Assign duplicate texts to the same fold to prevent label leakage.
            F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    means, stddevs = examples.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in stat_cols)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in stat_cols
            )
        ),
    ).first()
    rng = np.random.default_rng(seed)
    features = FourierFeatures(
        np.array(means),
        np.array(stddevs),
        rng.normal(0, 1 / bandwidth, (len(STATISTICS), num_features)),
        rng.uniform(0, 2 * np.pi, num_features),
    )
    fold_equations = _build_normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    weights_by_fold = np.stack(
        [_solve_ridge(total - fold, l2_penalty) for fold in fold_equations]
    )
    bins = _build_score_histogram(examples, features, weights_by_fold)
    return QualityModel(
        features, _solve_ridge(total, l2_penalty), *fit_isotonic_regression(bins)
    )


def _compute_document_statistics(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", compute_text_statistics("text").alias("statistics")
    )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the matrix [Z'Z | Z'y] per fold, summing within partitions and then across them."""
    size = len(features.phases) + 1

    def sum_partition(batches):
        sums = np.zeros((_NUM_FOLDS, size, size + 1))
        for batch in batches:
            rows = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :size].T @ fold_rows
        matrix_rows = list(sums.reshape(-1, size + 1))
        yield pa.record_batch(
            {"line": np.arange(len(matrix_rows)), "sums": matrix_rows}
        )

    partial_sums = examples.mapInArrow(sum_partition, "line long, sums array<double>")
    summed = partial_sums.groupBy("line").agg(Summarizer.sum(array_to_vector("sums")))
    totals = np.zeros((_NUM_FOLDS * size, size + 1))
    for row_index, sums in summed.collect():
        totals[row_index] = sums.toArray()
    return totals.reshape(_NUM_FOLDS, size, size + 1)


def _solve_ridge(matrix: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        matrix[:, :-1] + l2_penalty * np.eye(len(matrix)), matrix[:, -1]
    )


def _build_score_histogram(
    examples: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> list[tuple[float, float, int]]:
    """Bin out-of-fold scores over [0, 1] and return (mean score, mean label, count) per bin."""

    def compute_ridge_score(statistics, folds):
        return pa.array(
            (features(statistics) * weights_by_fold[folds.to_numpy()]).sum(axis=1)
        )

    raw_score = F.arrow_udf(compute_ridge_score, "double")("statistics", "fold")
    bin_index = F.width_bucket("raw", F.lit(0.0), F.lit(1.0), _CALIBRATION_BINS)
    bins = examples.withColumn("raw", raw_score).groupBy(bin_index.alias("step"))
    bin_stats = bins.agg(F.avg("raw"), F.avg("label"), F.count("*"))
    return sorted(map(tuple, bin_stats.drop("step").collect()))


def fit_isotonic_regression(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve (xs, ys) to sorted (x, y, weight) points.

    Uses the pool adjacent violators algorithm. Empty input gives a constant 0.5.
    """
    if not points:
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for _, value, weight in points:
        pool = np.array([value * weight, weight, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, weights, sizes = np.transpose(pools)
    return np.array([x for x, _, _ in points]), np.repeat(
        totals / weights, sizes.astype(int)
    )
