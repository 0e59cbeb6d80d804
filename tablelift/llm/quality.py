"""Quality classifier using regularized quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk
towards the pooled covariance and towards a multiple of the identity (Friedman, 1989). Fitting only
needs sufficient statistics, so it uses every labelled row regardless of dataset size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelift.llm.arrays import (
    byte_lengths,
    get_byte_buffers,
    from_lists,
    matrix_to_list_array,
    row_indices,
    row_sums,
    run_starts,
)
from tablelift.llm.tasks import map_arrays, map_batches, map_texts
from tablelift.llm.training import sigmoid
from tablelift.llm.words import DistinctWords
from tablelift.operators.joins import join_on_keys

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "symbols": "".join(set(string.punctuation) - set(_PUNCTUATION)),
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
)
STATISTICS = ("log_words", *_CHARACTER_CLASSES, *_WORD_FEATURES)

# Added to the ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 20
_SMOOTHING_BYTES = 120
# Prevents a singular covariance matrix when a statistic is constant within a class.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Create a Gaussian from its mean and covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        squared_mahalanobis = (((points - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Distributions of poor and good documents, with the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    log_odds: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of statistics."""
        log_likelihood_ratio = self.good.log_density(
            statistics
        ) - self.poor.log_density(statistics)
        return sigmoid(self.log_odds + log_likelihood_ratio)


def document_statistics(text: Column | str) -> Column:
    """Return an array column of the features in `STATISTICS`. Null or empty texts yield zeros.

    The word count is log-transformed. Ratios use the arcsine square root transform to stabilize
    their variance.
    """
    return map_texts(
        lambda texts: matrix_to_list_array(compute_statistics(texts)),
        text,
        "array<double>",
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on `statistics`, joined by `doc_id` to the `quality` labels in `labels_df`.

    Labels with a null id or a quality other than 0 or 1 are ignored, and duplicate labels count
    once. `pooling` is the weight of the pooled covariance in each class covariance. `shrinkage` is
    the weight then given to the identity, on standardized statistics. If either class has no rows,
    every score is the smoothed fraction of good documents.
    """
    valid_labels_df = labels_df.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    training_df = join_on_keys(
        features_df.select("doc_id", "statistics"),
        valid_labels_df.distinct(),
        ["doc_id"],
    )
    moments = _class_moments(training_df.drop("doc_id"))
    counts = moments[:, 0, 0]
    identity = np.eye(len(STATISTICS))
    log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian.of(np.zeros(len(STATISTICS)), identity)
        return QualityModel(standard_normal, standard_normal, log_odds)

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    covariances += _VARIANCE_FLOOR * identity
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    gaussians = []
    for mean, class_cov in zip(means, covariances):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrinkage_target = (
            (np.diag(blended_cov) / np.diag(pooled_cov)).mean() * pooled_cov * identity
        )
        gaussians.append(
            Gaussian.of(
                mean, (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target
            )
        )
    return QualityModel(*gaussians, log_odds)


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, computed from `statistics`, and `predicted` (1 if `score >= threshold`, else 0).

    Rows are scored independently, so there is no shuffle and duplicate rows are preserved.
    """

    def score_batch(statistics: pa.Array) -> Iterator[pa.Array]:
        yield pa.array(model.score(_as_matrix(statistics)))

    scored_df = features_df.withColumn(
        "score", map_arrays(score_batch, "statistics", "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `document_statistics` for a batch of texts, returning one row per text."""
    data, offsets = get_byte_buffers(texts)
    raw_bytes, ratios = data.tobytes(), []
    for class_chars in _CHARACTER_CLASSES.values():
        mask = raw_bytes.translate(
            bytes(chr(byte) in class_chars for byte in range(256))
        )
        cumulative_counts = np.searchsorted(
            np.flatnonzero(np.frombuffer(mask, bool)), offsets
        )
        ratios.append(
            np.diff(cumulative_counts) / (np.diff(offsets) + _SMOOTHING_BYTES)
        )
    words = DistinctWords.of(texts)
    ratios += [
        count / (words.lengths + _SMOOTHING_WORDS)
        for count in _count_word_features(words)
    ]
    return np.column_stack([np.log1p(words.lengths), *np.arcsin(np.sqrt(ratios))])


def _count_word_features(words: DistinctWords) -> list[np.ndarray]:
    """Return the per-text counts for each feature in `_WORD_FEATURES`."""
    n_texts = len(words.lengths)
    word_sizes = byte_lengths(words.distinct)[words.index]
    text_idx, _, occurrences = words.tally()
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, occurrences - 1)

    row_idx = row_indices(words.lengths)
    word_ids = words.index.astype(np.int64)
    base = len(words.distinct) | 1
    trigrams = (word_ids[:-2] * base + word_ids[1:-1]) * base + word_ids[2:]
    n_trigrams = np.maximum(words.lengths - 2, 0)
    trigrams_by_text = np.split(
        trigrams[row_idx[:-2] == row_idx[2:]], np.cumsum(n_trigrams)[:-1]
    )
    return [
        row_sums(word_sizes <= 3, words.offsets, np.int64),
        row_sums(word_sizes > 20, words.offsets, np.int64),
        words.lengths - np.bincount(text_idx, minlength=n_texts),
        max_repeats,
        n_trigrams
        - [
            len(run_starts(np.sort(text_trigrams)))
            for text_trigrams in trigrams_by_text
        ],
    ]


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return from_lists(statistics)[0].reshape(-1, len(STATISTICS))


def _class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of `(1, *statistics)` for each class."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in (0, 1):
                class_points = points[batch["quality"].to_numpy() == label]
                sums[label] += class_points.T @ class_points
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums_df = map_batches(
        aggregate_partition, training_df, "cell long, total double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["total"], math.prod(shape)
    ).reshape(shape)
