"""Logistic regression classifier for document quality, using language-independent, document-level text features."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from eventworks.llm.arrays import iter_utf8

MAX_TRAINING_ROWS = 50_000
L2_PENALTY = 1.0
# Clip standardised features at this z-score so that a single outlier cannot dominate the prediction.
MAX_Z_SCORE = 8.0
MAX_NEWTON_STEPS = 200

SENTENCE_PUNCTUATION = ".,;:'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    SENTENCE_PUNCTUATION,
    "!?",
    "".join(
        char for char in string.punctuation if char not in SENTENCE_PUNCTUATION + "!?"
    ),
    " \t",
    "\n",
)
_CLASS_MEMBERSHIP = np.array(
    [
        [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)


def extract_text_features(text: bytes) -> list[float]:
    """Return the fraction of bytes in each character class, followed by length and repetition features."""
    word_counts = Counter(text.split())
    lines = text.split(b"\n")
    num_bytes = max(len(text), 1)
    num_words = max(word_counts.total(), 1)
    class_fractions = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CLASS_MEMBERSHIP
        / num_bytes
    )
    return [
        *class_fractions,
        math.log(num_words),
        num_words**-0.5,
        math.log(num_bytes / num_words),
        math.log(num_words / len(lines)),
        len(word_counts) / num_words,
        (max(word_counts.values(), default=1) - 1) / num_words,
        1 - len(set(lines)) / len(lines),
    ]


NUM_FEATURES = len(extract_text_features(b""))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text) for text in iter_utf8(texts)]).reshape(
        -1, NUM_FEATURES
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted document quality model.

    ``weights`` holds the intercept followed by the coefficients of the standardised features. ``base_rate`` is the
    fraction of training examples labelled good.
    """

    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    base_rate: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a document is good, based on its text alone. Null is treated as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _design_matrix(_feature_matrix(texts), self.means, self.scales)
                @ self.weights
            )

        return arrow_udf(score, "double")(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    At most ``max_training_rows`` labelled ids are sampled by hash; only their features are collected to the driver.
    Null labels and ids are ignored, and the labels and features of rows that share an id are averaged. If either
    class is missing, the returned model predicts log odds of 0 for every text.
    """
    targets = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    sample_fraction = min(
        1.0, 2 * max_training_rows / max(targets.select("doc_id").distinct().count(), 1)
    )
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 40))
    sampled = (
        targets.filter(id_hash < sample_fraction * (1 << 40))
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
    )
    sampled = sampled.orderBy(id_hash, "doc_id").limit(max_training_rows)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))

    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select(
            "doc_id",
            "target",
            arrow_udf(extract_features, "array<double>")("text").alias("features"),
        )
        .groupBy("doc_id", "target")
        .agg(*(avg(col("features")[index]) for index in range(NUM_FEATURES)))
        .toArrow()
        .sort_by("doc_id")
    )
    _, target, *feature_columns = (column.to_numpy() for column in examples.columns)
    if not 0 < target.sum() < len(target):
        return QualityModel(
            (0.0,) * NUM_FEATURES,
            (1.0,) * NUM_FEATURES,
            (0.0,) * (NUM_FEATURES + 1),
            base_rate=0.5,
        )
    return _fit_logistic_regression(np.column_stack(feature_columns), target)


def _design_matrix(
    features: np.ndarray, means: tuple[float, ...], scales: tuple[float, ...]
) -> np.ndarray:
    standardised = np.clip((features - means) / scales, -MAX_Z_SCORE, MAX_Z_SCORE)
    return np.column_stack([np.ones(len(features)), standardised])


def _fit_logistic_regression(features: np.ndarray, target: np.ndarray) -> QualityModel:
    """Fit L2-regularised logistic regression with Newton's method, halving any step that would increase the loss."""
    stddevs = features.std(axis=0)
    means = tuple(features.mean(axis=0))
    scales = tuple(np.where(stddevs > 1e-9, stddevs, 1.0))
    design = _design_matrix(features, means, scales)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + L2_PENALTY * weights @ weights / 2

    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (target - probs) - L2_PENALTY * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            return QualityModel(means, scales, tuple(weights), float(target.mean()))
    raise ArithmeticError(
        f"the quality model did not settle in {MAX_NEWTON_STEPS} steps"
    )
