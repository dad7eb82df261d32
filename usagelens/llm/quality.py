"""Text quality learnt from trusted positives and unlabelled web text.

Labels of good texts are at hand; bad ones come unlabelled, mixed with good
ones. The classifier minimises the non-negative unbiased risk: what positives
say about both classes, weighted by their share among unlabelled texts,
corrects what the unlabelled texts say about the negative class, and the
corrected part may not fall below zero. That share, the class prior, is
estimated from the same two samples.

Texts are described by their shape: n-grams over letters of either case,
digits, blanks and the signs between them, and how often a word follows itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.ngram_features import fold, ngram_buckets, sampled_labels, sums_per_text, text_scores
from usagelens.llm.text import LOWER, read_corpus_table, text_chunks, word_hashes, words

NGRAM_SIZES = (2, 3)
BUCKETS = 1 << 10
POSITIVE_SAMPLE = 2500
UNLABELLED_SAMPLE = 5000
THRESHOLD = 0.3
ROUNDS = 300
LEARNING_RATE = 0.05

# So small a share of the trusted positives may score less than the threshold plus a margin (in log-odds).
DOUBTED_POSITIVES, MARGIN = 0.002, 0.5

# Letters become "a" or "A", digits "0"; bytes of non-ASCII letters count as small ones.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91] = ord("A")
SHAPE[48:58] = ord("0")


def shape_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each shape n-gram, and of words that repeat the one before."""
    count = len(offsets) - 1
    shape, row = SHAPE[data], np.repeat(np.arange(count), np.diff(offsets))
    parts = []
    for size in NGRAM_SIZES:
        keys = ngram_buckets(shape, offsets, size, BUCKETS)
        parts.append(np.bincount(row * (BUCKETS + 1) + keys, minlength=count * (BUCKETS + 1)).reshape(count, -1)[:, :BUCKETS])
    shares = np.concatenate(parts, axis=1) / np.maximum(1, np.diff(offsets))[:, None]
    folded = LOWER[data]
    starts, ends, rows = words(folded, offsets)
    hashes = word_hashes(folded, starts, ends)
    again = np.zeros(len(rows))
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    repeats = np.bincount(rows, again, count) / np.maximum(1, np.bincount(rows, minlength=count))
    return np.sqrt(np.column_stack([shares, repeats, np.ones(count)])).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    prior: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _sigmoid(shape_features(data, offsets) @ self.weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _descend(gradient, width: int) -> np.ndarray:
    """Adam steps from zero along ``gradient(weights)``."""
    weights, mean, square = np.zeros((3, width), np.float32)
    for at in range(1, ROUNDS + 1):
        slope = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - LEARNING_RATE * mean / (1 - 0.9**at) / (np.sqrt(square / (1 - 0.999**at)) + np.float32(1e-8))
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled texts.

    A classifier tells the two samples apart on one half of them. On the other
    half, the share of unlabelled texts above any score is at least the prior
    times that of the positives; the smallest such ratio, with an allowance for
    small samples, is the estimate.
    """
    fit_p, test_p, fit_u, test_u = positive[::2], positive[1::2], unlabelled[::2], unlabelled[1::2]

    def slope(weights: np.ndarray) -> np.ndarray:
        return fit_u.T @ _sigmoid(fit_u @ weights) / len(fit_u) - fit_p.T @ _sigmoid(-(fit_p @ weights)) / len(fit_p)

    weights = _descend(slope, positive.shape[1])
    scores_p, scores_u = np.sort(test_p @ weights), np.sort(test_u @ weights)
    above_p = 1 - np.arange(len(scores_p)) / len(scores_p)
    above_u = 1 - np.searchsorted(scores_u, scores_p) / len(scores_u)
    allowance = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(scores_u)) + 1 / np.sqrt(len(scores_p)))
    best = np.argmin((above_u + allowance) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss, then calibrate the scores.

    The risk orders texts well, but few bad ones among the unlabelled leave all
    scores too high. The trusted positives say where good texts begin.
    """
    prior = estimate_prior(positive, unlabelled)

    def slope(weights: np.ndarray) -> np.ndarray:
        good, mixed = positive @ weights, unlabelled @ weights
        as_bad = unlabelled.T @ _sigmoid(mixed) / len(unlabelled) - prior * (positive.T @ _sigmoid(good)) / len(positive)
        if np.logaddexp(0, mixed).mean() < prior * np.logaddexp(0, good).mean():
            return -as_bad  # the corrected part overfits: step back
        return as_bad - prior * (positive.T @ _sigmoid(-good)) / len(positive)

    weights = _descend(slope, positive.shape[1])
    lowest = np.quantile(positive @ weights, DOUBTED_POSITIVES) - MARGIN
    weights[-1] -= lowest - np.log(THRESHOLD / (1 - THRESHOLD))  # the last feature is always 1
    return QualityModel(weights, prior)


def _features(rows: DataFrame) -> np.ndarray:
    texts = pa.array(rows.select("text").toPandas()["text"].tolist(), pa.large_string())
    found = [shape_features(data, offsets) for _, _, data, offsets in text_chunks(texts)]
    return np.concatenate(found) if found else np.zeros((0, 0), np.float32)


def fit_quality(positive: DataFrame, unlabelled: DataFrame) -> QualityModel | None:
    """Learn from the ``text`` of two bounded samples; no model if either has fewer than two rows.

    NULL counts as the empty text.
    """
    good, mixed = _features(positive), _features(unlabelled)
    return train(good, mixed) if min(len(good), len(mixed)) > 1 else None


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``quality_score``, from 0 to 1.

    NULL and empty texts get the score of a text without any n-gram; without a
    model every score is 0. Repeated rows get the same score each; further
    columns pass through, and a column named ``quality_score`` is replaced.
    """
    return documents.withColumn("quality_score", text_scores(model.scores)("text") if model else F.lit(0.0))


HELD_OUT_FOLD, FOLDS = 0, 5


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality score of every document, learnt from positives outside the held-out fold."""
    documents = read_corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    learning = fold("doc_id", FOLDS) != HELD_OUT_FOLD
    positive = read_corpus_table(spark, table_dir, "labels").where(learning & (F.col("quality") == 1))
    unlabelled = documents.where(learning).select("doc_id", F.lit("web").alias("origin"))
    model = fit_quality(
        sampled_labels(documents, positive, "quality", POSITIVE_SAMPLE),
        sampled_labels(documents, unlabelled, "origin", UNLABELLED_SAMPLE),
    )
    return score_quality(documents, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
