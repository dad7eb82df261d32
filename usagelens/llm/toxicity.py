"""Toxicity scores from averaged subword embeddings.

A passage is the bag of its byte n-grams. Each has an embedding, the average of
these goes into a linear softmax over two classes, and both are trained
together. A misspelt word shares most n-grams with the word it hides, so it
lands near it without having been seen.

A few words make a long document toxic, so a document is scored by its worst
passage of a few dozen bytes. Training pools the passages of a document by
their current scores, softly at first, and so finds those that carry a label. It starts with as many
clean texts as toxic ones; later stages add the clean ones that the model
still takes for toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.ngram_features import fold, ngram_buckets, sampled_labels, text_scores
from usagelens.llm.text import LOWER, read_corpus_table, text_chunks

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_BYTES = 24
TOXIC_SAMPLE, CLEAN_SAMPLE = 600, 6000
THRESHOLD = 0.3
STAGES = ((1.0, 8), (3.0, 8), (3.0, 12))  # sharpness of the pooling and rounds of each
CONFUSING_SCORE = 0.15
LEARNING_RATE = 0.5


def passage_means(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and mean of ``values`` of the passage at each byte.

    Passages end with their text; one that would reach beyond starts earlier.
    """
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    ends = np.minimum(np.arange(len(values)) + PASSAGE_BYTES, text_end)
    starts = np.maximum(ends - PASSAGE_BYTES, np.repeat(offsets[:-1], np.diff(offsets)))
    return starts, ends, (sums[ends] - sums[starts]) / PASSAGE_BYTES


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # (n-gram sizes x (buckets + 1)) x dimensions
    softmax: np.ndarray  # dimensions x 2
    bias: np.ndarray  # 2

    def __post_init__(self) -> None:
        self.table = self.logit_table()

    def logit_table(self) -> np.ndarray:
        """What each n-gram adds to the log-odds, as average and softmax input are linear."""
        table = (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).reshape(len(NGRAM_SIZES), -1)
        table[:, -1] = 0
        return table

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bias = self.bias[1] - self.bias[0]
        worst = np.zeros(len(offsets) - 1)
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            data = LOWER[data]
            values = sum(row[ngram_buckets(data, offsets, size, BUCKETS)] for size, row in zip(NGRAM_SIZES, self.table))
            worst[full] = np.maximum.reduceat(passage_means(values, offsets)[2], offsets[full])
        scores = 1 / (1 + np.exp(-np.clip(worst + bias, -30, 30)))
        return np.where(np.diff(offsets) > 0, scores, 0.0)  # nothing in an empty text can be toxic


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit embeddings and softmax together by adaptive gradient steps over all texts."""
    random = np.random.default_rng(11)
    rows = len(NGRAM_SIZES) * (BUCKETS + 1)
    model = ToxicityModel(random.normal(0, 0.01, (rows, DIMENSIONS)), random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2))
    squares = np.full(rows, 1e-8)
    texts = pa.array(texts, pa.large_string())
    clean = np.flatnonzero(labels == 0)
    chosen = np.concatenate([np.flatnonzero(labels == 1), clean[: int((labels == 1).sum())]])
    for stage, (sharpness, rounds) in enumerate(STAGES):
        if stage > 1:
            scores = np.concatenate([model.scores(data, offsets) for _, _, data, offsets in text_chunks(texts)])
            chosen = np.union1d(chosen, clean[scores[clean] >= CONFUSING_SCORE])
        batches = []
        for begin, end, data, offsets in text_chunks(texts.take(pa.array(chosen))):
            keys = np.array([ngram_buckets(LOWER[data], offsets, size, BUCKETS) + at * (BUCKETS + 1) for at, size in enumerate(NGRAM_SIZES)])
            batches.append((keys, offsets, labels[chosen[begin:end]]))
        for keys, offsets, label in batches * rounds:
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            starts, ends, means = passage_means(model.table.ravel()[keys].sum(axis=0), offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            top = np.zeros(len(offsets) - 1)
            top[full] = np.maximum.reduceat(means, offsets[full])
            weights = np.exp(sharpness * (means - top[text]))
            weights /= np.bincount(text, weights, len(top))[text]
            pooled = np.bincount(text, weights * means, len(top))
            error = 1 / (1 + np.exp(-(pooled + model.bias[1] - model.bias[0]))) - label
            error[np.diff(offsets) == 0] = 0
            pull = weights * error[text] / PASSAGE_BYTES
            steps = np.bincount(starts, pull, len(text) + 1) - np.bincount(ends, pull, len(text) + 1)
            at_byte = np.cumsum(steps)[:-1]
            gradient = np.bincount(keys.ravel(), np.tile(at_byte, len(keys)), rows)
            squares += gradient**2
            step = LEARNING_RATE * gradient / np.sqrt(squares)
            direction = model.softmax[:, 1] - model.softmax[:, 0]
            softmax_step = 0.1 * (model.embeddings.T @ gradient) / len(label)
            model.embeddings -= step[:, None] * direction[None, :]
            model.softmax += softmax_step[:, None] * np.array([1.0, -1.0])
            model.bias += 0.5 * error.mean() * np.array([1.0, -1.0])
            model.table = model.logit_table()
    return model


def fit_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a bounded sample.

    A NULL text counts as empty. With one label only there is nothing to tell
    apart and no model.
    """
    sample = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double")).toPandas()
    if sample["toxic"].nunique() < 2:
        return None
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1.

    NULL and empty texts score 0, and without a model every text does. Repeated
    rows get the same score each; further columns pass through, and a column
    named ``toxicity`` is replaced.
    """
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    return documents.withColumn("toxicity", text_scores(model.scores)("text"))


HELD_OUT_FOLD, FOLDS = 2, 4


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from labels outside the held-out fold."""
    documents = read_corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, table_dir, "labels").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    toxic = sampled_labels(documents, labels.where("toxic = 1"), "toxic", TOXIC_SAMPLE)
    clean = sampled_labels(documents, labels.where("toxic = 0"), "toxic", CLEAN_SAMPLE)
    model = fit_toxicity(toxic.union(clean))
    return score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
