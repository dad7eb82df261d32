"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit, a binary classifier over byte
n-grams tells the languages that have it set from those that have not. A text's
language is the one whose codeword loses least against all the classifiers'
outputs, so a few wrong bits do no harm; where the two best codewords lose
nearly the same, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.ngram_features import bounded_sample, fold, ngram_buckets, sums_per_text
from usagelens.llm.text import LOWER, read_corpus_table, text_chunks

NGRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 14
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
AMBIGUOUS_SCORE = 0.6
CERTAIN_NGRAMS = 60  # n-grams from which a text counts with full weight


def codewords(count: int) -> np.ndarray:
    """A row of -1 and 1 per language: all distinct splits for few languages, else random ones."""
    if count <= 5:
        splits = np.arange(1, max(2, 1 << (count - 1)))
        return np.where(splits[None, :] >> np.arange(count)[:, None] & 1, 1.0, -1.0)
    random = np.random.default_rng(7)
    drawn = [np.where(random.permuted(np.tile(np.arange(count), (24, 1)), axis=1).T < count // 2, 1.0, -1.0) for _ in range(200)]
    return max(drawn, key=lambda code: -(code @ code.T - 99 * np.eye(count)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # n-gram sizes x (buckets + 1) x bits

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text, a share of 1 for each language by how little its codeword loses."""
        data = LOWER[data]
        total = np.zeros((len(offsets) - 1, self.code.shape[1]))
        for size, table in zip(NGRAM_SIZES, self.weights):
            total += sums_per_text(table[ngram_buckets(data, offsets, size, BUCKETS)], offsets)
        n_grams = np.maximum(1, np.diff(offsets) * len(NGRAM_SIZES))[:, None]
        margins = total / n_grams * np.minimum(n_grams, CERTAIN_NGRAMS)
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :]).sum(axis=2)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return shares / shares.sum(axis=1, keepdims=True)


def _counts(texts_and_languages):
    """n-gram counts per language over a partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in texts_and_languages:
        for lang in set(batch.column("lang").to_pylist()):
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            held = counts.setdefault(lang, np.zeros((len(NGRAM_SIZES), BUCKETS + 1), np.int64))
            for _, _, data, offsets in text_chunks(rows.column("text")):
                for at, size in enumerate(NGRAM_SIZES):
                    held[at] += np.bincount(ngram_buckets(LOWER[data], offsets, size, BUCKETS), minlength=BUCKETS + 1)
    for lang, held in counts.items():
        yield pa.record_batch([pa.array([lang]), pa.array([held.tobytes()], pa.binary())], names=["lang", "counts"])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``per_language`` rows of each language.

    Rows with a NULL text or language teach nothing; without any others there
    is no model.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = bounded_sample(rows, "lang", per_language).select("lang", "text")
    totals: dict[str, np.ndarray] = {}
    for row in sample.coalesce(16).mapInArrow(_counts, "lang string, counts binary").toLocalIterator():
        held = np.frombuffer(row.counts, np.int64).reshape(len(NGRAM_SIZES), -1)
        totals[row.lang] = totals.get(row.lang, 0) + held
    if not totals:
        return None
    languages = sorted(totals)
    code = codewords(len(languages))
    shares = np.array([(totals[lang] + 0.5) / (totals[lang] + 0.5).sum(axis=1, keepdims=True) for lang in languages])
    weights = np.zeros((len(NGRAM_SIZES), BUCKETS + 1, code.shape[1]), np.float32)
    for bit, column in enumerate(code.T):
        if len(languages) > 1:
            weights[:, :, bit] = np.log(shares[column > 0].mean(axis=0)) - np.log(shares[column < 0].mean(axis=0))
    weights[:, BUCKETS] = 0
    return LanguageModel(languages, code, weights)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    A text that is NULL or has no letter, and every text without a model, is
    ``und`` with score 0. Repeated rows get the same answer each; further
    columns pass through, and columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, offsets in text_chunks(texts):
            shares = model.scores(data, offsets)
            names += [model.languages[best] for best in shares.argmax(axis=1)]
            scores += shares.max(axis=1).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([score < AMBIGUOUS_SCORE for score in scores], pa.bool_())],
            ["lang", "score", "ambiguous"],
        )

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = identify("text") if model else F.lit(None).cast("struct<lang:string,score:double,ambiguous:boolean>")
    named = documents.withColumn("_language", found)
    has_answer = known & F.lit(model is not None)
    return (
        named.withColumn("lang_pred", F.when(has_answer, F.col("_language.lang")).otherwise(UNKNOWN))
        .withColumn("lang_score", F.when(has_answer, F.col("_language.score")).otherwise(0.0))
        .withColumn("lang_ambiguous", F.when(has_answer, F.col("_language.ambiguous")).otherwise(True))
        .drop("_language")
    )


HELD_OUT_FOLD, FOLDS = 2, 4


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    documents = read_corpus_table(spark, table_dir, "documents")
    model = fit_languages(documents.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )
