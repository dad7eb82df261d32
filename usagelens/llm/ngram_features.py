"""Hashed byte n-grams of texts, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import text_chunks


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; ``buckets`` where it would leave its text.

    ``buckets`` is a power of two.
    """
    code = np.zeros(len(data), np.uint64)
    for k in range(min(size, len(data))):
        code[: len(data) - k] = code[: len(data) - k] << np.uint64(8) | data[k:]
    bits = np.uint64(64 - int(buckets).bit_length() + 1)
    found = ((code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93) >> bits).astype(np.int64)
    for k in range(1, size):
        last = offsets[1:] - k
        found[last[last >= offsets[:-1]]] = buckets
    return found


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row sums of ``values`` between offsets; 0 for empty texts."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        sums[full] = np.add.reduceat(values, offsets[full], axis=0)
    return sums


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold of each document, from the CRC-32 of its id; NULL ids are in none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def bounded_sample(rows: DataFrame, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group, or all if it has fewer, picked by a hash of ``doc_id``."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(sizes), group).where(share * F.col("group_rows") < per_group).drop("group_rows")


def sampled_labels(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """The documents of about ``per_label`` rows of each value of ``label``."""
    known = labels.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    sample = bounded_sample(known, label, per_label)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def text_scores(score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[..., Column]:
    """A column function from a scorer of text bytes and their offsets."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [score(data, offsets) for _, _, data, offsets in text_chunks(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    return scores
