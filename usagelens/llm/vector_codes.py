"""Compress vectors to a few bytes: each part is replaced by the number of a similar codebook entry.

Components become integers. Every round assigns the parts of all vectors to
their nearest entries and moves each entry to the mean of its parts. Distances
come from dictionaries: in a batch, each dimension holds few distinct integers,
so the squared difference of each of them to every entry is tabulated once, and
a vector's distances are gathered from the tables and added. All sums are exact
integers, so the codes don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import read_corpus_table
from usagelens.sources.tables import work_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
ROWS_AT_ONCE = 1024


def finite_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has no NULL, NaN or infinite component."""
    return vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def whole_numbers(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """One row of integers, ``floor(scale * component)``, per vector; all have the same length."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), -1)


def nearest_entries(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector and its squared distance, both (vectors, parts).

    ``codebooks`` is (parts, entries, width). The lower entry wins a tie.
    """
    parts, entries, width = codebooks.shape
    chosen, errors = (np.zeros((len(numbers), parts), np.int64) for _ in range(2))
    if not len(numbers):
        return chosen, errors
    widest = int(max(numbers.max(), codebooks.max())) - int(min(numbers.min(), codebooks.min()))
    if widest**2 * width >= 1 << 63:
        raise OverflowError("components are too large for exact squared distances in 64 bits")
    kind = np.int32 if widest**2 * width < 1 << 31 else np.int64
    for part in range(parts):
        tables, codes = [], []
        for at in range(width):
            values, code = np.unique(numbers[:, part * width + at], return_inverse=True)
            tables.append(((values[:, None] - codebooks[part, :, at]) ** 2).astype(kind))
            codes.append(code)
        for first in range(0, len(numbers), ROWS_AT_ONCE):
            rows = slice(first, first + ROWS_AT_ONCE)
            distance = tables[0][codes[0][rows]]
            for table, code in zip(tables[1:], codes[1:]):
                distance += table[code[rows]]
            chosen[rows, part] = distance.argmin(axis=1)
            errors[rows, part] = distance.min(axis=1)
    return chosen, errors


def _part_sums(vector: str, codebooks: np.ndarray, scale: int):
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count and sum of the parts that each entry gets in this task: at most one row an entry."""
        counts = np.zeros(parts * entries, np.int64)
        sums = np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                numbers = whole_numbers(batch.column(vector), scale)
                entry = (nearest_entries(numbers, codebooks)[0] + np.arange(parts) * entries).ravel()
                order = np.argsort(entry, kind="stable")
                used, first, uses = np.unique(entry[order], return_index=True, return_counts=True)
                counts[used] += uses
                sums[used] += np.add.reduceat(numbers.reshape(-1, width)[order], first)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"entry": used, "uses": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))}
        )

    return add_up


def fit_codebooks(
    vectors: DataFrame, vector: str, order_by: list[str], parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> np.ndarray | None:
    """Codebooks (parts, entries, width) after ``rounds`` passes over all vectors; None without vectors.

    The first entries are the parts of the first vectors in ``order_by``.
    Only entries travel through the driver. With fewer vectors than
    ``entries``, codebooks have as many entries as there are vectors.
    """
    first = vectors.orderBy(*[F.asc_nulls_last(c) for c in order_by], vector).select(vector).limit(entries).toArrow()
    if not first.num_rows:
        return None
    numbers = whole_numbers(first.column(0).combine_chunks(), scale)
    if numbers.shape[1] % parts:
        raise ValueError(f"vectors of {numbers.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = np.ascontiguousarray(numbers.reshape(len(numbers), parts, -1).swapaxes(0, 1))
    width = codebooks.shape[2]
    for _ in range(rounds):
        sums = vectors.select(vector).mapInArrow(_part_sums(vector, codebooks, scale), "entry long, uses long, sums array<long>")
        means = sums.groupBy("entry").agg(F.sum("uses"), *[F.sum(F.col("sums")[at]) for at in range(width)]).collect()
        for entry, uses, *total in means:
            codebooks[divmod(entry, codebooks.shape[1])] = [t // uses for t in total]
    return codebooks


def encode_vectors(vectors: DataFrame, vector: str, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """Add ``code`` (one entry number per part) and ``error`` (the squared distance of the vector to them)."""

    @F.arrow_udf("struct<code:array<int>,error:bigint>")
    def encode(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("code", pa.list_(pa.int32())), ("error", pa.int64())]))
        chosen, errors = nearest_entries(whole_numbers(column, scale), codebooks)
        ends = np.arange(len(chosen) + 1, dtype=np.int32) * chosen.shape[1]
        codes = pa.ListArray.from_arrays(ends, pa.array(chosen.astype(np.int32).ravel()))
        return pa.StructArray.from_arrays([codes, pa.array(errors.sum(axis=1))], ["code", "error"])

    return vectors.withColumn("encoded", encode(vector)).select(*vectors.columns, "encoded.*")


def compressed_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The code and error of every embedding, with the error of all embeddings of its label.

    Embeddings that are NULL, or hold NULL or non-finite components, are left
    out, and so are those whose length differs from that of the smallest
    ``vec_id``. Repeated rows each count.
    """
    table = finite_vectors(read_corpus_table(spark, table_dir, "embeddings").select("vec_id", "label", "embedding"), "embedding")
    shortest = table.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    table = table.where(F.size("embedding") == (shortest[0] if shortest else 0))
    codebooks = fit_codebooks(table, "embedding", ["vec_id"])
    if codebooks is None:
        return table.selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    path = work_dir(spark, "vector-codes")
    encode_vectors(table, "embedding", codebooks).drop("embedding").write.parquet(path)
    encoded = spark.read.parquet(path)
    by_label = encoded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.concat_ws("", F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
