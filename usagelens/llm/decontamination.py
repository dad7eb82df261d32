"""Find passages of evaluation benchmarks inside training documents.

Both sides are fingerprinted by winnowing: of every run of consecutive k-gram
hashes the smallest is kept. Two texts that share enough consecutive words
contain the same run, hence keep the same hash, so every shared passage of the
guaranteed length has a fingerprint in common.

Tasks fingerprint the benchmark, and its fingerprints become the bits of one
map of fixed size, however large the benchmark is. Documents are compared with
the map where they stand; around each fingerprint that may be a common one, the
full windows are taken out. Only these few windows are joined with those of the
benchmark, on their hash and their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import LOWER, gram_hashes, read_corpus_table, text_chunks, word_hashes, words
from usagelens.sources.tables import work_dir

WINDOW_WORDS = 10

# The map has 2^25 bits, 4 MB; a fingerprint sets the bit that its highest bits number.
MAP_BITS = 25

# Characters of words, as Java and Python patterns read them.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def winnow(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that any shared passage of ``length`` words must have in common.

    k-grams of about half the length are hashed, and each window of ``length``
    words keeps its smallest one (the last of equal ones). Returns the kept
    start positions and their hashes. ``rows`` tells which text a word is in.
    """
    gram = (length + 1) // 2
    grams = gram_hashes(hashes, gram)
    count = max(0, len(hashes) - length + 1)
    best = np.arange(count)
    least = grams[:count].copy()
    for k in range(1, length - gram + 1):
        nearer = grams[k : k + count] <= least
        best[nearer] = np.flatnonzero(nearer) + k
        least[nearer] = grams[k : k + count][nearer]
    best = np.unique(best[rows[:count] == rows[length - 1 : length - 1 + count]])
    return best, grams[best]


def _map_places(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every window of every item, by its ``length``, hash (``key``) and ``words``.

    ``prints`` are the places in the map of the fingerprints that an item's
    first window carries for all of them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                for _, _, raw, offsets in text_chunks(pa.array([text.as_py()], pa.string())):
                    data = LOWER[raw]
                    starts, ends, rows = words(data, offsets)
                    if not len(starts):
                        continue
                    length = min(window, len(starts))
                    hashes = word_hashes(data, starts, ends)
                    keys = gram_hashes(hashes, length)
                    prints = _map_places(winnow(hashes, rows, length)[1]).tolist()
                    columns = [
                        pa.array([item] * len(keys), pa.string()),
                        pa.array([length] * len(keys), pa.int32()),
                        pa.array(keys.view(np.int64)),
                        pa.array([_joined(data, starts, ends, at, length) for at in range(len(keys))], pa.binary()),
                        pa.array([prints, *[[]] * (len(keys) - 1)], pa.list_(pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "length", "key", "words", "prints"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    return items.mapInArrow(cut, "item_id string, length int, key long, words binary, prints array<long>")


def _fingerprint_map(windows: DataFrame) -> np.ndarray:
    """One byte for eight places; put together by tasks and at most 2^25 bits in all."""
    places = windows.select(F.explode("prints").alias("place")).select((F.col("place") + 1).alias("place"))  # bitmaps count from 1
    buckets = places.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    found = buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    whole = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for bucket, bits in found:
        whole[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def _likely_windows(text: str, fingerprints: np.ndarray, lengths: list[int]) -> Column:
    """The windows of a text around fingerprints that are in the map."""
    kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("key", pa.int64()), ("words", pa.binary())]))

    @F.arrow_udf("array<struct<at:int,length:int,key:bigint,words:binary>>")
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for _, _, raw, offsets in text_chunks(texts):
            data = LOWER[raw]
            starts, ends, rows = words(data, offsets)
            hashes = word_hashes(data, starts, ends)
            first_word = np.searchsorted(rows, np.arange(len(offsets) - 1))
            found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            for length in lengths:
                kept, prints = winnow(hashes, rows, length)
                places = _map_places(prints)
                kept = kept[fingerprints[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1]
                around = np.unique(kept[:, None] - np.arange(length - (length + 1) // 2 + 1)[None, :])
                around = around[(around >= 0) & (around + length <= len(rows))]
                around = around[rows[around] == rows[around + length - 1]]
                if len(around):
                    keys = _window_hashes(hashes, around, length).view(np.int64).tolist()
                    for at, row, key in zip(around.tolist(), rows[around].tolist(), keys):
                        passage = _joined(data, starts, ends, at, length)
                        found[row].append({"at": at - int(first_word[row]), "length": length, "key": key, "words": passage})
            out += found
        return pa.array(out, kind)

    return find(text)


def _window_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return gram_hashes(hashes[at[:, None] + np.arange(length)[None, :]].ravel(), length)[::length]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, length: int) -> bytes:
    """The words of a window, a blank between two, for the exact comparison."""
    passage = data[starts[at] : ends[at + length - 1]].tobytes()
    return b" ".join(re.findall(rb"[0-9a-z\x80-\xff]+", passage))


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping (start, end) spans merged, as one flat list of starts and ends."""
    merged: list[int] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def _merged(windows: str) -> Column:
    @F.arrow_udf("array<int>")
    def merge(found: pa.Array) -> pa.Array:
        return pa.array([merge_spans([(w["at"], w["at"] + w["length"]) for w in row]) for row in found.to_pylist()], pa.list_(pa.int32()))

    return merge(windows)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with a ``benchmark_hits`` column: words, hit word spans and item ids.

    A document word is hit if it lies in any occurrence of ``window``
    consecutive words of an item; an item with fewer words counts as one
    window. ``spans`` is a flat list of start and end word positions.

    NULL and empty texts have no words and no hits; an item without words
    never hits, and an item without an id hits but is not listed. Repeated
    items count once, repeated documents keep their rows, and further columns
    pass through (a column named ``benchmark_hits`` is replaced).
    """
    spark = documents.sparkSession
    window_path, hit_path = work_dir(spark, "benchmark-windows"), work_dir(spark, "benchmark-hits")
    benchmark_windows(benchmark, window).write.parquet(window_path)
    known = spark.read.parquet(window_path)
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # at most ``window``
    likely = _likely_windows("text", _fingerprint_map(known), lengths)

    # Equal texts have equal hits, so hits are kept by a digest of the text.
    digest = F.md5(F.col("text").cast("binary"))
    candidates = documents.select("text").select(digest.alias("_text"), likely.alias("windows")).where(F.size("windows") > 0)
    candidates = candidates.select("_text", F.explode("windows").alias("window")).select("_text", "window.*")
    hits = candidates.join(known.drop("prints").distinct(), ["length", "key", "words"]).groupBy("_text")
    hits = hits.agg(F.collect_set(F.struct("at", "length")).alias("windows"), F.sort_array(F.collect_set("item_id")).alias("_items"))
    hits.select("_text", _merged("windows").alias("_spans"), "_items").write.parquet(hit_path)
    found = documents.withColumns({"_text": digest, "_n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")})
    found = found.join(spark.read.parquet(hit_path), "_text", "left")
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    summary = F.struct(
        F.col("_n_words").alias("n_words"), F.coalesce("_spans", none[0]).alias("spans"), F.coalesce("_items", none[1]).alias("items")
    )
    return found.withColumn("benchmark_hits", summary).drop("_text", "_n_words", "_spans", "_items")


def hit_words(spans: str) -> F.Column:
    """Number of words in a flat list of spans."""
    return F.aggregate(
        F.transform(F.col(spans), lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    found = find_benchmark_passages(
        read_corpus_table(spark, table_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, table_dir, "benchmark"),
    ).select("doc_id", "benchmark_hits.*")
    return found.select(
        "doc_id",
        "n_words",
        hit_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "items",
    )
