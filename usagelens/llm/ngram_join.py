"""Join documents whose word n-grams overlap, with Bayesian pruning of candidates.

Texts are sets of five-word shingles. Equal sets are put together first. The
others become candidates through bands of MinHash values: two texts at the
threshold of 0.8 share one of the 50 bands of 8 values with a probability of
0.9999, at 0.85 of 0.9999999, while texts that share a passage alone hardly
ever do. Bands link texts to groups of candidates; the texts of a group are
compared in blocks of a few hundred. There MinHash values are compared a few at
a time; a pair is dropped once the posterior probability that it reaches the
threshold falls below a tolerance, and the overlap of the rest is counted
exactly. Pairs never leave a block: what comes out is a number of links for
each text and the links that hold its group together.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.llm.text import IS_WORD, LOWER, gram_hashes, read_corpus_table, text_chunks, word_hashes, words
from usagelens.sources.tables import work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 50, 8
TOLERANCE = 1e-6
STEP_VALUES, COMPARED_VALUES = 32, 128
BLOCK_TEXTS = 256
COLUMNS_AT_ONCE = 4096

_random = np.random.default_rng(20)
_MULTIPLIERS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS, letters: np.ndarray = IS_WORD) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words, but not none, is one shingle.
    """
    sets = []
    for first, end, raw, offsets in text_chunks(texts):
        data = LOWER[raw]
        starts, ends, rows = words(data, offsets, letters)
        hashes = word_hashes(data, starts, ends)
        grams = gram_hashes(hashes, size)
        bounds = np.searchsorted(rows, np.arange(end - first + 1)).tolist()
        for begin, finish in zip(bounds, bounds[1:]):
            short = 0 < finish - begin < size
            sets.append(gram_hashes(hashes[begin:finish], finish - begin) if short else np.unique(grams[begin : max(begin, finish - size + 1)]))
    return sets


def min_hashes(shingles: np.ndarray, count: int = BANDS * BAND_VALUES) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        values = (short[at : at + 1024, None] ^ _MASKS[:count]) * _MULTIPLIERS[:count]
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    bands = min_hashes(shingles).reshape(BANDS, BAND_VALUES).astype(np.uint64)
    numbered = np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None], bands], axis=1)
    return gram_hashes(numbered.ravel(), BAND_VALUES + 1)[:: BAND_VALUES + 1].view(np.int64)


def signature(text: str) -> Column:
    """A digest of the shingle set and the keys of its bands; NULL without words."""

    @F.arrow_udf("struct<content:binary,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = [
            {"content": hashlib.blake2b(found.tobytes(), digest_size=16).digest(), "bands": _band_keys(found)} if len(found) else None
            for found in shingle_sets(texts)
        ]
        return pa.array(rows, pa.struct([("content", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return sign(text)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Equal MinHash values, of ``compared``, below which a pair is dropped.

    With a uniform prior the similarity has a Beta posterior; its mass above
    the threshold equals a sum of binomial probabilities.
    """
    mass = 0.0
    for matches in range(compared + 1):
        mass += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if mass >= tolerance:
            return matches
    return compared


def linked(sets: list[np.ndarray], across: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of texts reach the threshold, of those marked in ``across``."""
    hashes = np.array([min_hashes(found, COMPARED_VALUES) for found in sets])
    one, other = np.nonzero(np.triu(across, 1))
    matches = np.zeros(len(one), np.int64)
    for at in range(0, COMPARED_VALUES, STEP_VALUES):
        matches += (hashes[one, at : at + STEP_VALUES] == hashes[other, at : at + STEP_VALUES]).sum(axis=1)
        likely = matches >= fewest_matches(at + STEP_VALUES, threshold)
        one, other, matches = one[likely], other[likely], matches[likely]
    links = np.zeros(across.shape, bool)
    if len(one):
        sizes = np.array([len(found) for found in sets])
        shared = _shared(sets)[one, other]
        found = shared >= threshold * (sizes[one] + sizes[other] - shared) - 1e-9
        links[one[found], other[found]] = links[other[found], one[found]] = True
    return links


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Exact number of shingles that each two sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[row[part], column[part] - start] = 1
        shared += holds @ holds.T
    return shared


def _compare_blocks(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links of each text inside one block, or between two; ``root`` is the least text it hangs together with."""
        node, copies, block = (group.column(name).to_numpy() for name in ("node", "copies", "block"))
        one_block = group.column("left")[0] == group.column("right")[0]
        across = (block[:, None] != block[None, :]) | one_block
        links = linked(shingle_sets(group.column("text").combine_chunks()), across, threshold)
        reach = links | np.eye(len(node), dtype=bool)
        root = node
        while True:
            lower = np.where(reach, root, np.iinfo(np.int64).max).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        return pa.table({"node": node, "links": links @ copies, "root": root})

    return compare


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Per document: ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``threshold``, for which the bands are laid out from 0.8 up.
    ``n_links`` counts the other documents that a document is linked to,
    copies included; documents that links connect, directly or over others,
    form a class, named by its smallest ``doc_id``.

    A document without words (NULL or empty too) has no links and is a class of
    its own. A NULL ``doc_id`` gets a NULL class and is no one's link. Rows
    repeated with the same ``doc_id`` each count. Further columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    signed_path, class_path = work_dir(spark, "signatures"), work_dir(spark, "shingle-sets")
    documents.select("doc_id", F.xxhash64("text").alias("text_key"), signature("text").alias("signature")).select(
        "doc_id", "text_key", "signature.*"
    ).write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)
    sample = F.min(F.struct("doc_id", "text_key")).alias("sample")
    (
        signed.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(sample, F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
        .write.parquet(class_path)
    )
    sets = spark.read.parquet(class_path)

    banded = sets.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    candidates = connected_components(banded.join(leaders, "band").where("node > leader").select("node", "leader"))

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / block_texts).alias("n_blocks"))
    placed = (
        candidates.join(blocks, "component")
        .join(sets.select("node", "copies", "sample"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    with_text = (
        placed.select("*", F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_key").alias("text_key"))
        .join(texts, ["doc_id", "text_key"])
        .dropDuplicates(["node"])
    )
    pairs = with_text.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "component", F.least("block", "partner").alias("left"), F.greatest("block", "partner").alias("right"), "block", "node", "copies", "text"
    )
    link_path = work_dir(spark, "links")
    (
        pairs.groupBy("component", "left", "right")
        .applyInArrow(_compare_blocks(threshold), "node long, links long, root long")
        .write.parquet(link_path)
    )
    links = spark.read.parquet(link_path)
    groups = connected_components(links.where("node <> root").select("node", "root"))

    counted = (
        sets.select("node", "content", "copies", F.col("sample.doc_id").alias("doc_id"))
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = counted.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = counted.join(named, "component").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("content")).alias("content")).join(classes, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The class of similar documents that every document belongs to, and its number of links."""
    return similar_documents(read_corpus_table(spark, table_dir, "documents"))
