"""Group near copies of texts with b-bit MinHash signatures.

Texts are sets of three-word shingles. Equal sets are put together first. Of
the MinHash values of the others, whole values only form bands, and texts that
share a band are candidates: at the threshold of 0.85 two texts share one of the
50 bands with a probability of 0.9999999. For the comparison of candidates, a
signature keeps two low bits of each value, packed in words. Its equal values
are counted with bit operations, and since unequal values agree in their low
bits by chance, the similarity is estimated from the count less that share.
Pairs that are too far below the threshold end there. The shingle sets of the
rest are compared in full.

Only what connects texts leaves a comparison, never its pairs. Two texts that
are connected already are not compared again, so a group of copies of one text
takes time in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.llm.ngram_join import min_hashes, shingle_sets
from usagelens.llm.text import NOT_SPACE, gram_hashes, read_corpus_table
from usagelens.sources.tables import work_dir

SHINGLE_WORDS = 3
THRESHOLD_PERCENT = 85
BANDS, BAND_VALUES = 50, 8
KEPT_BITS, KEPT_VALUES = 2, 384
MISSED = 1e-7
BLOCK_SIGNATURES, BLOCK_TEXTS, BLOCK_BYTES = 2048, 512, 1 << 25


def pack_low_bits(values: np.ndarray) -> np.ndarray:
    """The low bits of MinHash values: all lowest bits first, then all second ones, 64 to a word."""
    low = values[:KEPT_VALUES] >> np.arange(KEPT_BITS, dtype=np.uint32)[:, None] & 1
    return np.packbits(low.astype(bool), axis=1).view(np.uint64).ravel()


def equal_values(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many kept values of ``signature`` equal those of each of ``others``."""
    differ = (signature ^ others).reshape(len(others), KEPT_BITS, -1)
    return KEPT_VALUES - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1, dtype=np.int64)


def fewest_equal(similarity: float, missed: float = MISSED) -> int:
    """Equal values that a pair of this similarity falls short of with a probability of ``missed`` at most.

    Unequal MinHash values agree in their low bits with a probability of
    ``2 ** -KEPT_BITS``, which adds to the share of equal ones.
    """
    chance = 2.0**-KEPT_BITS
    share = chance + (1 - chance) * similarity
    below = 0.0
    for equal in range(KEPT_VALUES + 1):
        below += comb(KEPT_VALUES, equal) * share**equal * (1 - share) ** (KEPT_VALUES - equal)
        if below > missed:
            return equal
    return KEPT_VALUES


def sign(text: str) -> Column:
    """Size and digest of the shingle set, the keys of its bands and its packed signature.

    All but the size are NULL without words.
    """

    @F.arrow_udf("struct<n_shingles:bigint,content:binary,bands:array<bigint>,low_bits:binary>")
    def signature(texts: pa.Array) -> pa.Array:
        rows = []
        for found in shingle_sets(texts, SHINGLE_WORDS, NOT_SPACE):
            row = {"n_shingles": len(found)}
            if len(found):
                values = min_hashes(found)
                numbered = np.column_stack([np.arange(BANDS), values.reshape(BANDS, BAND_VALUES)]).astype(np.uint64)
                row["content"] = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                row["bands"] = gram_hashes(numbered.ravel(), BAND_VALUES + 1)[:: BAND_VALUES + 1].view(np.int64)
                row["low_bits"] = pack_low_bits(values).tobytes()
            rows.append(row)
        fields = [("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64())), ("low_bits", pa.binary())]
        return pa.array(rows, pa.struct(fields))

    return signature(text)


def connect(across: np.ndarray | None, linked: Callable[[int], np.ndarray], count: int) -> np.ndarray:
    """The smallest item that each of ``count`` items hangs together with.

    ``linked(one)`` says which items ``one`` is linked to. With ``across``, a
    side for each item, only items of different sides are compared.
    """
    root = np.arange(count)
    for one in range(count):
        apart = root != root[one]
        if across is not None:
            apart &= across != across[one]
        if apart.any():
            joined = np.unique(root[apart & linked(one)])
            if len(joined):
                root[np.isin(root, [*joined, root[one]])] = min(joined[0], root[one])
    return root


def _compare(linker: Callable[[pa.Table], Callable[[int], np.ndarray]]):
    """Connect the texts of one block, or those of two blocks with each other."""

    def compare(group: pa.Table) -> pa.Table:
        node, block = group.column("node").to_numpy(), group.column("block").to_numpy()
        one_block = group.column("left")[0] == group.column("right")[0]
        root = connect(None if one_block else block, linker(group), len(node))
        hangs = root != np.arange(len(node))
        return pa.table({"node": node[hangs], "other": node[root[hangs]]})

    return compare


def _similar_signatures(threshold_percent: int):
    fewest = fewest_equal(threshold_percent / 100)

    def linker(group: pa.Table) -> Callable[[int], np.ndarray]:
        low_bits = np.frombuffer(b"".join(group.column("low_bits").to_pylist()), np.uint64).reshape(group.num_rows, -1)
        return lambda one: equal_values(low_bits[one], low_bits) >= fewest

    return linker


def _similar_sets(threshold_percent: int):
    def linker(group: pa.Table) -> Callable[[int], np.ndarray]:
        sets = shingle_sets(group.column("text").combine_chunks(), SHINGLE_WORDS, NOT_SPACE)
        sizes = np.array([len(found) for found in sets])
        starts = np.cumsum(sizes) - sizes
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        own = np.zeros(len(shingle), bool)

        def linked(one: int) -> np.ndarray:
            mine = shingle[starts[one] : starts[one] + sizes[one]]
            own[mine] = True
            shared = np.add.reduceat(own[shingle], starts, dtype=np.int64)
            own[mine] = False
            return 100 * shared >= threshold_percent * (sizes[one] + sizes - shared)

        return linked

    return linker


def _connected_in_blocks(members: DataFrame, group: str, linker) -> DataFrame:
    """What connects the members of each group, compared block by block: (``node``, ``other``).

    Members have their number of ``n_blocks``; each two blocks are a task's work of their own.
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    dealt = placed.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    pairs = dealt.withColumns({"left": F.least("block", "partner"), "right": F.greatest("block", "partner")})
    compared = pairs.drop("partner", "n_blocks").groupBy(group, "left", "right").applyInArrow(_compare(linker), "node long, other long")
    path = work_dir(members.sparkSession, "connected")
    compared.write.parquet(path)
    return members.sparkSession.read.parquet(path)


def near_copies(documents: DataFrame, threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets share at least
    ``threshold_percent`` of their union; the bands are laid out for 85 and
    more. ``component_id`` is the smallest ``doc_id`` that links lead to,
    directly or over others, and that document is ``kept``.

    A document without words (NULL or empty too) has no shingles and no links.
    One with fewer than three words has one shingle, all of them. A NULL
    ``doc_id`` is no one's link, has no component and is kept. Rows repeated
    with the same ``doc_id`` each count. Further columns are ignored.
    """
    if threshold_percent < THRESHOLD_PERCENT:
        raise ValueError(f"the bands find pairs from {THRESHOLD_PERCENT} percent up")
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    signed_path, set_path = work_dir(spark, "signed"), work_dir(spark, "distinct-sets")
    text_key = F.xxhash64("text").alias("text_key")
    signed = documents.select("doc_id", text_key, F.octet_length("text").alias("n_bytes"), sign("text").alias("signature"))
    signed.select("doc_id", "text_key", "n_bytes", "signature.*").write.parquet(signed_path)
    signed = spark.read.parquet(signed_path)
    (
        signed.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(
            F.min(F.struct("doc_id", "text_key", "n_bytes")).alias("sample"),
            F.first("bands").alias("bands"),
            F.first("low_bits").alias("low_bits"),
        )
        .select("content", "sample.*", "bands", "low_bits", F.monotonically_increasing_id().alias("node"))
        .write.parquet(set_path)
    )
    sets = spark.read.parquet(set_path)

    # Near copies share many bands with the same members; one band of each such group is enough.
    banded = sets.select("node", F.explode("bands").alias("band"))
    members = [F.count("*").alias("members"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("digest")]
    shared = banded.groupBy("band").agg(*members).where("members > 1")
    bands = shared.groupBy("members", "least", "digest").agg(F.min("band").alias("band"))
    bands = bands.select("band", F.ceil(F.col("members") / BLOCK_SIGNATURES).alias("n_blocks"))
    candidates = banded.join(bands, "band").join(sets.select("node", "low_bits"), "node")
    likely = connected_components(_connected_in_blocks(candidates, "band", _similar_signatures(threshold_percent)))

    sized = likely.join(sets.select("node", "doc_id", "text_key", "n_bytes"), "node")
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).alias("n_blocks")
    )
    texts = documents.select("doc_id", text_key, "text")
    with_text = sized.join(blocks, "component").join(texts, ["doc_id", "text_key"]).dropDuplicates(["node"])
    with_text = with_text.select("component", "n_blocks", "node", "text")
    linked = connected_components(_connected_in_blocks(with_text, "component", _similar_sets(threshold_percent)))

    grouped = sets.select("node", "content", "doc_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = grouped.join(named, "component").select("content", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.col("content")).alias("content")
    return (
        signed.select("doc_id", "n_shingles", own)
        .join(component, "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    return near_copies(read_corpus_table(spark, table_dir, "documents"))
