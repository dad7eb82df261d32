"""Training token files: token ids in document order under a canonical Huffman code.

Writing takes two steps. Documents are sorted by id over all partitions and
encoded once, and their ids are stored; the ids' global counts then give code
words of limited length, and the stored ids are packed into blocks. A block
holds whole documents and the bit offset of every 256th token, so a reader can
start anywhere and decodes many stretches of a block side by side by table.

A folder of token files has two Parquet datasets: ``code`` (token id and code
length, from which the canonical code follows) and ``blocks``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.text import NOT_SPACE, read_corpus_table, text_chunks
from usagelens.sources.tables import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LONGEST_CODE = 20
BLOCK_TOKENS = 1 << 19
CHECKPOINT_TOKENS = 256
REMEMBERED_BYTES = 48 << 20
JOINED_UNITS = 64
ENCODED_BYTES = 1 << 23

# Kinds of bytes that a text is cut by. Wide spaces are the blanks outside ASCII.
IS_SPACE = ~NOT_SPACE
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
IS_SIGN = NOT_SPACE & ~IS_LETTER
IS_SIGN[128:] = False
WIDE_SPACE = re.compile(b"|".join(chr(i).encode() for i in range(128, 0x3001) if chr(i).isspace()))


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the units of texts start: stretches whose tokens depend on nothing around them.

    A unit starts with each text, with blanks after a word, with the last of
    several blanks before a word, and with an ASCII sign after an ASCII letter.
    """
    space = IS_SPACE[data]
    for found in WIDE_SPACE.finditer(data):
        space[found.start() : found.end()] = True
    last_blank = IS_SPACE[data[:-1]] & ~space[1:]
    edges = offsets[1:-1]
    last_blank[edges[(edges > 0) & (edges < len(data))] - 1] = False  # the word after it belongs to another text
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1] | IS_LETTER[data[:-1]] & IS_SIGN[data[1:]]
    starts[: len(last_blank)] |= last_blank
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class UnitEncoder:
    """Encodes texts by their distinct units, each of which is encoded once while it is remembered."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # the vocabulary writes each byte as one character
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Known units, and the ids of unit i: ``ids[bounds[i]:bounds[i + 1]]``."""
        self.units, self.ids, self.bounds = pa.array([], pa.large_binary()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start; text i is data[offsets[i]:offsets[i + 1]]."""
        starts = unit_starts(data, offsets)
        borders = np.append(starts, len(data))
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(data)]).dictionary_encode()
        if self.units.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        known = pc.index_in(units.dictionary, value_set=self.units)
        numbers = pc.fill_null(known, -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self.units) + np.arange(len(new))
        self.learn(units.dictionary.take(pa.array(new)))
        numbers = numbers[units.indices.to_numpy()]
        counts = np.diff(self.bounds)[numbers]
        ends = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(self.bounds[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]

    def learn(self, new: pa.Array) -> None:
        """Encode units many at a time, each with a line end after it, which is a token of its own."""
        texts, ids = new.cast(pa.large_string()).to_pylist(), []
        for at in range(0, len(texts), JOINED_UNITS):
            part = texts[at : at + JOINED_UNITS]
            if any(text[-1].isspace() or text[1:2].isspace() for text in part):  # these would merge with a line end
                for text in part:
                    ids += self.tokenizer.encode(text, add_special_tokens=False).ids + self.line_end
            else:
                ids += self.tokenizer.encode("\n".join(part) + "\n", add_special_tokens=False).ids
        ids = np.array(ids, "<u4")
        line_ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(pc.binary_length(new).to_numpy() + 1))
        counts = np.diff(line_ends, prepend=-1) - 1
        self.units = pa.concat_arrays([self.units, new])
        self.ids = np.append(self.ids, np.delete(ids, line_ends))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(counts))


@lru_cache(maxsize=1)
def unit_encoder(tokenizer_json: str) -> UnitEncoder:
    """One per Python worker, so that later tasks know the units of earlier ones."""
    return UnitEncoder(tokenizer_json)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    longest = max(longest, int(len(order) - 1).bit_length())
    weights = counts[order].astype(np.int64)
    level, leaves = weights, [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        leaves.append(by_weight < len(order))
    taken = 2 * len(order) - 2
    for leaf in reversed(leaves):
        chosen = int(leaf[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class CanonicalCode:
    """Code words in order of length, then id; their lengths say it all."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.int64(1) << (self.longest - self.lengths[order])  # table entries under each code word
        starts = np.cumsum(room) - room
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = starts >> (self.longest - self.lengths[order])
        self.table = np.repeat(order, room)
        self.table = np.append(self.table, np.zeros((1 << self.longest) - len(self.table), np.int64))

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the offset of every 256th one."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, within = starts >> 5, starts & 31
        bits = self.words[ids] << (64 - lengths - within).astype(np.uint64)
        packed = np.zeros(int(ends[-1] >> 5) + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            both = np.bitwise_or.reduceat(bits, firsts)
            packed[word[firsts]] |= both >> np.uint64(32)
            packed[word[firsts] + 1] |= both & np.uint64(0xFFFFFFFF)
        return packed.astype(">u4").tobytes(), starts[::CHECKPOINT_TOKENS]

    def unpack(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ids again; all stretches between two offsets are decoded side by side."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
        ids = np.zeros((len(offsets), CHECKPOINT_TOKENS), "<u4")
        at = np.array(offsets, np.int64)
        end = len(data) - 5
        for step in range(min(count, CHECKPOINT_TOKENS)):
            byte = np.minimum(at >> 3, end)
            window = data[byte] << 32 | data[byte + 1] << 24 | data[byte + 2] << 16 | data[byte + 3] << 8 | data[byte + 4]
            found = self.table[window >> (40 - self.longest - (at & 7)) & ((1 << self.longest) - 1)]
            ids[:, step] = found
            at += self.lengths[found]
        return ids.ravel()[:count]


def _encode_sorted(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each document of a sorted partition, and the tokens of the partition before it."""
        encoder, part, before = unit_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text"), ENCODED_BYTES):
                found, bounds = encoder.encode(data, offsets)
                found, bounds = found.tobytes(), (4 * bounds).tolist()
                ids = [found[a:b] + end for a, b in zip(bounds, bounds[1:])]
                starts = before + np.cumsum([0, *[len(x) // 4 for x in ids]])
                before = int(starts[-1])
                yield pa.record_batch(
                    [batch.column("doc_id")[first:last], pa.array([part] * len(ids), pa.int32()), pa.array(starts[:-1]), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "start", "ids"],
                )

    return encode


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
        if len(found) > len(counts):
            counts, found = found, counts
        counts[: len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["token_id", "uses"])


def _pack_blocks(lengths: np.ndarray, part_starts: dict[int, int]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of consecutive documents of one part."""
        code = CanonicalCode(lengths)
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            doc_ids, parts, starts, ids = zip(*held)
            bits, offsets = code.pack(np.frombuffer(b"".join(ids), "<u4"))
            row = [part_starts[parts[0]] + starts[0], list(doc_ids), [len(x) // 4 for x in ids], offsets.tolist(), bits]
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names=["start", "doc_ids", "n_tokens", "bit_offsets", "bits"])

        size = 0
        for batch in batches:
            kinds = [pa.int64(), pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (size >= BLOCK_TOKENS or row[1] != held[-1][1] or row[2] != held[-1][2] + len(held[-1][3]) // 4):
                    yield block()
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 4
        if held:
            yield block()

    return pack


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write the token ids of all ``documents`` to ``path``, in ascending order of ``doc_id``.

    Each document ends with ``end_id``. NULL counts as the empty text, which
    has the end id alone. A NULL ``doc_id`` comes first, repeated ids stand
    side by side. Further columns are ignored.
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    encoded_path = work_dir(spark, "token-ids")
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode_sorted(tokenizer_json, end_id), f"doc_id {id_type}, part int, start long, ids binary")
        .write.option("compression", "zstd")
        .parquet(encoded_path)
    )
    encoded = spark.read.parquet(encoded_path)
    # one row per id of the vocabulary, and one per partition
    counts = encoded.select("ids").mapInArrow(_count_ids, "token_id long, uses long").groupBy("token_id").agg(F.sum("uses")).toPandas()
    totals = encoded.groupBy("part").agg(F.max(F.col("start") + F.length("ids") / 4).cast("long").alias("total")).orderBy("part").toPandas()
    uses = np.zeros(int(counts["token_id"].max()) + 1 if len(counts) else 1, np.int64)
    uses[counts["token_id"]] = counts.iloc[:, 1]
    lengths = code_lengths(uses)
    starts = dict(zip(totals["part"].tolist(), (totals["total"].cumsum() - totals["total"]).tolist()))
    used = np.flatnonzero(lengths)
    code = pa.table({"token_id": used, "length": lengths[used].astype(np.int64)})
    spark.createDataFrame(code.to_pandas(), "token_id long, length long").coalesce(1).write.parquet(os.path.join(path, "code"))
    (
        encoded.mapInArrow(_pack_blocks(lengths, starts), f"start long, doc_ids array<{id_type}>, n_tokens array<long>, bit_offsets array<long>, bits binary")
        .write.option("compression", "uncompressed")
        .parquet(os.path.join(path, "blocks"))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it) and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(os.path.join(path, "code")).toPandas()  # at most the vocabulary
    lengths = np.zeros(int(code["token_id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["token_id"]] = code["length"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = CanonicalCode(lengths)
        for batch in batches:
            for at in range(batch.num_rows):
                start, doc_ids, n_tokens, offsets, bits = (batch.column(name)[at] for name in ("start", "doc_ids", "n_tokens", "bit_offsets", "bits"))
                ends = np.cumsum(n_tokens.values.to_numpy())
                ids = table.unpack(bits.as_py(), offsets.values.to_numpy(), int(ends[-1])).tobytes()
                starts = np.append(0, ends[:-1])
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([doc_ids.values, pa.array(starts + start.as_py()), pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"])

    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(unpack, f"doc_id {id_type}, start long, ids binary")


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's JSON; its folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def stored_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write token files of all documents and report what they hold for each."""
    path = work_dir(spark, "token-files")
    write_token_files(read_corpus_table(spark, table_dir, "documents"), path, read_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
