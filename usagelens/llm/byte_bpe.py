"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut in halves until the parts are short, the parts are encoded, and
neighbours are joined on the way up. Where a blank follows a non-blank
character, a match of the split pattern always ends, so the tokens on the two
sides never depend on each other and the parts just line up. A cut elsewhere
(inside a very long word or run of blanks) is joined by re-encoding a window
around it that grows until both its ends lie on such sure borders; the tokens
outside the window are then final. Decoding concatenates the bytes of the
tokens up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.text import read_corpus_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 2048
LEAF_TOKENS = 8192

# Blanks as the split pattern sees them: Python's, without the four separators U+001C to U+001F.
BLANK = r"[^\S\x1c-\x1f]"
SURE_BORDER = re.compile(rf"(?<!{BLANK})(?<=[\s\S])(?={BLANK})")

# A piece of encoded text: start and end character, token ids.
Piece = tuple[int, int, np.ndarray]


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file (a base64 token and its rank per line); its folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def is_sure_border(text: str, at: int) -> bool:
    """Whether a match of the split pattern ends at ``at`` whatever stands around it."""
    return SURE_BORDER.match(text, at) is not None


class TreeEncoder:
    """Encodes and decodes one text by halves."""

    def __init__(self, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS):
        self.encoding = encoding
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        pieces = self._encode_part(text, 0, len(text))
        return np.concatenate([ids for _, _, ids in pieces])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_part(self, text: str, start: int, end: int) -> list[Piece]:
        if end - start <= self.leaf_chars:
            return [self._piece(text, start, end)]
        middle = (start + end) // 2
        border = SURE_BORDER.search(text, middle, middle + self.leaf_chars // 4)
        middle = border.start() if border else middle
        return self._join(text, self._encode_part(text, start, middle), self._encode_part(text, middle, end))

    def _join(self, text: str, left: list[Piece], right: list[Piece]) -> list[Piece]:
        """Both sides in line; pieces next to an unsure cut are encoded again together.

        The window may reach the end of a side that is itself an unsure cut;
        the join one level up then takes it in.
        """
        begin = end = right[0][0]
        if is_sure_border(text, begin):
            return left + right
        while left and not is_sure_border(text, begin):
            begin = left.pop()[0]
        while right and not is_sure_border(text, end):
            end = right.pop(0)[1]
        return left + [self._piece(text, begin, end)] + right

    def _piece(self, text: str, start: int, end: int) -> Piece:
        return start, end, np.array(self.encoding.encode_ordinary(text[start:end]), np.int32)


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of whole texts; NULL counts as the empty text, which has none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = TreeEncoder(load_encoding(ranks))
        ids = [encoder.encode(value.as_py() or "") for value in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

    return token_ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; NULL stays NULL."""

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        encoder = TreeEncoder(load_encoding(ranks))
        return pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return token_bytes(ids)


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents`` with their ``token_ids`` and the ``decoded`` bytes of those.

    One row per row of the input, repeated ones too; further columns pass
    through, and columns of these two names are replaced.
    """
    return documents.withColumn("token_ids", encode("text", ranks)).withColumn("decoded", decode("token_ids", ranks))


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    documents = read_corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
