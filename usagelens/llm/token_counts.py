"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree: its leaves are stretches of text of a few
hundred characters that begin and end where a match of the split pattern
surely ends, and every node holds the characters and tokens below it. An edit
encodes only the leaves it touches, and a neighbour whose border the edit has
made unsure, then updates the sums above them. The leaves are returned with the
counts, so that later edits start from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.byte_bpe import SURE_BORDER, is_sure_border, load_encoding, read_ranks
from usagelens.llm.text import read_corpus_table

LEAF_CHARS = 256
LONGEST_LEAF = 16  # times LEAF_CHARS, from which an edited leaf is cut anew

# E-mail addresses, the part before the sign and a domain with a dot.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
EMAIL_MARK = "[email]"

COUNTS = "struct<n_tokens:bigint,n_edits:bigint,n_tokens_after:bigint,chars_encoded_again:bigint,text_after:string,leaves_after:array<int>>"
_COUNTS_ARROW = pa.struct(
    [(name, pa.int64()) for name in ("n_tokens", "n_edits", "n_tokens_after", "chars_encoded_again")]
    + [("text_after", pa.string()), ("leaves_after", pa.list_(pa.int32()))]
)

# Replace the characters from start to end by a text.
Edit = tuple[int, int, str]


class TokenTree:
    """The text of one document with a segment tree of its character and token counts.

    ``leaves`` of an earlier tree of the same text save encoding it; those that
    do not add up to the text's length are not used.
    """

    def __init__(self, text: str, count: Callable[[str], int], leaves: list[int] | None = None):
        self.text, self.count, self.chars_encoded = text, count, 0
        if leaves and sum(leaves[::2]) == len(text):
            self._build(list(zip(leaves[::2], leaves[1::2])))
        else:
            self._build([self._leaf(part) for part in self._cut(text)])

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def leaves(self) -> list[int]:
        """Characters and tokens of each leaf that has any, as one flat list."""
        return [n for leaf in zip(self.chars[self.width :], self.tokens[self.width :]) if leaf[0] for n in leaf]

    def edit(self, start: int, end: int, replacement: str) -> None:
        first, begin = self._find(start)
        last, last_begin = self._find(max(start, end - 1))
        finish = last_begin + self.chars[self.width + last]
        self.text = self.text[:start] + replacement + self.text[end:]
        finish += len(replacement) - (end - start)
        while begin > 0 and not is_sure_border(self.text, begin):
            first -= 1
            begin -= self.chars[self.width + first]
        while finish < len(self.text) and not is_sure_border(self.text, finish):
            last += 1
            finish += self.chars[self.width + last]
        region = self.text[begin:finish]
        if len(region) > LONGEST_LEAF * LEAF_CHARS:
            leaves = list(zip(self.chars[self.width :], self.tokens[self.width :]))
            self._build(leaves[:first] + [self._leaf(part) for part in self._cut(region)] + leaves[last + 1 :])
            return
        self._set(first, *self._leaf(region))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)

    def _leaf(self, part: str) -> tuple[int, int]:
        self.chars_encoded += len(part)
        return len(part), self.count(part)

    @staticmethod
    def _cut(text: str) -> list[str]:
        parts, start = [], 0
        while border := SURE_BORDER.search(text, start + LEAF_CHARS):
            parts.append(text[start : border.start()])
            start = border.start()
        return [*parts, text[start:]]

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        self.width = 1 << (len(leaves) - 1).bit_length()
        leaves = leaves + [(0, 0)] * (self.width - len(leaves))
        self.chars = [0] * self.width + [chars for chars, _ in leaves]
        self.tokens = [0] * self.width + [tokens for _, tokens in leaves]
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and where it begins; the last one at the text's end."""
        at = min(at, max(0, self.chars[1] - 1))
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at >= begin + self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node - self.width, begin


def email_edits(text: str) -> list[Edit]:
    """Replace every e-mail address by a mark."""
    return [(match.start(), match.end(), EMAIL_MARK) for match in EMAIL.finditer(text)]


def count_with_edits(
    documents: DataFrame, edits: Callable[[str], list[Edit]], ranks: bytes, leaves: str | None = None
) -> DataFrame:
    """``documents`` with ``token_counts``: tokens before and after its edits, and the edited text.

    ``edits`` names the changes to a text as (start, end, replacement), in
    characters of the text as it was; they may not overlap.

    For further edits, pass ``text_after`` as ``text`` and name the column that
    holds ``leaves_after`` as ``leaves``: only what the edits touch is encoded.
    Rows where it is NULL are encoded whole.

    NULL counts as the empty text, which has no tokens. One row per row of the
    input, repeated ones too; further columns pass through, and a column named
    ``token_counts`` is replaced.
    """

    @F.arrow_udf(COUNTS)
    def counts(texts: pa.Array, held: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        out = []
        for value, known in zip(texts, held):
            tree = TokenTree(value.as_py() or "", lambda part: len(encoding.encode_ordinary(part)), known.as_py())
            before, tree.chars_encoded = tree.n_tokens, 0
            changes = sorted(edits(tree.text), reverse=True)  # from the end, so that positions stay right
            for change in changes:
                tree.edit(*change)
            out.append((before, len(changes), tree.n_tokens, tree.chars_encoded, tree.text, tree.leaves))
        return pa.array([dict(zip(_COUNTS_ARROW.names, row)) for row in out], _COUNTS_ARROW)

    known = F.col(leaves) if leaves else F.lit(None).cast("array<int>")
    return documents.withColumn("token_counts", counts("text", known))


def tokens_after_redaction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token count of every document before and after its e-mail addresses are masked."""
    documents = read_corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    counted = count_with_edits(documents, email_edits, read_ranks())
    return counted.select("doc_id", "token_counts.*").drop("text_after", "leaves_after")
