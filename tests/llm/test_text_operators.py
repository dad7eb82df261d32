"""Round trips and brute-force comparisons of the text operators.

All texts are made up for the tests: short nonsense, repeated passages and odd
rows (NULL and empty texts, repeated rows, clashing columns).
"""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from usagelens.llm import byte_bpe, token_counts, token_files
from usagelens.llm.components import connected_components
from usagelens.llm.content_sort import exact_duplicates
from usagelens.llm.decontamination import find_benchmark_passages
from usagelens.llm.line_dedup import remove_repeated_lines
from usagelens.llm.ngram_join import fewest_matches, similar_documents
from usagelens.llm.text import text_chunks

DOCUMENTS = "doc_id long, text string"
PIECES = ["a", "b", " ", "  ", "\n", "\x1c", "'s", "'", "!", "é", "日本", "7", "word", "😀"]


def words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def random_text(random_: random.Random, longest: int) -> str:
    return "".join(random_.choice(PIECES) for _ in range(random_.randint(0, longest)))


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.load_encoding(byte_bpe.read_ranks())


@pytest.mark.parametrize("leaf_chars", [4, 32])
def test_tree_encoding_equals_direct_encoding(encoding, leaf_chars):
    random_, tree = random.Random(leaf_chars), byte_bpe.TreeEncoder(encoding, leaf_chars)
    for text in ["", "x" * 500, " " * 300, *(random_text(random_, 90) for _ in range(800))]:
        ids = tree.encode(text)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_counts_follow_any_edits(encoding, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 5)
    random_ = random.Random(2)
    for _ in range(500):
        tree = token_counts.TokenTree(random_text(random_, 60), lambda part: len(encoding.encode_ordinary(part)))
        for _ in range(4):
            start = random_.randint(0, len(tree.text))
            tree.edit(start, min(len(tree.text), start + random_.choice([0, 1, 9])), random_text(random_, 8))
            assert tree.n_tokens == len(encoding.encode_ordinary(tree.text))


def test_encoded_columns_handle_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "one two", None)], "doc_id long, text string, token_ids string")
    got = byte_bpe.encode_documents(rows, byte_bpe.read_ranks()).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in got] == [b"", b"", b"one two"]
    counted = token_counts.count_with_edits(rows, token_counts.email_edits, byte_bpe.read_ranks())
    assert sorted(r.n_tokens for r in counted.select("token_counts.*").collect())[:2] == [0, 0]


def test_an_edit_encodes_only_what_it_touches(encoding):
    text = words(0, 3000)
    tree = token_counts.TokenTree(text, lambda part: len(encoding.encode_ordinary(part)))
    tree.chars_encoded = 0
    tree.edit(5000, 5003, "new")
    assert 0 < tree.chars_encoded < 2000


def test_later_edits_start_from_the_leaves(spark, encoding):
    # The addresses are made up for the test.
    rows = [(1, f"{words(0, 900)} ann@example.org {words(0, 900)}"), (2, None), (3, "bob@example.org")]
    ranks = byte_bpe.read_ranks()
    first = token_counts.count_with_edits(spark.createDataFrame(rows, DOCUMENTS), token_counts.email_edits, ranks)
    held = first.selectExpr("doc_id", "token_counts.text_after text", "token_counts.leaves_after leaves").collect()
    for row in held:
        tree = token_counts.TokenTree(row.text, lambda part: len(encoding.encode_ordinary(part)), row.leaves)
        assert tree.chars_encoded == 0 or not row.text
        tree.edit(0, min(1, len(row.text)), "new")
        assert tree.chars_encoded < 2000 and tree.n_tokens == len(encoding.encode_ordinary(tree.text))
    # Made-up counts show that the column is used; leaves of another text are not.
    again = spark.createDataFrame([(1, "one two", [7, 50]), (2, "one two", [6, 50]), (3, "one two", None)], f"{DOCUMENTS}, leaves array<int>")
    counted = token_counts.count_with_edits(again, token_counts.email_edits, ranks, leaves="leaves").orderBy("doc_id")
    assert [r.n_tokens for r in counted.select("token_counts.n_tokens").collect()] == [50, 2, 2]


def test_token_files_hold_every_id_in_document_order(spark, tmp_path):
    random_ = random.Random(5)
    texts = {i: random_text(random_, 3000 if i % 50 == 0 else 40) for i in range(300)} | {300: None, 301: ""}
    shuffled = list(texts.items())
    random_.shuffle(shuffled)
    path = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame(shuffled, DOCUMENTS), path, token_files.read_tokenizer())
    stored = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    tokenizer, before = Tokenizer.from_str(token_files.read_tokenizer()), 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert stored[doc_id].start == before
        assert zlib.crc32(stored[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_each_unit_of_a_text_is_encoded_once():
    random_, pieces = random.Random(6), [*PIECES, "\u3000", "\xa0", "\t", "x,", "<|endoftext|>"]
    texts = ["".join(random_.choice(pieces) for _ in range(random_.randint(0, 12))) for _ in range(3000)]
    encoder, tokenizer = token_files.UnitEncoder(token_files.read_tokenizer()), Tokenizer.from_str(token_files.read_tokenizer())
    tokenizer.encode_special_tokens = True
    known = []
    for chunk_bytes in (2000, 1 << 20):
        for first, last, data, offsets in text_chunks(pa.array(texts), chunk_bytes):
            ids, bounds = encoder.encode(data, offsets)
            for text, start, end in zip(texts[first:last], bounds, bounds[1:]):
                assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        known.append(len(encoder.units))
    assert known[0] == known[1] == len(set(encoder.units.to_pylist()))
    encoder.encode(*next(text_chunks(pa.array(["new new, new! new"])))[2:])
    assert encoder.units.to_pylist()[known[1] :] == [b"new", b" new"]  # the signs are known


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**i for i in range(30))])
    lengths = token_files.code_lengths(counts, 8).astype(float)
    assert lengths[0] == 0 and lengths.max() == 8
    assert (2.0 ** -lengths[1:]).sum() == 1
    assert token_files.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_equal_texts_across_partitions_form_one_group(spark):
    rows = [(i, "same") for i in range(500)] + [(500, None), (501, ""), (502, "other")]
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumn("keep_id", F.lit("clash"))
    got = {r.doc_id: r for r in exact_duplicates(frame).collect()}
    assert {(got[i].keep_id, got[i].group_size) for i in range(500)} == {(499, 500)}
    assert [i for i, r in got.items() if r.kept and i < 500] == [499]
    assert got[500].keep_id == 501 and got[502].group_size == 1
    assert exact_duplicates(frame, keep_largest=False).where("kept").agg(F.min("doc_id")).first()[0] == 0


def test_benchmark_windows_are_found_wherever_they_stand(spark):
    items = spark.createDataFrame([(1, words(0, 14)), (2, "Tiny ITEM"), (3, None), (None, words(50, 10)), (1, words(0, 14))], "item_id long, text string")
    documents = spark.createDataFrame(
        [
            (1, f"x y {words(2, 11).upper()} z"),
            (2, words(0, 9)),
            (3, "a tiny, item b tiny item"),
            (4, None),
            (5, words(50, 10)),
            (6, f"{words(0, 5)} x {words(5, 9)}"),
        ],
        DOCUMENTS,
    )
    found = find_benchmark_passages(documents, items)
    got = {r.doc_id: (list(r.spans), list(r["items"])) for r in found.select("doc_id", "benchmark_hits.*").collect()}
    assert got == {1: ([2, 13], ["1"]), 2: ([], []), 3: ([1, 3, 4, 6], ["2"]), 4: ([], []), 5: ([0, 10], []), 6: ([], [])}


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    random_ = random.Random(12)

    def text(count: int) -> str:
        return " ".join(random_.choice(["a", "B", "é", "7", "x-y", "c,"]) for _ in range(count))

    items = [(i, text(random_.choice([0, 3, 7, 10, 12, 40]))) for i in range(25)]
    rows = [(i, random_.choice([text(60), text(9) + " " + random_.choice(items)[1] + " ! " + text(5)])) for i in range(60)]
    rows += [(60, None), (61, ""), (0, rows[0][1]), (62, "word " * 100_000 + items[-1][1])]

    def split(passage: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (passage or "").replace("B", "b"))

    def hits(passage: str | None) -> tuple:
        found, hit, ids = split(passage), set(), set()
        for item, wanted in items:
            wanted = split(wanted)
            length = min(10, len(wanted))
            windows = {tuple(wanted[k : k + length]) for k in range(len(wanted) - length + 1)} if length else set()
            for at in range(len(found) - length + 1):
                if tuple(found[at : at + length]) in windows:
                    hit.update(range(at, at + length))
                    ids.add(str(item))
        return len(found), hit, sorted(ids)

    documents = spark.createDataFrame([(*row, "clash", "x") for row in rows], "doc_id long, text string, benchmark_hits string, words string")
    got = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = [
        (r.doc_id, r.benchmark_hits.n_words, {at for a, b in zip(r.benchmark_hits.spans[::2], r.benchmark_hits.spans[1::2]) for at in range(a, b)}, r.benchmark_hits["items"])
        for r in got
    ]
    assert sorted(found, key=str) == sorted([(key, *hits(passage)) for key, passage in rows], key=str)


def test_later_copies_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (4, None), (5, "p\nq\np\nq\np\nq"), (6, "\n\n\n\n")]
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumn("n_lines", F.lit("clash"))
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "p\nq", 6: "\n\n\n\n"}


def test_later_copies_of_short_texts_go(spark):
    line = words(0, 60)
    rows = [(1, line), (2, line), (3, f"{line}\nb"), (4, f"{line}\nb"), (5, f"x\n{line}\ny"), (6, " "), (7, " "), (8, line), (8, "other\nown\nlines")]
    got = [tuple(r) for r in remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).orderBy("doc_id", "n_lines").collect()]
    changed = {1: ("", 1, [0]), 3: ("", 2, [0, 1]), 7: ("", 1, [0])}
    assert got == [(i, *changed.get(k, (text, text.count("\n") + 1, []))) for k, (i, text) in enumerate(rows)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_similar_texts_equal_brute_force(spark):
    random_ = random.Random(9)
    base = [f"t{random_.randint(0, 10**6)}" for _ in range(120)]
    texts = {i: " ".join(f"u{i}_{k}" for k in range(60)) for i in range(100, 130)}
    for i in range(40):  # each differs from the base in up to three places
        copy = list(base)
        for _ in range(random_.randint(0, 3)):
            copy[random_.randrange(120)] = f"n{random_.randint(0, 10**6)}"
        texts[i] = " ".join(copy)
    texts |= {200: None, 201: "", 202: "two words", 203: "Two, words"}

    def shingles(text):
        parts = (text or "").lower().replace(",", "").split()
        return {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    links = {i: [j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    for block_texts in (256, 8):
        rows = similar_documents(spark.createDataFrame(list(texts.items()), DOCUMENTS), block_texts=block_texts).collect()
        assert {r.doc_id: r.n_links for r in rows} == {i: len(found) for i, found in links.items()}
        classes = {r.doc_id: r.class_id for r in rows}
        assert all(classes[i] == classes[j] for i in links for j in links[i])
        assert classes[203] == 202 and classes[201] == 201 and classes[110] == 110


def test_pruning_keeps_pairs_at_the_threshold():
    assert fewest_matches(32) < 0.8 * 32 - 8
    assert fewest_matches(128) < 0.8 * 128 - 15


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert exact_duplicates(empty).count() == 0
    assert remove_repeated_lines(empty).count() == 0
    assert similar_documents(empty).count() == 0
    assert find_benchmark_passages(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "empty"), token_files.read_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_texts_stay_where_no_language_is_labelled(spark, tmp_path):
    rows = [(1, "A clean text.", None), (2, None, "en"), (3, "12 + 3", None), (4, "", None), (5, "日本", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, frame, str(tmp_path))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
