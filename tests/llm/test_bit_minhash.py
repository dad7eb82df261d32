"""Groups of near copies against shingle sets compared pair by pair."""

from __future__ import annotations

import random

import numpy as np

from usagelens.llm import bit_minhash, components
from usagelens.llm.bit_minhash import equal_values, fewest_equal, near_copies, pack_low_bits


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def smallest_reachable(rows):
    """doc_id to the smallest doc_id that links lead to."""
    sets = [(key, shingles(text)) for key, text in rows]
    reach = {key: key for key, _ in rows}
    for one, own in sets:
        for other, its in sets:
            if own and its and 100 * len(own & its) >= 85 * len(own | its):
                low, high = sorted((reach[one], reach[other]))
                reach = {key: low if least == high else least for key, least in reach.items()}
    return reach


def edited(random_, words, edits):
    words = list(words)
    for _ in range(edits):
        words[random_.randrange(len(words))] = f"e{random_.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    # Small blocks, so that groups are compared over several of them.
    monkeypatch.setattr(bit_minhash, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(bit_minhash, "BLOCK_TEXTS", 8)
    random_ = random.Random(5)
    texts = []
    for size in (40, 70, 200):
        base = [f"w{random_.randrange(5000)}" for _ in range(size)]
        texts += [edited(random_, base, random_.randint(0, size // 25)) for _ in range(30)]
    texts += ["Too short", "too SHORT", "one", "", None, " \t", texts[0], texts[0].upper(), "word " * 50_000, "word " * 9]
    random_.shuffle(texts)
    rows = list(enumerate(texts, start=10))
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string").repartition(6)
    got = near_copies(documents).collect()
    wanted = smallest_reachable(rows)
    assert {r.doc_id: r.component_id for r in got} == wanted
    assert {r.doc_id: r.n_shingles for r in got} == {key: len(shingles(text)) for key, text in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in near_copies(documents).collect()]
    assert sorted(got, key=str) == sorted([(None, 5, None, True), (4, 5, 4, True), (4, 5, 4, True), (9, 5, 4, False), (None, 0, None, True)], key=str)
    assert near_copies(documents.limit(0)).count() == 0


def test_low_bits_estimate_the_similarity():
    random_ = np.random.default_rng(3)
    one = random_.integers(0, 1 << 32, 400, np.uint32)
    other = np.where(random_.random(400) < 0.85, one, random_.integers(0, 1 << 32, 400, np.uint32)).astype(np.uint32)
    kept = slice(bit_minhash.KEPT_VALUES)
    exact = ((one[kept] & 3) == (other[kept] & 3)).sum()
    assert equal_values(pack_low_bits(one), np.array([pack_low_bits(other), pack_low_bits(one)])).tolist() == [exact, 384]
    assert fewest_equal(0.85) <= exact
    assert fewest_equal(0.5) < fewest_equal(0.85) < 0.9 * 384


def test_components_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_EDGES", 20)
    random_ = random.Random(6)
    edges = [(7, random_.randrange(900)) for _ in range(150)] + [(random_.randrange(900), random_.randrange(900)) for _ in range(200)]
    reach = {node: node for edge in edges for node in edge}
    for one, other in edges:
        low, high = sorted((reach[one], reach[other]))
        reach = {node: low if least == high else least for node, least in reach.items()}
    linked = {node for one, other in edges if one != other for node in (one, other)}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {node: reach[node] for node in linked} and len(got) == len(linked)
