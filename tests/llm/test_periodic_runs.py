"""Periodic runs against a search that tries every period, and collapsed texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import periodic_runs
from usagelens.llm.periodic_runs import collapse_runs, find_runs, run_digests


def every_run(words):
    """All runs by trying each period at each place; the shortest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return found


def repeating_words(random_, goal):
    words = []
    while len(words) < goal:
        unit = random_.choices("ab" if random_.random() < 0.5 else "abcdefgh", k=random_.randint(1, 60))
        words += (unit * 7)[: random_.randint(1, 6 * len(unit))]
    return words


@pytest.mark.parametrize("seed", range(25))
def test_runs_equal_those_of_a_search_over_all_periods(seed):
    random_ = random.Random(seed)
    texts = [repeating_words(random_, random_.choice([0, 5, 30, 200, 1200])) for _ in range(random_.randint(1, 5))]
    numbers = np.array([ord(word) for text in texts for word in text], np.int64)
    wanted, at = {}, 0
    for text in texts:
        wanted |= {(at + start, at + end): period for (start, end), period in every_run(text).items()}
        at += len(text)
    assert find_runs(numbers, np.array([len(text) for text in texts])) == wanted


def test_transform_gives_exact_products():
    values = np.random.default_rng(1).integers(0, int(periodic_runs.PRIME), (32, 3)).astype(np.uint64)
    assert (periodic_runs.transform_back(periodic_runs.transform(values)) == values).all()


def test_texts_keep_one_period_of_each_run(spark):
    tail = " ".join(f"w{i}" for i in range(50))
    long_text = "spam " * 200_000 + tail
    rows = [
        (1, "  one two\tthree\n" + "x y " * 12 + "end", "clash"),
        (2, None, None),
        (3, "", None),
        (4, " \t ", None),
        (5, "a " * 23, None),
        (6, "a " * 24, None),
        (6, "a " * 24, None),
        (7, long_text, None),
        (8, "Été été " * 9, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = documents.select("doc_id", collapse_runs("text").alias("found")).select("doc_id", "found.*").collect()
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.text) for r in got]
    assert sorted(found[:7]) == [
        (1, [(3, 24, 2)], "one two three x y end"),
        (2, [], ""),
        (3, [], ""),
        (4, [], ""),
        (5, [], " ".join("a" * 23)),
        (6, [(0, 24, 1)], "a"),
        (6, [(0, 24, 1)], "a"),
    ]
    assert found[7] == (7, [(0, 200_000, 1)], "spam " + tail)
    assert found[8][1] == []
    assert run_digests(documents.limit(0)).count() == 0


def test_the_run_with_most_periods_is_named(spark):
    text = " ".join(["a b"] * 13 + ["-"] + ["c"] * 24 + ["+"] + ["d"] * 24)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 27, 24, 1, 24000)
    listed = spark.range(1).select(F.sha2(F.lit("0,26,2\n27,24,1\n52,24,1\n"), 256)).first()[0]
    assert row.runs_sha256 == listed
