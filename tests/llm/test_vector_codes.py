"""Vector codes against distances computed one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from usagelens.llm import vector_codes
from usagelens.llm.vector_codes import compressed_embeddings, encode_vectors, finite_vectors, fit_codebooks, nearest_entries


def test_nearest_entries_equal_plain_distances():
    random_ = np.random.default_rng(4)
    for spread in (3, 900, 1 << 20):
        numbers = random_.integers(-spread, spread, (1500, 12))
        codebooks = random_.integers(-spread, spread, (3, 7, 4))
        chosen, errors = nearest_entries(numbers, codebooks)
        distance = ((numbers.reshape(-1, 3, 1, 4) - codebooks) ** 2).sum(axis=3)
        assert (chosen == distance.argmin(axis=2)).all() and (errors == distance.min(axis=2)).all()
    with pytest.raises(OverflowError):
        nearest_entries(np.full((1, 12), 1 << 40), codebooks)


def test_codebooks_are_whole_means(spark):
    rows = [(3, [0.5, 0.5, -1.0, 0.0]), (1, [0.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0]), (None, [1.0, 0.9, 1.0, 1.1])]
    vectors = spark.createDataFrame(rows, "id long, v array<float>")
    codebooks = fit_codebooks(vectors, "v", ["id"], parts=2, entries=2, rounds=1, scale=10)
    # (5, 5) is as near to (0, 0) as to (10, 10): the lower entry takes it.
    assert codebooks.tolist() == [[[2, 2], [10, 9]], [[-5, 0], [10, 10]]]
    encoded = {r.id: (r.code, r.error) for r in encode_vectors(vectors, "v", codebooks, scale=10).collect()}
    assert encoded[3] == ([0, 0], 9 + 9 + 25)
    assert encoded[2] == ([1, 1], 1)
    assert fit_codebooks(vectors.limit(0), "v", ["id"]) is None
    with pytest.raises(ValueError):
        fit_codebooks(vectors, "v", ["id"], parts=3)


def test_odd_embeddings_and_labels(spark, tmp_path):
    random_ = random.Random(2)
    bad = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [-float("inf")] + [0.0] * 7, [0.0] * 4, []]
    rows = [(i, [random_.gauss(0, 1) for _ in range(8)], [None, 1, 2][i % 3], "x") for i in range(300)]
    rows += [(1000 + i, vector, 1, "x") for i, vector in enumerate(bad)] + [rows[5]]
    schema = "vec_id long, embedding array<float>, label int, code string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "some" / "embeddings.parquet"))
    got = compressed_embeddings(spark, str(tmp_path / "some")).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(300), 5])
    assert {len(r.code) for r in got} == {2 * vector_codes.PARTS}
    for label in (0, 1, 2):
        same = [r for r in got if r.vec_id % 3 == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert compressed_embeddings(spark, str(tmp_path / "none")).count() == 0
    assert finite_vectors(spark.createDataFrame(rows[-3:], schema), "embedding").count() == 3
