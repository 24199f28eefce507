"""Whitening against numpy on small made-up vectors, odd rows included."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from sparkworks.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, n int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(6)
    turned = rng.normal(size=(300, 5)) * [5, 3, 1, 0.5, 0.2] @ np.linalg.qr(rng.normal(size=(5, 5)))[0] + [0, 9, -50, 0, 1]
    return [(i % 290, row.tolist(), 1) for i, row in enumerate(turned)]


def test_whitened_vectors_match_numpy(spark, vectors):
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 5, 1), (903, [float("inf")] * 5, 1), (904, [], 1)]
    short = [(905, [1.0, 2.0], 1), (906, [1.0, 4.0], 1), (None, [1.0, 6.0], None)]
    whitened = whitening.whiten(spark.createDataFrame(vectors + odd + short, SCHEMA), components=3)
    got = whitened.collect()
    assert len(got) == len(vectors) + len(short)
    rows = sorted((r for r in got if r.n == 300), key=lambda r: (r.vec_id, r.deviation))
    x = np.floor(1024 * np.array([v for _, v, _ in vectors])) + 100_000
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    order = sorted(range(300), key=lambda i: (vectors[i][0], exact[i]))
    assert [(r.vec_id, int(r.deviation)) for r in rows] == [(vectors[i][0], exact[i]) for i in order]
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ axes[:, :-4:-1] / np.sqrt(variance[:-4:-1]))[order]
    found = np.array([r.whitened for r in rows])
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(rows[0].explained, variance[:-4:-1] / variance.sum())
    # Vectors of two entries vary in one direction only.
    assert sorted(len(r.whitened) for r in got if r.n == 3) == [1, 1, 1]
    assert whitening.identity_error(whitened.where("n = 300"), 3) < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e9, 0.0], 0), (2, [-3e9, 1.0], 0), (3, [1.5, 7.0], 0)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = [[int(1024 * Fraction(c)) for c in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x)]
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for (i, *_), v in zip(rows, x)}
    with pytest.raises(Exception, match="exactly"):
        whitening.whiten(spark.createDataFrame([(1, [1e300], 0)], SCHEMA)).collect()


def test_query_gives_one_row_per_component(spark, vectors, tmp_dir):
    table = spark.createDataFrame(vectors, SCHEMA)
    table.write.parquet(f"{tmp_dir}/all/embeddings.parquet")
    table.limit(0).write.parquet(f"{tmp_dir}/none/embeddings.parquet")
    rows = queries.whitened_vectors(spark, f"{tmp_dir}/all").collect()
    assert sorted(r.component for r in rows) == sorted([1, 2, 3, 4, 5] * 300)
    assert {r.identity_error < 1e-9 for r in rows} == {True}
    assert all(r.deviation == r.deviation_exact for r in rows)
    assert queries.whitened_vectors(spark, f"{tmp_dir}/none").collect() == []
