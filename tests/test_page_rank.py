"""Page scores against a dense solution of their defining equation."""

from __future__ import annotations

import numpy as np
import pytest

from sparkworks.operators import graph


def dense_scores(n: int, edges: list[tuple[int, int]], d: float) -> np.ndarray:
    """Solve score = (1 - d)/n + d * (passed along edges + share of pages without links)."""
    step = np.zeros((n, n))
    for a, b in edges:
        step[b, a] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - d * step, np.full(n, (1 - d) / n))


def random_edges(n: int) -> list[tuple[int, int]]:
    rng = np.random.default_rng(5)
    return [(int(a), int(b)) for a, b in zip(rng.integers(0, n, 150), rng.integers(0, n, 150) ** 2 // n)]


GRAPHS = {
    "random": (40, random_edges(40)),
    "star": (12, [(0, i) for i in range(1, 12)] + [(i, 0) for i in range(1, 12)]),
    "chain": (9, [(i, i + 1) for i in range(8)]),
    "repeats and a self-link": (4, [(0, 1), (0, 1), (0, 2), (1, 1), (2, 0)]),
    "no links": (3, []),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_scores_solve_the_equation(spark, name):
    n, edges = GRAPHS[name]
    vertices = spark.range(n)
    pairs = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.score for r in graph.page_rank(vertices, pairs).collect()}
    assert sorted(got) == list(range(n))
    np.testing.assert_allclose([got[i] for i in range(n)], dense_scores(n, edges, 0.85), rtol=1e-3)


def test_amounts_far_below_the_tolerance_wait(spark):
    n, edges = GRAPHS["star"]
    scores = graph.page_rank(spark.range(n), spark.createDataFrame(edges, "src long, dst long"), tolerance=8.0).collect()
    assert [r.score for r in scores] == pytest.approx([1 / n] * n)


def test_no_vertices_give_no_rows(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert graph.page_rank(spark.range(0), none).collect() == []
