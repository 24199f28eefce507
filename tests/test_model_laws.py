"""Laws of the fitted-model jobs over the smallest tables."""

from __future__ import annotations

import math

from sparkworks.plans import ml
from sparkworks.sources import vectors


def _points(spark, data_dir):
    return [(r.features) for r in vectors.named_points(
        ml._lines(spark, data_dir, "point_lines"), ml.POINT_WIDTH).collect()]


def test_kmeans_centres_sizes_and_cost(spark, small_dir):
    points = _points(spark, small_dir)
    centres = {r.cluster: list(r.centre) for r in ml.fit_kmeans(spark, small_dir).collect()}
    sizes = {r.cluster: r.points for r in ml.cluster_sizes(spark, small_dir).collect()}
    assert len(centres) <= 4 and sum(sizes.values()) == len(points)
    members = {c: [] for c in centres}
    total = 0.0
    for p in points:
        d = {c: sum((a - b) ** 2 for a, b in zip(p, centre)) for c, centre in centres.items()}
        best = min(d, key=lambda c: (d[c], c))
        members[best].append(p)
        total += d[best]
    assert {c: len(m) for c, m in members.items() if m} == sizes
    cost = ml.kmeans_cost(spark, small_dir).first()
    assert cost.points == len(points)
    assert math.isclose(cost.cost, total, rel_tol=1e-9)
    mean = [sum(col) / len(points) for col in zip(*points)]
    single = sum(sum((a - b) ** 2 for a, b in zip(p, mean)) for p in points)
    assert cost.cost <= single


def test_cluster_names_cover_every_point(spark, small_dir):
    rows = ml.kmeans_clusters(spark, small_dir).collect()
    names = sorted(n for r in rows for n in r.names)
    expected = sorted(r.name for r in vectors.named_points(
        ml._lines(spark, small_dir, "point_lines"), ml.POINT_WIDTH).collect())
    assert names == expected
    assert all(list(r.names) == sorted(r.names) for r in rows)


def test_forest_holdout_split_and_votes(spark, small_dir):
    rows = vectors.labeled_rows(ml._lines(spark, small_dir, "train_lines"),
                                ml.FOREST_WIDTH).collect()
    held = sum(1 for r in rows if r.line_no % 5 == 0)
    acc = ml.forest_holdout_accuracy(spark, small_dir).first()
    assert acc.train_rows == len(rows) - held and acc.test_rows == held
    assert 0.0 <= acc.accuracy <= 1.0
    for r in ml.predict_forest(spark, small_dir).collect():
        assert 0 <= r.votes_for_one <= 3
        assert r.prediction == (1.0 if r.votes_for_one >= 2 else 0.0)
