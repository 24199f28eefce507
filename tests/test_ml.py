"""Feature-line parsing and the invariants of the k-means and forest jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sparkworks.operators import ml
from sparkworks.sources import vectors


def lines_df(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no long, text string")


def test_parse_named_points(spark):
    # Made-up feature lines for the test, several deliberately malformed.
    rows = ["alpha one,21.0,6,160", "trailing,1,2,", "bad,NA,2", "onlyname", "   ", "pad, 12 ,3",
            "inf,1e400,1", "nan,nan,1", ",,,"]
    got = {r.name: (list(r.features), r.width) for r in
           vectors.named_points(lines_df(spark, rows)).collect()}
    assert got == {"alpha one": ([21.0, 6.0, 160.0], 3), "trailing": ([1.0, 2.0], 2),
                   "pad": ([12.0, 3.0], 2)}
    bad = {r.text: r.reason for r in vectors.named_point_quarantine(lines_df(spark, rows)).collect()}
    assert set(bad) == {"bad,NA,2", "onlyname", "inf,1e400,1", "nan,nan,1", ",,,"}


def test_parse_labeled_and_scoring_rows(spark):
    rows = ["0.5,2.0,1", "0.5,2.0,1.0", "1,2,2", "abc,1,0", "1", ",1,0", "3,4,0,"]
    got = sorted((list(r.features), r.label) for r in
                 vectors.labeled_rows(lines_df(spark, rows)).collect())
    assert got == [([0.5, 2.0], 1.0), ([0.5, 2.0], 1.0), ([3.0, 4.0], 0.0)]
    score = ["0.5,2.0,?", "0.5,2.0,", "0.5,2.0", "x,2.0,1"]
    got = [list(r.features) for r in vectors.scoring_rows(lines_df(spark, score), 2).collect()]
    assert got == [[0.5, 2.0], [0.5, 2.0]]


def _points(spark, n=120):
    centres = [(0.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    rows = []
    for i in range(n):
        cx, cy = centres[i % 3]
        rows.append((i, f"p{i}", [cx + (i % 7) * 0.1, cy - (i % 5) * 0.1]))
    return spark.createDataFrame(rows, "line_no long, name string, features array<double>") \
        .repartition(2).orderBy("line_no")


def test_kmeans_assignment_is_nearest_centre(spark):
    points = _points(spark)
    model = ml.fit_kmeans(points, k=3)
    centres = ml.centres_of(model)
    assigned = ml.assign_clusters(points, centres).collect()
    for r in assigned:
        d = [sum((a - b) ** 2 for a, b in zip(r.features, c)) for c in centres]
        assert d[r.cluster] <= min(d)
        assert math.isclose(r.sq_dist, d[r.cluster], rel_tol=1e-12, abs_tol=1e-12)
    sizes = {r.cluster: r.points for r in ml.cluster_sizes(ml.assign_clusters(points, centres))
             .collect()}
    assert sum(sizes.values()) == 120
    members = ml.cluster_members(ml.assign_clusters(points, centres)).collect()
    assert sorted(n for r in members for n in r.names) == sorted(f"p{i}" for i in range(120))
    assert all(list(r.names) == sorted(r.names) for r in members)


def test_nearest_centre_tie_goes_to_smaller_index(spark):
    df = spark.createDataFrame([([0.0],)], "features array<double>")
    i, d = ml.nearest_centre(F.col("features"), [[1.0], [-1.0]])
    assert df.select(i.alias("i"), d.alias("d")).first() == (0, 1.0)


def test_forest_votes_are_majority_of_trees(spark):
    rows = [(i, float(i % 2), [float(i % 2) * 5 + (i % 3) * 0.1, float(i % 4)]) for i in range(200)]
    train = spark.createDataFrame(rows, "line_no long, label double, features array<double>")
    model = ml.fit_forest(train)
    scored = ml.tree_votes(model, train.select("line_no", "features")).collect()
    trees = model.trees
    from pyspark.ml.linalg import Vectors
    for r in scored[:20]:
        votes = sum(int(t.predict(Vectors.dense(r.features))) for t in trees)
        assert votes == r.votes_for_one
        assert r.prediction == (1.0 if votes * 2 > len(trees) else 0.0)
    accuracy = sum(r.prediction == (r.line_no % 2) for r in scored) / len(scored)
    assert accuracy > 0.95


def test_read_vectors_from_text_files(spark, tmp_dir):
    import os
    pts = os.path.join(tmp_dir, "points.txt")
    with open(pts, "w") as f:
        f.write("alpha one,21.0,6,160\nbeta,1,2\nbad,x,1\n")
    got = [r.name for r in vectors.read_named_vectors(spark, pts, width=3).collect()]
    assert got == ["alpha one"]
    rows = os.path.join(tmp_dir, "rows.txt")
    with open(rows, "w") as f:
        f.write("0.5,2.0,1\n0.5,2.0,?\n")
    assert vectors.read_labeled_vectors(spark, rows).count() == 1
    assert vectors.read_labeled_vectors(spark, rows, with_label=False, width=2).count() == 2
