"""Model jobs without valid input lines, and the text formats of their results."""

from __future__ import annotations

import pytest

from sparkworks.operators import ml as models
from sparkworks.plans import ml
from sparkworks.sources import text_files


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-lines"))
    # Made-up lines: none at all, and lines of which none can be parsed.
    spark.createDataFrame([], "line_no long, text string").write.parquet(f"{folder}/point_lines.parquet")
    for name in ("train_lines", "score_lines"):
        spark.createDataFrame([(1, "abc"), (2, "")], "line_no long, text string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_no_points_give_no_clusters(spark, empty_dir):
    assert ml.fit_kmeans(spark, empty_dir).collect() == []
    assert ml.assign_clusters(spark, empty_dir).collect() == []
    assert ml.cluster_sizes(spark, empty_dir).collect() == []
    assert [tuple(r) for r in ml.kmeans_cost(spark, empty_dir).collect()] == [(0, 0.0)]


@pytest.mark.parametrize("job", [ml.fit_forest, ml.predict_forest, ml.random_forest_predictions, ml.forest_holdout_accuracy])
def test_no_training_rows_are_a_clear_error(spark, empty_dir, job):
    with pytest.raises(ValueError, match="training row"):
        job(spark, empty_dir)


def test_clusters_as_text(spark, tmp_dir):
    points = spark.createDataFrame([(0, "b c"), (0, "a"), (0, "a"), (1, "é, f")], "cluster int, name string")
    models.cluster_text(models.cluster_members(points)).write.text(f"{tmp_dir}/clusters")
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/clusters").collect()) == ["(0,[a, a, b c])", "(1,[é, f])"]


def test_predictions_as_text(spark, tmp_dir, small_dir):
    rows = spark.createDataFrame([(1.0, [0.5, 2.0, -1e-7]), (0.0, [])], "prediction double, features array<double>")
    text_files.write_text(rows, text_files.format_prediction(rows.prediction, rows.features), f"{tmp_dir}/two")
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/two").collect()) == ["(0.0,[])", "(1.0,[0.5,2.0,-1.0E-7])"]
    predicted = ml.random_forest_predictions(spark, small_dir, f"{tmp_dir}/job").collect()
    lines = [r.value for r in spark.read.text(f"{tmp_dir}/job/predictions").collect()]
    assert sorted(lines) == sorted(f"({r.prediction},[{','.join(map(str, r.features))}])" for r in predicted)
