"""Clustering and classification jobs over feature lines.

Tables read: ``point_lines(line_no, text)`` for k-means, ``train_lines`` and
``score_lines(line_no, text)`` for the random forest.  Points used by k-means
have width 6; forest rows have width 8.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import ml
from sparkworks.session import scratch_path
from sparkworks.sources import vectors
from sparkworks.sources.tables import read_text_table

POINT_WIDTH = 6
FOREST_WIDTH = 8


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_text_table(spark, data_dir, name, "line_no", "text")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sorted by line_no within each partition, so a fixed seed gives a
    # fixed model for a given input; no global sort is needed for that.
    return vectors.named_points(_lines(spark, data_dir, "point_lines"), POINT_WIDTH) \
        .sortWithinPartitions("line_no")


def parse_named_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid named points (any width): line_no, name, features, width.

    Invalid lines are written to ``<out_dir>/quarantine`` with a reason.
    """
    lines = _lines(spark, data_dir, "point_lines")
    path = out_dir or scratch_path(spark, "named_points")
    vectors.named_point_quarantine(lines).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return vectors.named_points(lines)


def _fitted_assignment(spark: SparkSession, data_dir: str):
    """The points, the fitted centres (none without points) and each point's nearest centre."""
    points = _points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    centres = [] if points.isEmpty() else ml.centres_of(ml.fit_kmeans(points))
    points.unpersist()
    return points, centres, ml.assign_clusters(points, centres)


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted centres: cluster, centre (6 doubles), points nearest to it."""
    _, centres, assigned = _fitted_assignment(spark, data_dir)
    rows = [(i, c) for i, c in enumerate(centres)]
    centre_df = spark.createDataFrame(rows, "cluster int, centre array<double>")
    sizes = ml.cluster_sizes(assigned)
    return (centre_df.join(sizes, "cluster", "left")
            .select("cluster", "centre", F.coalesce("points", F.lit(0)).cast("bigint")
                    .alias("points")))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre of every valid width-6 point: line_no, name, cluster."""
    _, _, assigned = _fitted_assignment(spark, data_dir)
    return assigned.select("line_no", "name", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points in each non-empty cluster: cluster, points."""
    _, _, assigned = _fitted_assignment(spark, data_dir)
    return ml.cluster_sizes(assigned)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """points, cost (sum of squared distances to the nearest centre)."""
    _, _, assigned = _fitted_assignment(spark, data_dir)
    return ml.kmeans_cost(assigned)


def kmeans_by_cluster_count(spark: SparkSession, data_dir: str,
                            counts: Iterable[int] = range(2, 9)) -> DataFrame:
    """Clusterings of the points for several numbers of clusters: k, points, centres, cost.

    ``cost`` is the sum of squared distances to the nearest centre.  The costs
    of all clusterings come from one pass over the points.
    """
    points = _points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    n, rows = points.count(), []
    if n:
        fitted = {k: ml.centres_of(ml.fit_kmeans(points, k=k)) for k in counts}
        costs = points.agg(*[F.sum(ml.nearest_distance(F.col("features"), c)).alias(f"k{k}")
                             for k, c in fitted.items()]).first()
        rows = [(k, n, c, costs[f"k{k}"]) for k, c in fitted.items()]
    points.unpersist()
    return spark.createDataFrame(rows, "k int, points bigint, centres array<array<double>>, cost double")


def kmeans_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names in each cluster (binary order, repeats kept); written as ``(c,[a, b])`` lines.

    Lines that do not parse, or have another width, go to ``<out_dir>/quarantine``.
    """
    lines = _lines(spark, data_dir, "point_lines")
    path = out_dir or scratch_path(spark, "kmeans_clusters")
    vectors.named_point_quarantine(lines, POINT_WIDTH).write.mode("errorifexists") \
        .parquet(f"{path}/quarantine")
    _, _, assigned = _fitted_assignment(spark, data_dir)
    members = ml.cluster_members(assigned)
    ml.cluster_text(members).write.mode("errorifexists").text(f"{path}/clusters")
    return members


def parse_labeled_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid labelled rows: line_no, label, features, width; bad lines quarantined."""
    lines = _lines(spark, data_dir, "train_lines")
    path = out_dir or scratch_path(spark, "labeled_rows")
    vectors.labeled_quarantine(lines).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return vectors.labeled_rows(lines)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.labeled_rows(_lines(spark, data_dir, "train_lines"), FOREST_WIDTH) \
        .sortWithinPartitions("line_no")


def _forest(spark: SparkSession, data_dir: str):
    return ml.fit_forest(_train(spark, data_dir))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest, one row per tree: tree, depth, nodes, weight."""
    model = _forest(spark, data_dir)
    return spark.createDataFrame(ml.forest_summary(model),
                                 "tree int, depth int, nodes int, weight double")


def predict_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote on every valid scoring line: line_no, votes_for_one, prediction."""
    model = _forest(spark, data_dir)
    rows = vectors.scoring_rows(_lines(spark, data_dir, "score_lines"), FOREST_WIDTH)
    return ml.tree_votes(model, rows).select("line_no", "votes_for_one", "prediction")


def random_forest_predictions(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Predicted class of every valid scoring line: line_no, prediction, features.

    Written as ``(prediction,[f1,…])`` lines; bad training and scoring lines
    go to ``<out_dir>/quarantine_train`` and ``quarantine_score``.
    """
    path = out_dir or scratch_path(spark, "forest_predictions")
    train_lines = _lines(spark, data_dir, "train_lines")
    score_lines = _lines(spark, data_dir, "score_lines")
    vectors.labeled_quarantine(train_lines, FOREST_WIDTH).write.mode("errorifexists") \
        .parquet(f"{path}/quarantine_train")
    vectors.scoring_quarantine(score_lines, FOREST_WIDTH).write.mode("errorifexists") \
        .parquet(f"{path}/quarantine_score")
    model = _forest(spark, data_dir)
    predicted = ml.tree_votes(model, vectors.scoring_rows(score_lines, FOREST_WIDTH))
    ml.prediction_text(predicted).write.mode("errorifexists").text(f"{path}/predictions")
    return predicted.select("line_no", "prediction", "features")


def forest_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rows with line_no mod 5 != 0, score the rest: train_rows, test_rows, accuracy."""
    rows = _train(spark, data_dir)
    held = F.pmod(F.col("line_no"), F.lit(5)) == 0
    train, test = rows.where(~held), rows.where(held)
    model = ml.fit_forest(train)
    scored = ml.tree_votes(model, test)
    test_stats = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                            F.avg((F.col("prediction") == F.col("label")).cast("double"))
                            .alias("accuracy"))
    train_rows = train.count()
    return test_stats.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                             "test_rows", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))


# Reference SQL (DuckDB dialect) for the parsers; the fitted models have no SQL.
_SQL_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
_SQL_STRIP = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_SQL_VAL = (f"CASE WHEN regexp_matches({_SQL_STRIP}, {_SQL_NUM}) "
            f"AND isfinite(TRY_CAST({_SQL_STRIP} AS DOUBLE)) "
            f"THEN TRY_CAST({_SQL_STRIP} AS DOUBLE) END")
_SQL_FIELDS = r"string_split(regexp_replace(text, ',+$', ''), ',')"
_SQL_NONBLANK = r"text IS NOT NULL AND regexp_matches(text, '[^\x00-\x20]')"

PARSE_NAMED_POINTS_SQL = f"""
WITH f AS (SELECT line_no, {_SQL_FIELDS} AS fs FROM point_lines WHERE {_SQL_NONBLANK}),
v AS (SELECT line_no, fs[1] AS name, list_transform(fs[2:], lambda x: {_SQL_VAL}) AS features FROM f)
SELECT line_no, name, features, CAST(len(features) AS INTEGER) AS width FROM v
WHERE len(features) >= 1 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
"""

PARSE_LABELED_ROWS_SQL = f"""
WITH f AS (SELECT line_no, {_SQL_FIELDS} AS fs FROM train_lines WHERE {_SQL_NONBLANK}),
v AS (SELECT line_no, list_transform(fs, lambda x: {_SQL_VAL}) AS vs FROM f)
SELECT line_no, vs[len(vs)] AS label, vs[1:len(vs) - 1] AS features,
       CAST(len(vs) - 1 AS INTEGER) AS width FROM v
WHERE len(vs) >= 2 AND list_bool_and(list_transform(vs, lambda x: x IS NOT NULL))
  AND vs[len(vs)] IN (0.0, 1.0)
"""

CLUSTER_SIZES_TOTAL_SQL = f"""
SELECT count(*) AS points FROM ({PARSE_NAMED_POINTS_SQL}) WHERE width = 6
"""
