"""k-means and random-forest jobs on ``pyspark.ml``.

Fitting uses Spark's distributed estimators.  Scoring is done with column
expressions built from the fitted model, so it is exact and reproducible:

* a point's cluster is the centre at the least squared Euclidean distance,
  computed per centre with ``zip_with``/``aggregate`` (a tie goes to the
  smaller index);
* a forest's prediction is a hard majority vote: each tree scores the rows
  with its own ``transform`` and the votes are summed (a tie goes to 0).

Only the model (k centres, or three trees) reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.sources.text_files import format_cluster, format_prediction


def _vectors(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("_fv", array_to_vector(F.col(col)))


def fit_kmeans(points: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 0,
               init_mode: str = "random") -> KMeansModel:
    """Euclidean k-means with random initial centres drawn from the points, unscaled."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init_mode, featuresCol="_fv",
                distanceMeasure="euclidean")
    return km.fit(_vectors(points))


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def _squared_distance(features: Column, centre: list[float]) -> Column:
    diffs = F.zip_with(features, F.array(*[F.lit(x) for x in centre]), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(features: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; a tie goes to the smaller index."""
    best_i: Column = F.lit(0)
    best_d: Column = _squared_distance(features, centres[0])
    for i, centre in enumerate(centres[1:], start=1):
        d = _squared_distance(features, centre)
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i.cast("int"), best_d


def nearest_distance(features: Column, centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.array_min(F.array(*[_squared_distance(features, c) for c in centres]))


def assign_clusters(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each point with ``cluster`` and ``sq_dist`` to its nearest centre, both NULL without centres."""
    if not centres:
        return points.withColumns({"cluster": F.lit(None).cast("int"), "sq_dist": F.lit(None).cast("double")})
    staged = points.withColumn("_nc", F.struct(*[
        c.alias(n) for c, n in zip(nearest_centre(F.col("features"), centres), ("i", "d"))]))
    return staged.withColumn("cluster", F.col("_nc.i")).withColumn(
        "sq_dist", F.col("_nc.d")).drop("_nc")


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"))


def cluster_members(assigned: DataFrame) -> DataFrame:
    """Names of each cluster sorted in binary order, repeats kept: cluster, names.

    Each cluster becomes one array; for very large clusters prefer the
    row-per-point output of :func:`assign_clusters`.
    """
    return assigned.groupBy("cluster").agg(F.sort_array(F.collect_list("name")).alias("names"))


def cluster_text(members: DataFrame) -> DataFrame:
    """Clusters as text lines ``(cluster,[name, name])``."""
    return members.select(format_cluster(F.col("cluster"), F.col("names")).alias("value"))


def kmeans_cost(assigned: DataFrame) -> DataFrame:
    """points, cost = sum of squared distances to the nearest centre."""
    return assigned.agg(F.count(F.lit(1)).alias("points"),
                        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost"))


def fit_forest(train: DataFrame, num_trees: int = 3, max_depth: int = 5, max_bins: int = 32,
               impurity: str = "gini", subset: str = "auto",
               seed: int = 12345) -> RandomForestClassificationModel:
    """Two-class random forest on continuous features, bootstrapped.

    Training reads its input once per tree level, so the parsed rows (features
    and label only) are kept for the length of the fit.  Raises ``ValueError``
    without training rows.
    """
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                impurity=impurity, featureSubsetStrategy=subset, seed=seed,
                                bootstrap=True, featuresCol="_fv", labelCol="label")
    data = _vectors(train).select("_fv", "label").persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        if data.isEmpty():
            raise ValueError("a forest needs at least one valid training row")
        return rf.fit(data)
    finally:
        data.unpersist()


def tree_votes(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """rows with ``votes_for_one`` (trees predicting 1) and the majority ``prediction``."""
    staged = _vectors(rows)
    votes: Column = F.lit(0)
    for i, tree in enumerate(model.trees):
        tree.setFeaturesCol("_fv").setPredictionCol(f"_p{i}") \
            .setRawPredictionCol(f"_r{i}").setProbabilityCol(f"_q{i}")
        staged = tree.transform(staged)
        votes = votes + F.col(f"_p{i}").cast("int")
    n = len(model.trees)
    staged = staged.withColumn("votes_for_one", votes.cast("int"))
    prediction = F.when(F.col("votes_for_one") * 2 > F.lit(n), F.lit(1.0)).otherwise(F.lit(0.0))
    keep = [c for c in rows.columns]
    return staged.select(*keep, "votes_for_one", prediction.alias("prediction"))


def prediction_text(predicted: DataFrame) -> DataFrame:
    """Predictions as text lines ``(prediction,[f1,f2,…])``."""
    return predicted.select(format_prediction(F.col("prediction"), F.col("features")).alias("value"))


def forest_summary(model: RandomForestClassificationModel) -> list[tuple[int, int, int, float]]:
    """(tree, depth, nodes, weight) of each tree of a fitted forest."""
    weights = model.treeWeights
    return [(i, t.depth, t.numNodes, float(weights[i])) for i, t in enumerate(model.trees)]
