"""Hot keys are split or counted before joins, and searches stop where told."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkworks.operators import graph, joins, links, sketches, words
from sparkworks.plans import ml, text


@pytest.fixture()
def split_small_partitions(spark):
    """Let adaptive execution treat partitions of a few kilobytes as skewed."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_centre_of_a_star_is_split(spark, split_small_partitions):
    pairs = spark.range(1, 20_001, numPartitions=8).selectExpr("id as a", "0L as b")
    star = graph._large_star(pairs)
    assert len(star.collect()) == 20_000
    assert "skew=true" in _plan(star)


def test_nothing_is_broadcast_when_the_side_is_above_the_bound(spark):
    runs = spark.range(3).select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("id"))
    joined = joins.join_small(runs, spark.range(5), "id", max_rows=4)
    assert joined.count() == 15 and "Broadcast" not in _plan(joined)
    assert "Broadcast" in _plan(joins.join_small(runs, spark.range(5), "id", max_rows=5))


def test_one_row_per_word_and_page_enters_the_side_join(spark):
    edges = spark.createDataFrame([(i, 7) for i in range(50)] + [(1, 8)], "src long, dst long")
    members = spark.createDataFrame([(7,), (9,)], "id long")
    counts = links.league_in_link_counts(edges, members)
    assert [tuple(r) for r in counts.collect()] == [(7, 50)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")


def test_search_stops_after_the_given_hops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    found = graph.shortest_paths(spark.range(7), edges, 0, within=2)
    assert dict(map(tuple, found.collect())) == {0: 0, 1: 1, 2: 2, 3: None, 4: None, 5: None, 6: None}


def test_heavy_words_at_a_share_too_small_for_a_sketch(spark):
    tokens = spark.range(100).selectExpr("concat('w', id % 40) as word")
    found = {r.word: r.est_count for r in sketches.heavy_hitters(tokens, phi=1e-7).collect()}
    assert found == {f"w{i}": 3 if i < 20 else 2 for i in range(40)}


def test_word_pairs_of_made_up_titles(spark):
    lines = spark.createDataFrame([(["a", "b", "a", "b"],), (["b"],), ([],), (None,)], "ws array<string>")
    got = {tuple(r) for r in words.word_pairs(lines, lines.ws).collect()}
    assert got == {("a", "b", 2, 1.5), ("b", "a", 1, 3.0)}


def test_title_jobs_take_side_list_files(spark, small_dir, tmp_dir):
    with open(f"{tmp_dir}/stops.txt", "w", encoding="utf-8") as file:
        file.write("the\nof\n")
    counts = {r.word: r["count"] for r in text.title_word_counts(
        spark, small_dir, stop_words_file=f"{tmp_dir}/stops.txt").collect()}
    assert counts and not {"the", "of"} & set(counts)
    stats = text.top_title_statistics(spark, small_dir, stop_words_file=f"{tmp_dir}/stops.txt")
    assert {r.stat: r.value for r in stats.collect()}["Max"] == max(counts.values())


def test_costs_by_number_of_clusters(spark, small_dir):
    points = [r.features for r in ml._points(spark, small_dir).collect()]
    for row in ml.kmeans_by_cluster_count(spark, small_dir, counts=(2, 5)).collect():
        assert row.points == len(points) and len(row.centres) <= row.k
        cost = sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in row.centres) for p in points)
        assert row.cost == pytest.approx(cost, rel=1e-6)
