"""Graph structure against plain computations on small random graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from sparkworks.operators import graph, structure


def graph_of(seed: int, n: int, links: int) -> tuple[set[int], list[tuple[int, int]]]:
    rng = random.Random(seed)
    edges = [(min(rng.randint(1, n), rng.randint(1, n)), rng.randint(1, n)) for _ in range(links)]
    edges += [(i, i + 1) for i in range(n + 1, n + 9)] + [(n + 20, n + 21), (n + 21, n + 20), (n + 30, n + 30)]
    return {v for e in edges for v in e} | {n + 40}, edges + edges[:5]


@pytest.fixture(params=[(1, 30, 60), (2, 60, 90), (3, 12, 70)])
def case(request, spark):
    vertices, edges = graph_of(*request.param)
    return (vertices, edges, spark.createDataFrame([(v,) for v in vertices], "id long"),
            spark.createDataFrame(edges, "src long, dst long"))


def reached(edges, start, hops=10**9):
    seen, frontier = {start}, {start}
    while frontier and hops:
        frontier = {d for s, d in edges if s in frontier} - seen
        seen |= frontier
        hops -= 1
    return seen


def neighbours(vertices, edges):
    return {v: {a + b - v for a, b in edges if v in (a, b) and a != b} for v in vertices}


def pairs_of(df):
    return dict(map(tuple, df.collect()))


def test_strongly_connected_components(case):
    vertices, edges, v, e = case
    ahead = {x: reached(edges, x) for x in vertices}
    expected = {x: min(y for y in ahead[x] if x in ahead[y]) for x in vertices}
    assert pairs_of(structure.strongly_connected_components(v, e, links_per_part=3)) == expected


def test_components_without_a_hub_are_found_by_their_ids(spark, monkeypatch):
    monkeypatch.setattr(structure, "HUBS", 1)
    circles = [(10 * c + i, 10 * c + (i + 1) % 4) for c in range(3) for i in range(4)]
    edges = spark.createDataFrame([*circles, (1, 12), (22, 13)], "src long, dst long")
    found = pairs_of(structure.strongly_connected_components(edges.selectExpr("src as id").distinct(), edges))
    assert found == {a: a // 10 * 10 for a, _ in circles}


def test_a_tail_is_trimmed_after_the_large_component_is_gone(spark, monkeypatch):
    kept, trim = [], structure._on_circles

    def noted(links, *args):
        links = trim(links, *args)
        kept.append(links.count())
        return links

    monkeypatch.setattr(structure, "_on_circles", noted)
    dense = [(a, b) for a in range(20) for b in range(20) if a != b]
    edges = spark.createDataFrame([*dense, (0, 20), *((i, i + 1) for i in range(20, 31))], "src long, dst long")
    found = pairs_of(structure.strongly_connected_components(spark.range(32), edges))
    assert found == {i: 0 if i < 20 else i for i in range(32)}
    assert kept == [len(dense) + 11, 0]


def test_triangles(case):
    vertices, edges, v, e = case
    near = neighbours(vertices, edges)
    for row in structure.triangles(v, e).collect():
        t, n = sum(len(near[x] & near[row.id]) for x in near[row.id]) // 2, len(near[row.id])
        assert (row.neighbours, row.triangles) == (n, t)
        assert row.clustering == (pytest.approx(2 * t / n / (n - 1)) if n > 1 else None)


def test_core_numbers(case):
    vertices, edges, v, e = case
    near, expected = neighbours(vertices, edges), dict.fromkeys(vertices, 0)
    for k in range(1, len(vertices)):
        core = set(vertices)
        while weak := {x for x in core if len(near[x] & core) < k}:
            core -= weak
        expected |= dict.fromkeys(core, k)
    assert pairs_of(structure.core_numbers(v, e, links_per_part=3)) == expected


def test_the_search_for_cores_goes_on_without_settled_vertices(spark, monkeypatch):
    searched, split = [], structure._split_links

    def noted(links, links_per_part):
        searched.append(links.count())
        return split(links, links_per_part)

    monkeypatch.setattr(structure, "_split_links", noted)
    # 400 pages with one neighbour each beside a long ladder, whose cores settle late.
    pairs = [(1000 + 2 * i, 1001 + 2 * i) for i in range(200)] + [(i, i + d) for i in range(60) for d in (1, 2)]
    pairs += [(i, i + 1) for i in range(2000, 2003)]
    vertices = {v for p in pairs for v in p}
    found = pairs_of(structure.core_numbers(spark.createDataFrame([(v,) for v in vertices], "id long"),
                                            spark.createDataFrame(pairs, "src long, dst long")))
    assert found == {v: 2 if v < 61 else 1 for v in vertices}
    assert len(searched) > 1 and searched[-1] < searched[0] / 2


def test_reach_within_the_stated_error(case):
    vertices, edges, v, e = case
    for row in structure.reach(v, e, 3, links_per_part=3).collect():
        assert row.pages == pytest.approx(len(reached(edges, row.id, 3)), rel=0.1)


def test_unfinished_rounds_raise_and_no_edges_give_single_vertices(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "src long, dst long")
    with pytest.raises(graph.NotConvergedError):
        structure.core_numbers(spark.range(61), chain, max_rounds=2)
    none = chain.limit(0)
    assert pairs_of(structure.strongly_connected_components(spark.range(2), none)) == {0: 0, 1: 1}
    assert pairs_of(structure.core_numbers(spark.range(2), none)) == {0: 0, 1: 0}
    assert structure.triangles(spark.range(0), none).collect() == []


def test_links_of_a_hot_page_are_split(spark):
    edges = spark.range(1, 4001).selectExpr("0L as src", "id as dst").unionByName(
        spark.createDataFrame([(4000, 0), (5000, 0)], "src long, dst long"))
    vertices = spark.range(0, 5001)
    stored, hot = graph._split_links(edges, links_per_part=100)
    assert [tuple(r) for r in hot.collect()] == [(0, 40)]
    sizes = stored.groupBy("src", "part").count().agg({"count": "max"}).first()[0]
    assert sizes < 200
    assert max(len(r.links) for r in stored.collect()) < 200
    distances = pairs_of(graph.shortest_paths(vertices, edges, 5000, links_per_part=100))
    assert (distances[0], distances[17], distances[4500]) == (1, 2, None)
    whole = pairs_of(graph.page_rank(vertices, edges))
    assert pairs_of(graph.page_rank(vertices, edges, links_per_part=100)) == pytest.approx(whole)


def test_a_search_round_shuffles_its_frontier_only(spark, monkeypatch):
    plans = []
    store = graph._partitioned_checkpoint

    def noted(df, *cols):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        return store(df, *cols)

    monkeypatch.setattr(graph, "_partitioned_checkpoint", noted)
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    graph.shortest_paths(spark.range(7), edges, 0).collect()
    assert [plan.count("Exchange hashpartitioning") for plan in plans[3:]] == [1] * len(plans[3:])
