"""Link parsing, in-links, leagues and graph algorithms on a small adjacency list."""

from __future__ import annotations

import random
from collections import deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.operators import graph, links
from sparkworks.sources import links as parse

# Made-up adjacency lines for the test; DIRTY holds deliberately malformed ones.
ADJACENCY = ["1: 2 3", "2: 3 10", "3: 3 9", "4: 2 3", "5:", "6: 7 7", "8: 8"]
DIRTY = ["", "   \t ", "12 3", "1: x", "7: 12a", "9: 3.5", "x: 1", "1::", "99999999999999999999: 1",
         "11: -"]


def lines_df(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no long, text string")


def build(spark, rows=ADJACENCY):
    classified = parse.classify_lines(lines_df(spark, rows))
    valid = parse.valid_lines(classified)
    return classified, valid, parse.edges_of(valid), links.distinct_sources(valid), \
        parse.vertices_of(valid)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_in_link_counts_count_repeats_and_self_links(spark):
    _, _, edges, _, _ = build(spark, ADJACENCY + DIRTY)
    assert as_dict(links.in_link_counts(edges)) == {2: 2, 3: 4, 7: 2, 8: 1, 9: 1, 10: 1}


def test_orphans(spark):
    _, _, edges, sources, _ = build(spark, ADJACENCY + DIRTY)
    assert sorted(r.id for r in links.orphan_pages(sources, edges).collect()) == [1, 4, 5, 6]


def test_top_linked_pages_compare_ids_as_numbers(spark):
    _, _, edges, _, _ = build(spark)
    rows = [tuple(r) for r in links.top_linked_pages(edges, 4).collect()]
    assert rows == [(10, 1), (2, 2), (7, 2), (3, 4)]


def test_league_rank_ties_and_gaps(spark):
    _, _, edges, _, _ = build(spark)
    league = spark.createDataFrame([(1,), (2,), (3,), (7,), (9,), (9,)], "page_id long")
    members = links.league_members(league)
    ranked = [tuple(r) for r in links.league_rank(links.league_in_link_counts(edges, members))
              .collect()]
    assert ranked == [(9, 0), (2, 1), (7, 1), (3, 3)]


def test_unlinked_members_and_dangling(spark):
    _, _, edges, sources, _ = build(spark)
    league = spark.createDataFrame([(1,), (5,), (42,), (3,)], "page_id long")
    got = as_dict(links.unlinked_members(links.league_members(league), sources, edges))
    assert got == {1: True, 5: True, 42: False}
    assert as_dict(links.dangling_targets(sources, edges)) == {7: 2, 9: 1, 10: 1}


def test_in_degree_histogram_sums(spark):
    _, _, edges, sources, vertices = build(spark)
    hist = as_dict(links.in_degree_histogram(sources, edges))
    assert sum(hist.values()) == vertices.count()
    assert sum(k * v for k, v in hist.items()) == edges.count()


def test_validation_report_kinds(spark):
    classified, *_ = build(spark, ADJACENCY + DIRTY)
    got = {r.kind: (r.lines, r.targets) for r in parse.validation_report(classified).collect()}
    assert got == {"blank": (2, 0), "no_colon": (1, 1), "bad_source": (3, 2),
                   "bad_target": (4, 4), "valid": (7, 11)}
    bad = {r.text: r.reason for r in parse.quarantine_of(classified).collect()}
    assert bad["12 3"] == "no_colon" and bad["1: x"] == "bad_target" and "" not in bad


def test_connected_components_ignore_direction(spark):
    _, _, edges, _, vertices = build(spark)
    got = as_dict(graph.connected_components(vertices, edges.select("src", "dst")))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 10: 1, 5: 5, 6: 6, 7: 6, 8: 8}


def test_shortest_paths_follow_direction(spark):
    _, _, edges, _, vertices = build(spark)
    got = as_dict(graph.shortest_paths(vertices, edges.select("src", "dst"), 1))
    assert got == {1: 0, 2: 1, 3: 1, 9: 2, 10: 2, 4: None, 5: None, 6: None, 7: None, 8: None}
    capped = as_dict(graph.shortest_paths(vertices, edges.select("src", "dst"), 1,
                                          unreachable=graph.UNREACHABLE))
    assert capped[5] == graph.UNREACHABLE


def test_unknown_source_reaches_nothing(spark):
    _, _, edges, _, vertices = build(spark)
    got = as_dict(graph.shortest_paths(vertices, edges.select("src", "dst"), 12345))
    assert set(got.values()) == {None}


def test_long_chain_and_cycle(spark):
    n = 60
    rows = [f"{i}: {i + 1}" for i in range(2, n)] + ["1000: 1001", "1001: 1002", "1002: 1000"]
    _, _, edges, _, vertices = build(spark, rows)
    comps = as_dict(graph.connected_components(vertices, edges.select("src", "dst")))
    assert {comps[i] for i in range(2, n + 1)} == {2}
    assert comps[1001] == 1000
    dist = as_dict(graph.shortest_paths(vertices, edges.select("src", "dst"), 2))
    assert dist[n] == n - 2 and dist[1000] is None


def test_connected_components_round_cap_raises(spark):
    rows = [f"{i}: {i + 1}" for i in range(1, 200)]
    _, _, edges, _, vertices = build(spark, rows)
    with pytest.raises(graph.NotConvergedError):
        graph.connected_components(vertices, edges.select("src", "dst"), max_rounds=1).collect()


def _union_find(n_vertices, pairs):
    parent = list(range(n_vertices))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in range(n_vertices)}


def _bfs(n_vertices, pairs, source):
    adj = {v: [] for v in range(n_vertices)}
    for a, b in pairs:
        adj[a].append(b)
    dist = {source: 0}
    todo = deque([source])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    return {v: dist.get(v) for v in range(n_vertices)}


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=2, max_value=30), st.integers(min_value=0, max_value=10_000))
def test_graph_algorithms_match_local_search(spark, n, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randrange(n * 2))]
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    edges = spark.createDataFrame(pairs, "src long, dst long")
    comps = as_dict(graph.connected_components(vertices, edges))
    uf = _union_find(n, pairs)
    assert comps == uf
    assert as_dict(graph.shortest_paths(vertices, edges, 0)) == _bfs(n, pairs, 0)


def test_read_adjacency_from_text_file(spark, tmp_dir):
    import os
    path = os.path.join(tmp_dir, "links.txt")
    with open(path, "w") as f:
        f.write("\n".join(ADJACENCY + DIRTY) + "\n")
    vertices, edges, bad = parse.read_adjacency(spark, path)
    assert vertices.count() == 10 and edges.count() == 11
    assert bad.count() == 8
