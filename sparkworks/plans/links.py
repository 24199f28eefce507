"""Jobs over the page-link graph: parsing, in-links, orphans, leagues, components, paths.

Tables read: ``link_lines(line_no, text)`` and ``league_ids(page_id)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators import graph, links, structure
from sparkworks.session import scratch_path
from sparkworks.sources import links as parse
from sparkworks.sources.tables import read_table, read_text_table
from sparkworks.sources.text_files import read_key_values, read_list, write_key_values


@dataclass
class LinkGraph:
    """The parsed graph: classified lines, valid lines, edges, sources and vertices."""

    classified: DataFrame
    valid: DataFrame
    edges: DataFrame
    sources: DataFrame
    vertices: DataFrame


def link_graph(spark: SparkSession, data_dir: str, stored: bool = False) -> LinkGraph:
    """The graph of link_lines; ``stored`` writes the parsed lines once, for jobs that read them often."""
    classified = parse.classify_lines(
        read_text_table(spark, data_dir, "link_lines", "line_no", "text"))
    valid = parse.valid_lines(classified)
    if stored:
        path = scratch_path(spark, "valid_lines")
        valid.write.parquet(path)
        valid = spark.read.schema(valid.schema).parquet(path)
    return LinkGraph(classified, valid, parse.edges_of(valid),
                     links.distinct_sources(valid), parse.vertices_of(valid))


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.league_members(read_table(spark, data_dir, "league_ids", "page_id"))


def _sum_rows(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row, one-column aggregates into one row without a cross join."""
    names = list(parts)
    zero = F.lit(0).cast("bigint")
    rows = None
    for name, df in parts.items():
        row = df.select(*[(F.col(name).cast("bigint") if n == name else zero).alias(n)
                          for n in names])
        rows = row if rows is None else rows.unionByName(row)
    return rows.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def parse_link_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the adjacency text; write edges, vertices and quarantined lines.

    Writes ``edges`` (src, dst), ``vertices`` (id) and ``quarantine`` (line_no,
    text, reason) as Parquet under ``out_dir``.  Returns (line_no, src, dst).
    """
    g = link_graph(spark, data_dir)
    path = out_dir or scratch_path(spark, "link_graph")
    g.edges.select("src", "dst").write.mode("errorifexists").parquet(f"{path}/edges")
    g.vertices.write.mode("errorifexists").parquet(f"{path}/vertices")
    parse.quarantine_of(g.classified).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return g.edges


def link_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and target pieces per validity kind: kind, lines, targets."""
    return parse.validation_report(link_graph(spark, data_dir).classified)


def in_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges pointing to each linked page: id, count."""
    return links.in_link_counts(link_graph(spark, data_dir).edges)


def orphan_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages heading a valid line that nothing links to.

    Writes the ids one per line to ``<out_dir>/orphans`` and the bad lines to
    ``<out_dir>/quarantine``; returns the ids read back.
    """
    g = link_graph(spark, data_dir)
    orphans = links.orphan_pages(g.sources, g.edges)
    path = out_dir or scratch_path(spark, "orphan_pages")
    parse.quarantine_of(g.classified).write.mode("errorifexists").parquet(f"{path}/quarantine")
    write_key_values(orphans, f"{path}/orphans", "id")
    return read_key_values(spark, f"{path}/orphans").select(F.col("key").cast("bigint").alias("id"))


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pages heading no valid line: id, in_links."""
    g = link_graph(spark, data_dir)
    return links.dangling_targets(g.sources, g.edges)


def top_popular_links(spark: SparkSession, data_dir: str, n: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """The n most linked pages, ascending; written as id<TAB>count lines."""
    top = links.top_linked_pages(link_graph(spark, data_dir).edges, n)
    path = out_dir or scratch_path(spark, "top_popular_links")
    write_key_values(top, path, "id", "count", single_file=True)
    kv = read_key_values(spark, path)
    return (kv.select(F.col("key").cast("bigint").alias("id"),
                      F.col("value").cast("bigint").alias("count")).orderBy("count", "id"))


def league_in_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-link counts of league pages that have any: id, count."""
    return links.league_in_link_counts(link_graph(spark, data_dir).edges, _league(spark, data_dir))


def popularity_league(spark: SparkSession, data_dir: str, league: DataFrame | None = None,
                      out_dir: str | None = None, league_file: str | None = None) -> DataFrame:
    """Rank of each linked league page among the league; written as id<TAB>rank lines.

    The league is ``league`` (a ``page_id`` table), or a text file with one id
    per line (``league_file``), or the league_ids table.
    """
    if league is None and league_file is not None:
        league = read_list(spark, league_file, "page_id").select(F.trim("page_id").try_cast("bigint").alias("page_id"))
    members = (links.league_members(league) if league is not None
               else _league(spark, data_dir))
    counts = links.league_in_link_counts(link_graph(spark, data_dir).edges, members)
    ranked = links.league_rank(counts)
    path = out_dir or scratch_path(spark, "popularity_league")
    write_key_values(ranked, path, "id", "rank")
    kv = read_key_values(spark, path)
    # Rank rises strictly with the in-link count, so (rank, id) is (count, id) order.
    return kv.select(F.col("key").cast("bigint").alias("id"),
                     F.col("value").cast("bigint").alias("rank")).orderBy("rank", "id")


def popularity_league_large(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking of :func:`popularity_league` for a league that holds most pages of the graph."""
    return popularity_league(spark, data_dir, read_table(spark, data_dir, "large_league_ids", "page_id"), out_dir)


def unlinked_league_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """League pages nothing links to: id, known (heads a valid line)."""
    g = link_graph(spark, data_dir)
    return links.unlinked_members(_league(spark, data_dir), g.sources, g.edges)


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per in-link count, zero included: in_links, pages."""
    g = link_graph(spark, data_dir)
    return links.in_degree_histogram(g.sources, g.edges)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest id of each vertex's undirected component: id, component."""
    g = link_graph(spark, data_dir)
    return graph.connected_components(g.vertices, g.edges.select("src", "dst"))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edge rows of every component: component, vertices, edges."""
    g = link_graph(spark, data_dir, stored=True)
    labels = graph.connected_components(g.vertices, g.edges.select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    # Edge rows per source first, so a hot source is one row before the join.
    per_src = g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_e"))
    edge_rows = (per_src.join(labels, "id").groupBy("component")
                 .agg(F.sum("_e").cast("bigint").alias("edges")))
    return (sizes.join(edge_rows, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint")
                    .alias("edges")))


def largest_components(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n largest components: rank, component, vertices."""
    sizes = component_sizes(spark, data_dir)
    order = [F.col("vertices").desc(), F.col("component").asc()]
    top = sizes.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "component", "vertices")


def page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Importance of each page by the importance of the pages that link to it: id, score."""
    g = link_graph(spark, data_dir, stored=True)
    return graph.page_rank(g.vertices, g.edges.select("src", "dst"), damping)


def shortest_paths(spark: SparkSession, data_dir: str, source: int = 1,
                   unreachable: int | None = None) -> DataFrame:
    """Fewest directed hops from ``source``: id, distance (NULL when unreachable)."""
    g = link_graph(spark, data_dir)
    return graph.shortest_paths(g.vertices, g.edges.select("src", "dst"), source, unreachable)


def hop_distance_histogram(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """Vertices at each hop distance from ``source``, NULL for unreachable: distance, vertices."""
    dist = shortest_paths(spark, data_dir, source)
    return dist.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))


def pages_within_hops(spark: SparkSession, data_dir: str, source: int = 1,
                      k: int = 2) -> DataFrame:
    """Vertices at most k directed hops from ``source``: id, distance."""
    g = link_graph(spark, data_dir)
    dist = graph.shortest_paths(g.vertices, g.edges.select("src", "dst"), source, within=k)
    return dist.where(F.col("distance") <= F.lit(k))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest id among the pages that each page can reach and be reached from: id, component."""
    g = link_graph(spark, data_dir, stored=True)
    return structure.strongly_connected_components(g.vertices, g.edges)


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a page's neighbours are linked with each other: id, neighbours, triangles, clustering."""
    g = link_graph(spark, data_dir, stored=True)
    return structure.triangles(g.vertices, g.edges)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near each page lies to the densely linked heart of the graph: id, core."""
    g = link_graph(spark, data_dir, stored=True)
    return structure.core_numbers(g.vertices, g.edges)


def page_reach(spark: SparkSession, data_dir: str, h: int = 3) -> DataFrame:
    """Estimated number of pages within ``h`` links of each page, itself included: id, pages."""
    g = link_graph(spark, data_dir, stored=True)
    return structure.reach(g.vertices, g.edges, h)


def link_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, vertices, edges, distinct_edges, self_links, orphans, dangling, components."""
    g = link_graph(spark, data_dir, stored=True)
    e = g.edges
    labels = graph.connected_components(g.vertices, e.select("src", "dst"))
    return _sum_rows({
        "lines": g.valid.agg(F.count(F.lit(1)).alias("lines")),
        "vertices": g.vertices.agg(F.count(F.lit(1)).alias("vertices")),
        "edges": e.agg(F.count(F.lit(1)).alias("edges")),
        "distinct_edges": e.select("src", "dst").distinct().agg(
            F.count(F.lit(1)).alias("distinct_edges")),
        "self_links": e.agg(F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_links")),
        "orphans": links.orphan_pages(g.sources, e).agg(F.count(F.lit(1)).alias("orphans")),
        "dangling": links.dangling_targets(g.sources, e).agg(F.count(F.lit(1)).alias("dangling")),
        "components": labels.select("component").distinct().agg(
            F.count(F.lit(1)).alias("components")),
    })


# Reference SQL (DuckDB dialect) over tables registered under their names.
# Each states what the job of the same name returns; tests compare the two.
_SQL_GRAPH = r"""
link_trimmed AS (
  SELECT line_no, text,
         regexp_replace(text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM link_lines),
link_pieces AS (
  SELECT line_no, text, CASE WHEN t = '' OR t IS NULL THEN CAST([] AS VARCHAR[])
                             ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END AS ps
  FROM link_trimmed),
link_kinds AS (
  SELECT line_no, text, ps,
    CASE WHEN len(ps) = 0 THEN 'blank'
         WHEN NOT ends_with(ps[1], ':') THEN 'no_colon'
         WHEN NOT regexp_full_match(ps[1], '[0-9]+:')
              OR TRY_CAST(rtrim(ps[1], ':') AS BIGINT) IS NULL THEN 'bad_source'
         WHEN NOT list_bool_and(list_transform(ps[2:], lambda x: regexp_full_match(x, '[0-9]+')
              AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'bad_target'
         ELSE 'valid' END AS kind
  FROM link_pieces),
valid AS (SELECT line_no, CAST(rtrim(ps[1], ':') AS BIGINT) AS src, ps[2:] AS rest
          FROM link_kinds WHERE kind = 'valid'),
edges AS (SELECT line_no, src, CAST(unnest(rest) AS BIGINT) AS dst FROM valid),
sources AS (SELECT DISTINCT src AS id FROM valid),
vertices AS (SELECT id FROM sources UNION SELECT dst FROM edges),
in_counts AS (SELECT dst AS id, count(*) AS count FROM edges GROUP BY dst),
league AS (SELECT DISTINCT page_id AS id FROM league_ids)
"""

PARSE_LINK_LINES_SQL = f"WITH {_SQL_GRAPH} SELECT line_no, src, dst FROM edges"

LINK_VALIDATION_REPORT_SQL = f"""
WITH {_SQL_GRAPH}, kinds AS (SELECT unnest(['blank', 'no_colon', 'bad_source', 'bad_target', 'valid']) AS kind)
SELECT k.kind, count(l.kind) AS lines,
       CAST(coalesce(sum(CASE WHEN l.kind = 'blank' THEN 0 ELSE len(l.ps) - 1 END), 0) AS BIGINT) AS targets
FROM kinds k LEFT JOIN link_kinds l ON l.kind = k.kind GROUP BY k.kind
"""

IN_LINK_COUNTS_SQL = f"WITH {_SQL_GRAPH} SELECT id, count FROM in_counts"

ORPHAN_PAGES_SQL = f"""
WITH {_SQL_GRAPH} SELECT id FROM sources s WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = s.id)
"""

DANGLING_TARGETS_SQL = f"""
WITH {_SQL_GRAPH} SELECT id, count AS in_links FROM in_counts c
WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.id = c.id)
"""

TOP_POPULAR_LINKS_SQL = f"""
WITH {_SQL_GRAPH} SELECT id, count FROM (SELECT * FROM in_counts ORDER BY count DESC, id DESC LIMIT 10)
ORDER BY count, id
"""

LEAGUE_IN_LINK_COUNTS_SQL = f"""
WITH {_SQL_GRAPH} SELECT c.id, c.count FROM in_counts c JOIN league USING (id)
"""

POPULARITY_LEAGUE_SQL = f"""
WITH {_SQL_GRAPH}, lc AS (SELECT c.id, c.count FROM in_counts c JOIN league USING (id))
SELECT id, (SELECT count(*) FROM lc lc2 WHERE lc2.count < lc.count) AS rank FROM lc
"""

POPULARITY_LEAGUE_LARGE_SQL = f"""
WITH {_SQL_GRAPH}
SELECT id, rank() OVER (ORDER BY count) - 1 AS rank FROM in_counts
WHERE id IN (SELECT page_id FROM large_league_ids)
"""

UNLINKED_LEAGUE_MEMBERS_SQL = f"""
WITH {_SQL_GRAPH} SELECT id, EXISTS (SELECT 1 FROM sources s WHERE s.id = league.id) AS known
FROM league WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = league.id)
"""

IN_DEGREE_HISTOGRAM_SQL = f"""
WITH {_SQL_GRAPH}, per AS (SELECT v.id, coalesce(c.count, 0) AS in_links FROM vertices v
                           LEFT JOIN in_counts c USING (id))
SELECT CAST(in_links AS BIGINT) AS in_links, count(*) AS pages FROM per GROUP BY in_links
"""

# Components by reachability: every vertex collects the ids that reach it
# over undirected edges; its label is the smallest.
_SQL_COMPONENTS = f"""
WITH RECURSIVE {_SQL_GRAPH},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (SELECT id, id FROM vertices
                 UNION SELECT und.b, reach.r FROM reach JOIN und ON und.a = reach.id),
labels AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
"""

CONNECTED_COMPONENTS_SQL = f"{_SQL_COMPONENTS} SELECT id, component FROM labels"

COMPONENT_SIZES_SQL = f"""{_SQL_COMPONENTS}
SELECT component, count(*) AS vertices,
       CAST((SELECT count(*) FROM edges e JOIN labels l2 ON l2.id = e.src
             WHERE l2.component = labels.component) AS BIGINT) AS edges
FROM labels GROUP BY component
"""

LARGEST_COMPONENTS_SQL = f"""{_SQL_COMPONENTS},
sizes AS (SELECT component, count(*) AS vertices FROM labels GROUP BY component)
SELECT CAST(row_number() OVER (ORDER BY vertices DESC, component) AS INTEGER) AS rank,
       component, vertices FROM sizes ORDER BY vertices DESC, component LIMIT 10
"""

# Breadth-first search from page 1.  Walks are cut at 64 hops, far beyond
# the eccentricity of the test graphs; the shortest walk is the distance.
_SQL_PATHS = f"""
WITH RECURSIVE {_SQL_GRAPH},
walk(id, d) AS (SELECT id, 0 FROM vertices WHERE id = 1
                UNION SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.d < 64),
dist AS (SELECT v.id, CAST(min(w.d) AS BIGINT) AS distance FROM vertices v
         LEFT JOIN walk w USING (id) GROUP BY v.id)
"""

SHORTEST_PATHS_SQL = f"{_SQL_PATHS} SELECT id, distance FROM dist"

HOP_DISTANCE_HISTOGRAM_SQL = f"{_SQL_PATHS} SELECT distance, count(*) AS vertices FROM dist GROUP BY distance"

PAGES_WITHIN_HOPS_SQL = f"{_SQL_PATHS} SELECT id, distance FROM dist WHERE distance <= 2"

PAGE_TRIANGLES_SQL = f"""
WITH {_SQL_GRAPH},
near AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
n AS (SELECT a AS id, count(*) AS neighbours FROM near GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM near x JOIN near y ON y.a = x.a AND y.b > x.b
      JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN 2 * coalesce(triangles, 0) / (neighbours * (neighbours - 1)) END AS clustering
FROM vertices LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""

# Pages that lead to each other, by all pairs of pages between which a path exists.
STRONGLY_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_SQL_GRAPH},
links AS (SELECT DISTINCT src, dst FROM edges),
path(a, b) AS (SELECT id, id FROM vertices UNION SELECT path.a, links.dst FROM path JOIN links ON links.src = path.b)
SELECT p.a AS id, min(p.b) AS component FROM path p JOIN path q ON q.a = p.b AND q.b = p.a GROUP BY p.a
"""

LINK_GRAPH_SUMMARY_SQL = f"""{_SQL_COMPONENTS}
SELECT (SELECT count(*) FROM valid) AS lines, (SELECT count(*) FROM vertices) AS vertices,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(*) FROM sources s WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = s.id)) AS orphans,
       (SELECT count(*) FROM in_counts c WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.id = c.id)) AS dangling,
       (SELECT count(DISTINCT component) FROM labels) AS components
"""
