"""Link analysis over an edge table ``(src, dst)``: in-degrees, orphans, leagues.

In-degree is heavily skewed (a few pages are linked from everywhere), so every
operator aggregates before it joins: ``groupBy`` combines hot keys map-side,
and the joins that follow see one row per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.joins import bounded_broadcast
from sparkworks.operators.words import top_ascending


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Edges pointing to each page, repeats and self-links counted: (id, count)."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("count"))


def distinct_sources(valid: DataFrame) -> DataFrame:
    """Pages heading at least one valid line: (id)."""
    return valid.select(F.col("src").alias("id")).distinct()


def orphan_pages(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Sources never linked to: (id).  A self-link stops a page being an orphan."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    return sources.join(targets, "id", "left_anti")


def dangling_targets(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Linked pages that head no valid line: (id, in_links)."""
    counts = in_link_counts(edges).withColumnRenamed("count", "in_links")
    return counts.join(sources, "id", "left_anti")


def top_linked_pages(edges: DataFrame, n: int = 10) -> DataFrame:
    """The n greatest (count, id) pairs, ascending by (count, id): (id, count)."""
    return top_ascending(in_link_counts(edges), n, key="id").select("id", "count")


def league_members(league: DataFrame, col: str = "page_id") -> DataFrame:
    """Distinct league ids: (id)."""
    return league.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()


def league_in_link_counts(edges: DataFrame, members: DataFrame) -> DataFrame:
    """In-link counts of league members that have any: (id, count).

    Edges are counted first, so a page linked from everywhere enters the join
    as one row, however large the league is.
    """
    return in_link_counts(edges).join(members.select("id"), "id", "left_semi")


def league_rank(counts: DataFrame) -> DataFrame:
    """Rank = number of members with strictly fewer in-links: (id, rank).

    Ranks come from a table of member counts per distinct in-link value; its
    exclusive running sum is the rank of that value.  The distinct values are
    few (at most about the square root of twice the edge count), so the
    ordered window runs over a small table, and it is joined back on the value.
    Rows are ordered by (count, id).
    """
    per_value = counts.groupBy("count").agg(F.count(F.lit(1)).alias("_members"))
    before = Window.orderBy("count").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select("count", F.coalesce(F.sum("_members").over(before), F.lit(0))
                             .cast("bigint").alias("rank"))
    return (counts.join(bounded_broadcast(ranks), "count")
            .orderBy("count", "id").select("id", "rank"))


def unlinked_members(members: DataFrame, sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Members that no edge points to: (id, known), known when the id heads a valid line."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    unlinked = members.join(targets, "id", "left_anti")
    flagged = sources.select("id", F.lit(True).alias("known"))
    return (unlinked.join(flagged, "id", "left")
            .select("id", F.coalesce("known", F.lit(False)).alias("known")))


def in_degree_per_vertex(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """In-link count of every vertex, zero included: (id, in_links).

    Vertices are sources and targets; a union of (dst, 1) and (src, 0) rows,
    summed per id, gives every vertex its count without a join.
    """
    ones = edges.select(F.col("dst").alias("id"), F.lit(1).alias("_c"))
    zeros = sources.select("id", F.lit(0).alias("_c"))
    return ones.unionByName(zeros).groupBy("id").agg(
        F.sum("_c").cast("bigint").alias("in_links"))


def in_degree_histogram(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages per in-link count, zero included: (in_links, pages)."""
    per_vertex = in_degree_per_vertex(sources, edges)
    return per_vertex.groupBy("in_links").agg(F.count(F.lit(1)).alias("pages"))
