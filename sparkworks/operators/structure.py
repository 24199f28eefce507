"""How vertices hang together: mutual reachability, triangles, cores and reach.

Values travel along links in rounds, as in :mod:`sparkworks.operators.graph`: links
are stored once by source, those of a hot source in several parts, and a round
shuffles one value per vertex and partition.  Several steps share a plan, and its
result is checkpointed.  Loops end at a fixed point, when a step changes nothing, and
raise if a round cap is reached, so a partial answer is never returned.

Edges have ``src`` and ``dst``, vertices an ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.graph import LINKS_PER_PART, NotConvergedError, _along, _at_parts, _split_links
from sparkworks.operators.joins import bounded_broadcast
from sparkworks.session import checkpoint_dir

STEPS_PER_ROUND = 4
#: Vertices from which the search for large components starts.
HUBS = 100
#: A sketch of 2^11 registers: a standard error of about 2.3 per cent.
REACH_SKETCH_BITS = 11


def _smallest_leading_here(links: DataFrame, starts: DataFrame, max_rounds: int, links_per_part: int) -> DataFrame:
    """The smallest value among the starts from which links lead to each vertex, itself included: (id, value).

    Vertices that no start leads to have no row.  Only those whose value is new pass
    it on, so a link carries far fewer values than there are steps.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    # A link to itself keeps a vertex's own value through each step.
    flow, hot = _split_links(links.select("src", "dst").unionByName(ends.withColumn("dst", F.col("src"))), links_per_part)
    state = starts.join(bounded_broadcast(hot), "id", "left").select(
        "id", "value", F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(True).alias("new"))
    own = F.col("src") == F.col("dst")
    only_itself = F.array(F.struct(F.col("src").alias("dst"), F.col("own_parts").alias("parts")))
    for _ in range(max_rounds):
        for _ in range(STEPS_PER_ROUND):
            starts = _at_parts(state.withColumn("own_parts", F.col("parts"))).hint("shuffle_hash")
            arrived = (starts.join(flow, ["src", "part"])
                       .select("src", "value", F.inline(F.when(F.col("new"), F.col("links")).otherwise(only_itself)))
                       .groupBy(F.col("dst").alias("id"))
                       .agg(F.min("value").alias("value"), F.min(F.when(own, F.col("value"))).alias("before"),
                            F.max("parts").alias("parts")))
            state = arrived.select("id", "value", "parts", (F.col("before").isNull() | (F.col("value") < F.col("before"))).alias("new"))
        state = state.checkpoint()
        if state.where("new").isEmpty():
            return state.select("id", "value")
    raise NotConvergedError(f"values did not settle in {max_rounds} rounds")


def _on_circles(links: DataFrame, max_rounds: int, least_share: float = 0.0) -> DataFrame:
    """Links less those of vertices that no link leads to, or none leaves, again and again.

    Ends once a pass takes away no more than ``least_share`` of the links.
    """
    n = links.count()
    for _ in range(max_rounds):
        entered = links.select(F.col("dst").alias("src")).distinct()
        left = links.select(F.col("src").alias("dst")).distinct()
        links = links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").checkpoint()
        before, n = n, links.count()
        if before - n <= least_share * before:
            return links
    raise NotConvergedError(f"trimming did not finish in {max_rounds} rounds")


def _hubs(links: DataFrame) -> DataFrame:
    """Vertices with many links both to and from them, numbered from 0 by how many: (id, value)."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("_out"), F.lit(0).alias("_in")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("_out"), F.lit(1).alias("_in")))))
    both = ends.groupBy("id").agg((F.sum("_out").cast("double") * F.sum("_in")).alias("_n"))
    top = both.orderBy(F.desc("_n"), "id").limit(HUBS)
    return top.select("id", (F.row_number().over(Window.orderBy(F.desc("_n"), "id")) - 1).cast("bigint").alias("value")).checkpoint()


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000,
                                  links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Label each vertex with the smallest id among those it reaches and is reached from: (id, component).

    Every vertex takes the smallest value that leads to it as its colour.  Those of
    a colour that lead back to where it started are a component.  The rest goes on
    with the links inside one colour, since no component has two.

    At first only hubs have a value.  They lie in the large components, which are so
    found while each link carries few values.  Then every vertex starts with its id.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    labels = links.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    for i in range(max_rounds):
        # What hangs on the large components is dropped more cheaply once they are gone.
        links = _on_circles(links, max_rounds, 0.0 if i else 0.1)
        if links.isEmpty():
            return vertices.select("id").join(labels, "id", "left").select(
                "id", F.coalesce("component", "id").alias("component"))
        starts = links.select(F.col("src").alias("id"), F.col("src").alias("value")).distinct() if i else _hubs(links)
        colours = _smallest_leading_here(links, starts, max_rounds, links_per_part)

        def coloured(end: str) -> DataFrame:
            return colours.select(F.col("id").alias(end), F.col("value").alias(f"_{end}"))

        inside = (links.join(coloured("src"), "src", "left").join(coloured("dst"), "dst", "left")
                  .where(F.col("_src").eqNullSafe(F.col("_dst"))).checkpoint())
        back = inside.where("_src IS NOT NULL").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        found = _smallest_leading_here(back, colours.join(starts, ["id", "value"]), max_rounds, links_per_part)
        if not i:
            smallest = found.groupBy("value").agg(F.min("id").alias("_least"))
            found = found.join(F.broadcast(smallest), "value").select("id", F.col("_least").alias("value"))
        labels = labels.unionByName(found.select("id", F.col("value").alias("component"))).checkpoint()
        links = (inside.select("src", "dst").join(found.select(F.col("id").alias("src")), "src", "left_anti")
                 .join(found.select(F.col("id").alias("dst")), "dst", "left_anti").checkpoint())
    raise NotConvergedError(f"components did not settle in {max_rounds} rounds")


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Different vertices joined by an edge in either direction, once each: (a, b), a < b."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                          F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
                        .alias("_l")).select("_l.*")


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Neighbours of each vertex and how many pairs of them are neighbours: (id, neighbours, triangles, clustering).

    Every pair points to the vertex with more neighbours.  Then no vertex has more
    than about the root of twice the number of pairs ahead of it, so looking for
    the third side from there bounds the work of hot vertices.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = neighbour_pairs(edges).checkpoint()
    degrees = _both_ways(pairs).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def ranked(end: str) -> DataFrame:
        return degrees.select(F.col("id").alias(end), F.struct("n", "id").alias(f"_{end}"))

    ranks = pairs.join(ranked("a"), "a").join(ranked("b"), "b")
    ahead = ranks.select(F.least("_a", "_b")["id"].alias("low"), F.greatest("_a", "_b")["id"].alias("high")).checkpoint()
    wedges = (ahead.withColumnRenamed("high", "a").join(ahead.withColumnRenamed("high", "b"), "low")
              .where(F.col("a") < F.col("b")))
    corners = wedges.join(pairs, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("t"))
    n, t = F.coalesce("n", F.lit(0)), F.coalesce("t", F.lit(0))
    return (vertices.select("id").join(degrees, "id", "left").join(found, "id", "left")
            .select("id", n.alias("neighbours"), t.alias("triangles"),
                    F.when(n > 1, 2 * t / (n * (n - 1))).alias("clustering")))


def core_numbers(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000,
                 links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """The greatest k for which a vertex is in a set whose members have k neighbours in it: (id, core).

    Vertices start with their number of neighbours.  Then each takes the greatest
    k for which k neighbours have at least k, until nothing changes.  Values below
    all that fell in the last step are final, and no vertex above needs those
    neighbours.  So the search goes on without them once they are the majority.
    """
    checkpoint_dir(edges.sparkSession)
    links = _both_ways(neighbour_pairs(edges)).checkpoint()
    values = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("value")).checkpoint()
    # A link to itself tells a vertex its own value of the step before.
    links = links.unionByName(values.select(F.col("id").alias("src"), F.col("id").alias("dst")))
    from_above = Window.partitionBy("id").orderBy(F.col("value").desc())
    own = F.col("src") == F.col("dst")

    def lower(arrived: DataFrame) -> DataFrame:
        # One row per vertex and value, so a hot vertex has few.
        counts = arrived.groupBy(F.col("dst").alias("id"), "value").agg(
            F.count_if(~own).alias("_n"), F.max(F.when(own, F.col("value"))).alias("before"), F.max("parts").alias("parts"))
        return (counts.withColumn("_n", F.sum("_n").over(from_above)).groupBy("id")
                .agg(F.max(F.least("value", "_n")).alias("value"), F.max("parts").alias("parts"), F.max("before").alias("before")))

    final, size, flow = values.limit(0), values.count(), None
    for _ in range(max_rounds):
        if flow is None:
            flow, hot = _split_links(links, links_per_part)
            state = values.join(bounded_broadcast(hot), "id", "left").select(
                "id", "value", F.coalesce("parts", F.lit(1)).alias("parts"))
        for _ in range(STEPS_PER_ROUND):
            state = lower(_along(state.select("id", "value", "parts"), flow))
        state = state.checkpoint()
        fell = state.where("value < before").agg(F.min("value")).first()[0]
        if fell is None:
            cores = final.unionByName(state.select("id", "value"))
            return vertices.select("id").join(cores, "id", "left").select("id", F.coalesce("value", F.lit(0)).alias("core"))
        values = state.where(F.col("value") >= fell).select("id", "value")
        left = values.count()
        if 2 * left <= size:
            final, size = final.unionByName(state.where(F.col("value") < fell).select("id", "value")), left
            links = (flow.select("src", F.inline("links")).select("src", "dst")
                     .join(values.select(F.col("id").alias("src")), "src", "left_semi")
                     .join(values.select(F.col("id").alias("dst")), "dst", "left_semi").checkpoint())
            flow = None
    raise NotConvergedError(f"core numbers did not settle in {max_rounds} rounds")


def reach(vertices: DataFrame, edges: DataFrame, hops: int, sketch_bits: int = REACH_SKETCH_BITS,
          links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Estimated number of vertices at most ``hops`` links lead to, the vertex itself included: (id, pages).

    Each vertex keeps a distinct-count sketch and joins it, once per hop, with
    those of the vertices it links to.
    """
    checkpoint_dir(edges.sparkSession)
    back = (edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
            .unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))))
    flow, hot = _split_links(back, links_per_part)
    state = (vertices.groupBy("id").agg(F.hll_sketch_agg("id", F.lit(sketch_bits)).alias("seen"))
             .join(bounded_broadcast(hot), "id", "left").withColumn("parts", F.coalesce("parts", F.lit(1))))
    for _ in range(hops):
        state = _along(state, flow).groupBy(F.col("dst").alias("id")).agg(
            F.hll_union_agg("seen").alias("seen"), F.max("parts").alias("parts")).checkpoint()
    return state.select("id", F.hll_sketch_estimate("seen").alias("pages"))
