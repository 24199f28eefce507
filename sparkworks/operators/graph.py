"""Iterative graph algorithms as rounds of DataFrame joins and aggregates.

Each round's result is checkpointed to the session's checkpoint folder, which
cuts the lineage (plans would otherwise grow every round) and lets a round
survive the loss of an executor.  Loops stop at a fixed point and raise if a
round cap is reached, so a partial answer is never returned.

* Connected components use alternating large-star / small-star contraction
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  which needs O(log² n) rounds instead of one round per unit of diameter.
* Shortest hop counts use breadth-first search: each round joins the current
  frontier with the adjacency and drops vertices already reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from sparkworks.session import checkpoint_dir

UNREACHABLE = 2147483647
# Links of one vertex that stay together; a vertex with more has them in several parts.
LINKS_PER_PART = 100_000


class NotConvergedError(RuntimeError):
    """An iterative algorithm hit its round cap before reaching a fixed point."""


def _partitioned_checkpoint(df: DataFrame, *cols: str) -> DataFrame:
    """Store rows hash-partitioned by columns, in a way that later joins know of.

    A plan under adaptive execution doesn't tell its partitioning, so that is
    off while the rows are stored.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(int(conf.get("spark.sql.shuffle.partitions")), *cols).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def _split_links(links: DataFrame, links_per_part: int) -> tuple[DataFrame, DataFrame]:
    """Links stored by source, those of a hot source spread over several parts.

    A row has ``src``, ``part``, its place among the parts of the source, and the
    array ``links``, so that a round reads and joins far fewer rows than there are
    links.  Each link also has ``parts``, the number of parts in which the links of
    its ``dst`` lie.  So whoever arrives at a vertex knows where its links are.
    Also returns ``id`` and ``parts`` of the hot sources; all others have one part.
    """
    hot = (links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > links_per_part)
           .select("id", F.ceil(F.col("_n") / links_per_part).cast("int").alias("parts")).checkpoint())
    side = bounded_broadcast(hot)
    split = (links.join(side.select(F.col("id").alias("src"), F.col("parts").alias("_own")), "src", "left")
             .join(side.select(F.col("id").alias("dst"), "parts"), "dst", "left")
             .select(*links.columns, F.pmod(F.hash("dst"), F.coalesce("_own", F.lit(1))).alias("part"),
                     F.coalesce("parts", F.lit(1)).alias("parts")))
    rows = split.groupBy("src", "part").agg(
        F.collect_list(F.struct(*[c for c in links.columns if c != "src"], "parts")).alias("links"))
    return _partitioned_checkpoint(rows, "src", "part"), hot


def _at_parts(vertices: DataFrame) -> DataFrame:
    """One row for each part of the vertices' links: ``src``, ``part`` and the other columns."""
    others = [c for c in vertices.columns if c not in ("id", "parts")]
    return vertices.select(F.col("id").alias("src"), *others,
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))


def _along(vertices: DataFrame, flow: DataFrame) -> DataFrame:
    """Each link of the vertices with the values of its source; ``flow`` is from :func:`_split_links`."""
    # The vertices of a partition are few beside their links, which so need no sort.
    starts = _at_parts(vertices)
    return starts.hint("shuffle_hash").join(flow, ["src", "part"]).select(*starts.columns, F.inline("links"))


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every (a, b), a > b, is a leaf-to-centre edge of a star.

    That holds when each ``a`` has one row and no ``b`` is itself an ``a``;
    such a set is a fixed point of both star operations.  Both conditions are
    checked in one aggregation over the vertices.
    """
    leaves = pairs.select(F.col("a").alias("id"), F.lit(1).alias("_leaf"), F.lit(0).alias("_centre"))
    centres = pairs.select(F.col("b").alias("id"), F.lit(0).alias("_leaf"), F.lit(1).alias("_centre"))
    per_vertex = leaves.unionByName(centres).groupBy("id").agg(
        F.sum("_leaf").alias("_l"), F.max("_centre").alias("_c"))
    broken = per_vertex.where((F.col("_l") > 1) | ((F.col("_l") > 0) & (F.col("_c") > 0)))
    return broken.limit(1).count() == 0


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    sym = (pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
           .unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))))
    # Stored, because adaptive execution splits a hot centre only beside a plain scan.
    low = sym.groupBy("u").agg(F.min("v").alias("_min")).checkpoint()
    joined = sym.join(low, "u")
    return (joined.where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.least("u", "_min").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = pairs.groupBy("a").agg(F.min("b").alias("_m")).checkpoint()
    joined = pairs.join(low, "a")
    return (joined.select(F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b"))
                          .alias("a"), F.col("_m").alias("b")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest id of its undirected component: (id, component).

    Edge direction, repeats and self-links are ignored; an isolated vertex is
    its own component.  Raises :class:`NotConvergedError` at the round cap.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .distinct().checkpoint(eager=True))
    for _ in range(max_rounds):
        if _is_star_forest(pairs):
            break
        pairs = _small_star(_large_star(pairs).checkpoint()).checkpoint()
    else:
        if not _is_star_forest(pairs):
            raise NotConvergedError(
                f"connected components did not converge in {max_rounds} rounds")
    labels = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (vertices.select("id").join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 5e-4, steps: int = 4, max_rounds: int = 100,
              links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Importance of each vertex by the importance of those that link to it: (id, score).

    Scores sum to 1.  Repeated edges and self-links count; a vertex without
    outgoing edges gives its score to all vertices alike, which only scales the
    result.  So every vertex starts with weight 1 and passes ``damping`` of what it
    received along its edges.  It keeps the total, and lets small amounts wait until
    they add up, so that later steps move little.

    A round is ``steps`` steps in one plan.  The search ends when no more than
    ``tolerance`` waits at any vertex.  As each started with 1, passing on the rest
    could add at most that share to any total.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    links = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n")).join(out, "src")
             .select("src", "dst", (F.col("_n") / F.col("_out")).alias("weight"), F.lit(0.0).alias("own")))
    # An edge of weight 0 to itself carries a vertex's own totals through each step.
    own = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                          F.lit(0.0).alias("weight"), F.lit(1.0).alias("own"))
    flow, hot = _split_links(links.unionByName(own), links_per_part)
    state = vertices.join(bounded_broadcast(hot), "id", "left").select(
        "id", F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(1.0).alias("waiting"), F.lit(1.0).alias("total"))
    moves = F.col("waiting") > tolerance / 4
    for _ in range(max_rounds):
        for _ in range(steps):
            moved = (_along(state, flow).where(moves | (F.col("own") > 0)).groupBy("dst")
                     .agg((F.sum(F.when(moves, F.col("waiting") * F.col("weight")).otherwise(0.0)) * damping).alias("step"),
                          F.sum(F.when(moves, 0.0).otherwise(F.col("waiting") * F.col("own"))).alias("kept"),
                          F.sum(F.col("total") * F.col("own")).alias("total"), F.max("parts").alias("parts")))
            state = moved.select(F.col("dst").alias("id"), "parts", (F.col("kept") + F.col("step")).alias("waiting"),
                                 (F.col("total") + F.col("step")).alias("total"))
        state = state.checkpoint()
        most, total = state.agg(F.max("waiting"), F.sum("total")).first()
        if total is None:
            return state.select("id", F.col("total").alias("score"))
        if most <= tolerance:
            return state.select("id", (F.col("total") / F.lit(total)).alias("score"))
    raise NotConvergedError(f"page scores did not settle in {max_rounds} rounds")


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int,
                   unreachable: int | None = None, max_rounds: int | None = None,
                   within: int | None = None, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Fewest directed hops from ``source`` to every vertex: (id, distance).

    Unreachable vertices get NULL, or ``unreachable`` when given (for example
    :data:`UNREACHABLE`).  A source that is not a vertex reaches nothing.
    ``within`` ends the search after so many hops; vertices farther away then
    count as unreachable.
    """
    checkpoint_dir(edges.sparkSession)
    # Links and reached vertices stay where they are stored; a round shuffles only its frontier.
    adjacency, hot = _split_links(
        edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), links_per_part)
    start = vertices.where(F.col("id") == F.lit(source)).select("id").limit(1).join(hot, "id", "left")
    frontier = _partitioned_checkpoint(start.select(
        "id", F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(0).cast("bigint").alias("distance")), "id")
    reached, size, distance = frontier, frontier.count(), 0
    while size and (within is None or distance < within):
        if max_rounds is not None and distance >= max_rounds:
            raise NotConvergedError(f"search did not finish in {max_rounds} rounds")
        distance += 1
        side = _at_parts(frontier.drop("distance"))
        found = ((F.broadcast(side) if size <= DEFAULT_BROADCAST_ROWS else side.hint("merge"))
                 .join(adjacency, ["src", "part"]).select(F.inline("links"))
                 .groupBy(F.col("dst").alias("id")).agg(F.max("parts").alias("parts"))
                 .join(reached.select("id"), "id", "left_anti"))
        frontier = _partitioned_checkpoint(
            found.withColumn("distance", F.lit(distance).cast("bigint")), "id")
        size = frontier.count()
        reached = reached.unionByName(frontier)
    result = reached.select("id", "distance")
    dist = F.col("distance")
    if unreachable is not None:
        dist = F.coalesce(dist, F.lit(unreachable).cast("bigint"))
    return vertices.select("id").join(result, "id", "left").select("id", dist.alias("distance"))
