"""Mixing sources to target weights.

Sources form a tree, such as domain, language, source.  A token budget flows
down the tree by the weights of the nodes.  A subtree can't take more than its
tokens times the number of epochs allowed; what it leaves goes to its siblings
by their weights, and only what all siblings leave goes back to the level above.

Every leaf then gives whole epochs and a prefix of one more.  Each epoch has
its own seeded order.  The end of the prefix is found from token sums of hash
ranges, so no leaf is sorted as a whole, however large it is.

Null node names read as empty text; null and empty texts count no tokens.
Leaves without tokens or with weight 0 give nothing.  Rows that repeat an id are
documents of their own, drawn one after the other; which comes first is open.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

_RANGE_BITS = 12


def share_budget(budget: float, weights: Sequence[float], room: Sequence[float]) -> list[float]:
    """Parts of a budget by weight, none above its room; shortages go to the others by weight."""
    parts, open_ = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and room[i] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if budget * weights[i] / total >= room[i] - parts[i]}
        if not full:
            for i in open_:
                parts[i] += budget * weights[i] / total
            break
        for i in full:
            budget -= room[i] - parts[i]
            parts[i] = room[i]
        open_ -= full
    return parts


def leaf_budgets(tokens: Mapping[tuple[str, ...], int], weights: Mapping[tuple[str, ...], float], budget: float,
                 most_epochs: float, above: tuple[str, ...] = ()) -> dict[tuple[str, ...], float]:
    """Budget of each leaf; ``weights`` maps paths of nodes to weights (1 where absent)."""
    depth = len(above)
    if above in tokens:
        return {above: budget}
    children = sorted({leaf[:depth + 1] for leaf in tokens if leaf[:depth] == above})

    def usable(node: tuple[str, ...]) -> float:
        if node in tokens:
            return tokens[node] * most_epochs
        below = {leaf[:len(node) + 1] for leaf in tokens if leaf[:len(node)] == node}
        return sum(usable(c) for c in below if weights.get(c, 1.0) > 0)

    parts = share_budget(budget, [weights.get(c, 1.0) for c in children], [usable(c) for c in children])
    found: dict[tuple[str, ...], float] = {}
    for child, part in zip(children, parts):
        found |= leaf_budgets(tokens, weights, part, most_epochs, child)
    return found


def count_words(text_col: str = "text") -> Column:
    """Words between white space, the default measure of tokens."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                share: float = 0.5, most_epochs: int = 4, seed: int = 0, tokens: Column | None = None,
                id_col: str = "doc_id", epoch_col: str | None = "_epoch") -> DataFrame:
    """Documents drawn to the target weights, one row per use, numbered by ``epoch_col`` unless that is None.

    ``levels`` maps the names of the tree's levels, top first, to their
    columns; ``share`` is the budget as a share of all tokens.  The documents keep
    all their columns, so ``epoch_col`` must be a new name.
    """
    if epoch_col in docs.columns:
        raise ValueError(f"the documents have a column {epoch_col} already")
    spark, own = docs.sparkSession, "_mix"
    while any(c.lower().startswith(own) for c in docs.columns):
        own = f"_{own}"
    words, whole, rest, place, band, end, before, total, uses, epoch = (
        f"{own}_{n}" for n in ("words", "whole", "rest", "place", "band", "end", "before", "total", "uses", "epoch"))
    names = [f"{own}_level_{n}" for n in levels]
    rows = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
                            | {words: count_words() if tokens is None else tokens})
    # One row per leaf of the tree reaches the driver.
    known = {tuple(r[n] for n in names): r[total] for r in rows.groupBy(*names).agg(F.sum(words).alias(total)).collect()}
    budgets = leaf_budgets({k: v for k, v in known.items() if v}, weights, share * sum(known.values()), most_epochs) if any(known.values()) else {}
    plan = spark.createDataFrame(
        [(*leaf, int(part / known[leaf] + 1e-9), float(part - int(part / known[leaf] + 1e-9) * known[leaf])) for leaf, part in budgets.items()],
        ", ".join([*(f"`{n}` string" for n in names), f"{whole} int", f"{rest} double"]))
    drawn = (rows.join(F.broadcast(plan), names).withColumn(place, F.xxhash64(F.lit(seed), F.col(whole), F.col(id_col)))
             .withColumn(band, F.shiftrightunsigned(place, 64 - _RANGE_BITS)))

    order = W.Window.partitionBy(*names).orderBy(band)
    ends = (drawn.groupBy(*names, rest, band).agg(F.sum(words).alias(total))
            .withColumn(before, F.sum(total).over(order) - F.col(total))
            .where(F.col(before) < F.col(rest)).groupBy(*names).agg(F.max(band).alias(end), F.max(before).alias(before)))
    # One row per leaf again.
    drawn = drawn.join(F.broadcast(ends), names, "left")
    inside = F.col(band) < F.coalesce(end, F.lit(-1))
    within = W.Window.partitionBy(*names).orderBy(F.shiftrightunsigned(place, 1), id_col).rowsBetween(W.Window.unboundedPreceding, 0)
    at_end = (drawn.where(F.col(band) == F.col(end))
              .withColumn(total, F.col(before) + F.sum(words).over(within))
              .withColumn(uses, F.col(whole) + (F.col(total) <= F.col(rest)).cast("int")).drop(total))
    others = drawn.where(F.col(end).isNull() | (F.col(band) != F.col(end))).withColumn(
        uses, F.col(whole) + inside.cast("int"))
    found = others.unionByName(at_end).where(F.col(uses) > 0).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col(uses))).alias(epoch))
    return found.withColumnRenamed(epoch, epoch_col) if epoch_col else found.drop(epoch)
