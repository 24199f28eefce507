"""Approximate counting with mergeable sketches built into Spark.

* Distinct counts use the HyperLogLog sketch behind ``hll_sketch_agg`` with
  2^lg_k registers (relative standard error about 1.04 / sqrt(2^lg_k), 0.2 %
  at the default lg_k = 18); a partition keeps one sketch of at most
  2^lg_k bytes, and partial sketches merge in the final aggregate.
* Heavy hitters use the frequent-items sketch behind ``approx_top_k``.  One
  pass builds a sketch of bounded size per partition and merges them; a
  second pass counts only the surviving candidates exactly, against a
  broadcast list of bounded size, so the answer has no count error at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items a frequent-items sketch tracks: its count error is about 3.5 / items
# of the stream length (under 2e-4 here), well inside the bounds the callers
# promise, and its state stays bounded whatever the vocabulary.  Partial
# sketches are merged in one final task, so this also bounds that merge.
DEFAULT_SKETCH_ITEMS = 20_000
_MAX_SKETCH_ITEMS = 1_000_000


def approx_distinct(tokens: DataFrame, col: str = "word", lg_k: int = 18) -> DataFrame:
    """One row: tokens (exact) and distinct_words (HyperLogLog estimate)."""
    return tokens.agg(F.count(F.col(col)).alias("tokens"),
                      F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")
                      .alias("distinct_words"))


def heavy_hitters(tokens: DataFrame, phi: float = 0.001, col: str = "word",
                  sketch_items: int | None = None) -> DataFrame:
    """Words occurring at least ``phi`` times the token count: word, est_count.

    The first pass keeps the ``ceil(2 / phi)`` largest sketch estimates as
    candidates; any word at or above the threshold is among them because the
    sketch error is far below ``phi / 4`` of the tokens.  The second pass
    counts the candidates exactly, so ``est_count`` is the true count.  Should
    the candidate list be full with estimates near the threshold, every word
    is counted exactly instead, so no heavy word can be missed.  So it is for a
    ``phi`` that would need a sketch of more than a million items.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must lie strictly between 0 and 1")
    candidates_n = math.ceil(2 / phi)
    items = max(sketch_items or DEFAULT_SKETCH_ITEMS, 8 * candidates_n)
    words = tokens.select(F.col(col).alias("word")).where(F.col("word").isNotNull())
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    if items > _MAX_SKETCH_ITEMS:
        least = phi * (counts.agg(F.sum("est_count")).first()[0] or 0)
        return counts.where(F.col("est_count") >= F.lit(least))
    sketch = words.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(word, {candidates_n}, {items})").alias("top"))
    row = sketch.first()
    total = row["total"]
    if not total:
        return words.sparkSession.createDataFrame([], "word string, est_count bigint")
    top = row["top"]
    threshold = phi * total
    if len(top) >= candidates_n and min(r["count"] for r in top) >= threshold / 2:
        # The candidate list may have been cut above the threshold: count
        # every word exactly instead of trusting the cut.
        return counts.where(F.col("est_count") >= F.lit(threshold))
    # At most ceil(2 / phi) words: a proven bound, so broadcasting is safe.
    candidates = words.sparkSession.createDataFrame([(r["item"],) for r in top], "word string")
    exact = (words.join(F.broadcast(candidates), "word", "left_semi")
             .groupBy("word").agg(F.count(F.lit(1)).alias("est_count")))
    return exact.where(F.col("est_count") >= F.lit(threshold))
