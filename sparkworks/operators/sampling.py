"""Positional access and repeatable sampling with replacement.

DataFrames carry no row positions, so :func:`with_positions` builds a dense
0-based rank by an ordering column in a distributed way: range-partition the
keys, sort within each partition, count each partition, and add the exclusive
running total of the partition sizes.  The ranged keys are checkpointed to the
session's checkpoint folder first, so the counts and the row numbers come from
one materialisation even if an executor is lost in between.

Draws are hash-based: draw ``k`` picks position ``h mod N`` where ``h`` is the
integer of the first 15 hex digits of SHA-1 of ``"<seed>:<k>"``.  The same
seed always gives the same rows, and the arithmetic is plain SQL, so any engine
can recompute it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.joins import bounded_broadcast
from sparkworks.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def normalize_seed(seed: str) -> str:
    """Lower-case the seed and strip characters up to U+0020 from both ends."""
    lowered = seed.lower()
    start, end = 0, len(lowered)
    while start < end and lowered[start] <= " ":
        start += 1
    while end > start and lowered[end - 1] <= " ":
        end -= 1
    return lowered[start:end]


def with_positions(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """(order_col, position): the 0-based rank of each row by a unique column."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (df.select(order_col)
            .repartitionByRange(n_parts, order_col)
            .sortWithinPartitions(order_col)
            .select(order_col, F.monotonically_increasing_id().alias("_mid"))
            .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part")
    sizes = keys.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to window and broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (keys.join(F.broadcast(offsets), F.shiftright(F.col("_mid"), _ROW_BITS) == F.col("_part"))
            .select(order_col, (F.col("_offset") + row_in_part).alias("position")))


def draw_positions(spark: SparkSession, seed: str, draws: int, n_rows: int) -> DataFrame:
    """(draw, position) for draws 0 to ``draws``-1 over ``n_rows`` rows."""
    text = F.concat(F.lit(normalize_seed(seed) + ":"), F.col("id").cast("string"))
    h = F.conv(F.substring(F.sha1(text), 1, 15), 16, 10).cast("bigint")
    return spark.range(draws).select(F.col("id").alias("draw"),
                                     F.pmod(h, F.lit(n_rows)).alias("position"))


def take_rows(df: DataFrame, order_col: str, positions: DataFrame) -> DataFrame:
    """Rows at the given 0-based positions, repeats kept: position, then df's columns.

    ``positions`` has a ``position`` column and may carry other columns (such
    as a draw number) that are kept.  Positions outside the table give nothing.
    """
    ranked = with_positions(df, order_col)
    picked = ranked.join(bounded_broadcast(positions), "position")
    wanted = bounded_broadcast(picked.select(order_col).distinct())
    lines = df.join(wanted, order_col, "left_semi")
    return picked.join(lines, order_col)


def take_positions(df: DataFrame, order_col: str, positions: Iterable[int]) -> DataFrame:
    """Rows at a literal list of positions; see :func:`take_rows`."""
    spark = df.sparkSession
    rows = [(int(p),) for p in positions]
    pos_df = spark.createDataFrame(rows, "position bigint")
    return take_rows(df, order_col, pos_df)


def sample_rows(df: DataFrame, order_col: str, seed: str, draws: int = 10_000) -> DataFrame:
    """Exactly ``draws`` rows drawn with replacement (none for an empty table).

    Returns draw, position and the columns of ``df``.
    """
    n_rows = df.count()
    spark = df.sparkSession
    if n_rows == 0:
        return take_rows(df, order_col, spark.createDataFrame([], "draw bigint, position bigint"))
    return take_rows(df, order_col, draw_positions(spark, seed, draws, n_rows))
