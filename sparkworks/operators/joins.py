"""Joins against side tables whose size is checked before broadcasting.

A side list (stop words, a league, drawn positions, declared families) is
usually tiny, but nothing stops a user from passing a large one.  The check
reads at most ``max_rows + 1`` rows of the side, so it costs almost nothing,
and a side above the bound falls back to an ordinary shuffle join.  That join
is asked for by a hint: Spark would otherwise broadcast the other table when it
takes that for small, and it takes exploded rows for as small as their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; a few MB for the narrow sides used here.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when the side holds at most ``max_rows`` rows."""
    return side.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The side with a broadcast hint if its size is within the bound, else one for a shuffle join."""
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side.hint("merge")


def join_small(big: DataFrame, side: DataFrame, on: str | list[str] | Column,
               how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a side table, broadcasting the side only when it is small."""
    return big.join(bounded_broadcast(side, max_rows), on, how)
