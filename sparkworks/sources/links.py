"""Parsing an adjacency list (``SRC: DST DST …`` per line) into a link graph.

A line is split on runs of ASCII whitespace.  It is valid when its first piece
is an ASCII-digit integer followed by exactly one colon and every later piece
is an ASCII-digit integer, all within 64 bits.  A line with no piece is blank
and skipped silently; any other line is bad as a whole and is quarantined.
Everything is one projection over the scan, so parsing streams with the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.parsing import ASCII_INTEGER_PATTERN, ascii_bigint
from sparkworks.functions.text import ASCII_WHITESPACE_PATTERN
from sparkworks.sources.text_files import read_numbered_lines

BLANK, NO_COLON, BAD_SOURCE, BAD_TARGET, VALID = (
    "blank", "no_colon", "bad_source", "bad_target", "valid")
LINE_KINDS = (BLANK, NO_COLON, BAD_SOURCE, BAD_TARGET, VALID)

_EDGE_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def _pieces(text: Column) -> Column:
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), _EDGE_WHITESPACE, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ASCII_WHITESPACE_PATTERN))


def _is_int(piece: Column) -> Column:
    return piece.rlike(ASCII_INTEGER_PATTERN) & piece.try_cast("bigint").isNotNull()


def classify_lines(lines: DataFrame, text_col: str = "text",
                   keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Each line with its kind, parsed source and target pieces.

    Columns: ``keep``, text, kind, src (bigint or NULL), targets (array of the
    pieces after the first).
    """
    # The pieces come out of a generator, so the optimizer cannot push the
    # validity filters below it and re-split the line for every condition.
    parsed = lines.select(*keep, F.col(text_col).alias("text"),
                          F.explode(F.array(_pieces(F.col(text_col)))).alias("_p"))
    first = F.get(F.col("_p"), 0)
    rest = F.slice(F.col("_p"), 2, F.greatest(F.size("_p") - 1, F.lit(0)))
    head = F.regexp_replace(first, ":$", "")
    src = ascii_bigint(head)
    kind = (F.when(F.size("_p") == 0, F.lit(BLANK))
            .when(~first.endswith(":"), F.lit(NO_COLON))
            .when(head.contains(":") | src.isNull(), F.lit(BAD_SOURCE))
            .when(~F.forall(rest, _is_int), F.lit(BAD_TARGET))
            .otherwise(F.lit(VALID)))
    return parsed.select(*keep, "text", kind.alias("kind"),
                         F.when(kind == VALID, src).alias("src"), rest.alias("targets"))


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid lines as (line_no, src, dsts array<bigint>)."""
    return (classified.where(F.col("kind") == VALID)
            .select("line_no", "src",
                    F.transform("targets", lambda p: p.cast("bigint")).alias("dsts")))


def edges_of(valid: DataFrame) -> DataFrame:
    """One row per target of a valid line, repeats kept: (line_no, src, dst)."""
    return valid.select("line_no", "src", F.explode("dsts").alias("dst"))


def vertices_of(valid: DataFrame) -> DataFrame:
    """Every source and target of valid lines, once each: (id)."""
    ids = valid.select(F.explode(F.concat(F.array("src"), F.col("dsts"))).alias("id"))
    return ids.distinct()


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Bad lines (not blank, not valid): (line_no, text, reason)."""
    return (classified.where(~F.col("kind").isin(BLANK, VALID))
            .select("line_no", "text", F.col("kind").alias("reason")))


def validation_report(classified: DataFrame) -> DataFrame:
    """Lines and target pieces per kind; all five kinds, zeros included."""
    spark = classified.sparkSession
    kinds = spark.createDataFrame([(k,) for k in LINE_KINDS], "kind string")
    counts = classified.groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("kind") == BLANK, 0).otherwise(F.size("targets")))
        .cast("bigint").alias("targets"))
    zero = F.lit(0).cast("bigint")
    every_kind = counts.unionByName(kinds.select("kind", zero.alias("lines"),
                                                 zero.alias("targets")))
    return every_kind.groupBy("kind").agg(F.sum("lines").cast("bigint").alias("lines"),
                                          F.sum("targets").cast("bigint").alias("targets"))


def read_adjacency(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse an adjacency text file or folder: (vertices(id), edges(src, dst), quarantine)."""
    classified = classify_lines(read_numbered_lines(spark, path))
    valid = valid_lines(classified)
    return vertices_of(valid), edges_of(valid).select("src", "dst"), quarantine_of(classified)
