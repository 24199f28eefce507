"""Parsing comma-separated feature records into arrays of doubles.

Three record shapes:

* named points ``NAME,F1,…`` (the name kept exactly, spaces included);
* labelled rows ``F1,…,LABEL`` with a two-class label 0 or 1;
* scoring rows ``F1,…,?`` whose last field is a placeholder dropped unread.

A line holding only characters up to U+0020 is skipped.  Any other line that
does not parse is returned by the quarantine readers with a reason.  Parsing
is a projection of built-in expressions, so it runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.parsing import finite_double, split_fields
from sparkworks.functions.text import has_visible
from sparkworks.sources.text_files import read_numbered_lines

TOO_FEW_FIELDS, BAD_NUMBER, BAD_LABEL, BAD_WIDTH = (
    "too_few_fields", "bad_number", "bad_label", "bad_width")


def _numbers(fields: Column) -> Column:
    return F.transform(fields, finite_double)


def _all_numeric(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull())


def _non_blank(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("text").isNotNull() & has_visible(F.col("text")))


def classify_named_points(lines: DataFrame) -> DataFrame:
    """line_no, text, name, features, width, reason (NULL when valid)."""
    fields = split_fields(F.col("text"))
    staged = _non_blank(lines).select("line_no", "text", fields.alias("_f"))
    values = _numbers(F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0))))
    staged = staged.select("line_no", "text", F.get(F.col("_f"), 0).alias("name"),
                           values.alias("features"))
    reason = (F.when(F.size("features") < 1, F.lit(TOO_FEW_FIELDS))
              .when(~_all_numeric(F.col("features")), F.lit(BAD_NUMBER)))
    return staged.select("line_no", "text", "name", "features",
                         F.size("features").alias("width"), reason.alias("reason"))


def named_points(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Valid named points: line_no, name, features, width (of ``width`` if given)."""
    valid = classify_named_points(lines).where(F.col("reason").isNull())
    if width is not None:
        valid = valid.where(F.col("width") == F.lit(width))
    return valid.select("line_no", "name", "features", "width")


def named_point_quarantine(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Lines that are not valid points (or of another width): line_no, text, reason."""
    c = classify_named_points(lines)
    reason = F.col("reason")
    if width is not None:
        reason = F.coalesce(reason, F.when(F.col("width") != F.lit(width), F.lit(BAD_WIDTH)))
    return c.select("line_no", "text", reason.alias("reason")).where(F.col("reason").isNotNull())


def classify_labeled_rows(lines: DataFrame) -> DataFrame:
    """line_no, text, label, features, width, reason (NULL when valid)."""
    fields = split_fields(F.col("text"))
    staged = _non_blank(lines).select("line_no", "text", _numbers(fields).alias("_v"))
    n = F.size("_v")
    label = F.element_at(F.col("_v"), -1)
    features = F.slice("_v", 1, F.greatest(n - 1, F.lit(0)))
    reason = (F.when(n < 2, F.lit(TOO_FEW_FIELDS))
              .when(~_all_numeric(F.col("_v")), F.lit(BAD_NUMBER))
              .when(~label.isin(0.0, 1.0), F.lit(BAD_LABEL)))
    return staged.select("line_no", "text", label.alias("label"), features.alias("features"),
                         (n - 1).alias("width"), reason.alias("reason"))


def labeled_rows(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Valid labelled rows: line_no, label, features, width (of ``width`` if given)."""
    valid = classify_labeled_rows(lines).where(F.col("reason").isNull())
    if width is not None:
        valid = valid.where(F.col("width") == F.lit(width))
    return valid.select("line_no", "label", "features", "width")


def labeled_quarantine(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Lines that are not valid labelled rows (or of another width): line_no, text, reason."""
    c = classify_labeled_rows(lines)
    reason = F.col("reason")
    if width is not None:
        reason = F.coalesce(reason, F.when(F.col("width") != F.lit(width), F.lit(BAD_WIDTH)))
    return c.select("line_no", "text", reason.alias("reason")).where(F.col("reason").isNotNull())


def classify_scoring_rows(lines: DataFrame, width: int) -> DataFrame:
    """line_no, text, features, reason: every comma splits; the last field is dropped unread."""
    fields = F.split(F.col("text"), ",")
    staged = _non_blank(lines).select(
        "line_no", "text",
        _numbers(F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0)))).alias("features"))
    reason = (F.when(F.size("features") != F.lit(width), F.lit(BAD_WIDTH))
              .when(~_all_numeric(F.col("features")), F.lit(BAD_NUMBER)))
    return staged.select("line_no", "text", "features", reason.alias("reason"))


def scoring_rows(lines: DataFrame, width: int) -> DataFrame:
    return (classify_scoring_rows(lines, width).where(F.col("reason").isNull())
            .select("line_no", "features"))


def scoring_quarantine(lines: DataFrame, width: int) -> DataFrame:
    return (classify_scoring_rows(lines, width).where(F.col("reason").isNotNull())
            .select("line_no", "text", "reason"))


def read_named_vectors(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Named points of a comma-separated text file: line_no, name, features, width."""
    return named_points(read_numbered_lines(spark, path), width)


def read_labeled_vectors(spark: SparkSession, path: str, with_label: bool = True,
                         width: int | None = None) -> DataFrame:
    """Labelled rows (or, without label, scoring rows of ``width``) of a text file."""
    lines = read_numbered_lines(spark, path)
    if with_label:
        return labeled_rows(lines, width)
    if width is None:
        raise ValueError("scoring rows need their feature width")
    return scoring_rows(lines, width)
