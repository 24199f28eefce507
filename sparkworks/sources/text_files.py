"""Plain-text sources and sinks: lines, side lists and key<TAB>value folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder: (text)."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as (line_no, text), line_no ascending in file order.

    ``line_no`` is unique and increases along the file (partition by
    partition) but is not dense; the sampling operators turn it into dense
    0-based positions.  No shuffle is involved.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        F.col("value").alias("text"))


def read_list(spark: SparkSession, path: str, col: str = "value") -> DataFrame:
    """A side list, one entry per line, neither trimmed nor lower-cased."""
    return spark.read.text(path).withColumnRenamed("value", col)


def read_delimiters(spark: SparkSession, path: str) -> str:
    """Every character of a delimiter file, plus newline, as one string.

    ``path`` may be a folder of any number of files.  Only distinct characters
    reach Spark's driver.
    """
    return distinct_characters(spark.read.text(path, wholetext=True), "value") + "\n"


def distinct_characters(df: DataFrame, col: str) -> str:
    """Every character of a text column once; at most as many as Unicode has."""
    text = F.col(col)
    each = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))
    characters = df.where(F.length(text) > 0).select(F.explode(each).alias("c")).distinct()
    return "".join(sorted(r.c for r in characters.collect()))


def split_key_value(line: Column) -> tuple[Column, Column]:
    """Key and value of a line split at its first tab; no tab gives an empty value."""
    parts = F.split(line, "\t", 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a key<TAB>value folder as (key, value) strings."""
    key, value = split_key_value(F.col("value"))
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines (the key alone for a NULL value).

    Fails if the folder exists.  ``single_file`` keeps a sorted top-N result in
    one ordered file; it is meant only for results of bounded size.
    """
    cols = [F.col(key).cast("string")]
    if value is not None:
        cols.append(F.col(value).cast("string"))
    out = df.select(F.concat_ws("\t", *cols).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def format_cluster(cluster: Column, names: Column) -> Column:
    """A cluster as text: ``(cluster,[name, name])``."""
    return F.concat(F.lit("("), cluster.cast("string"), F.lit(",["),
                    F.array_join(names, ", "), F.lit("])"))


def format_prediction(prediction: Column, features: Column) -> Column:
    """A prediction as text: ``(1.0,[0.5,2.0])``."""
    feats = F.transform(features, lambda x: x.cast("string"))
    return F.concat(F.lit("("), prediction.cast("string"), F.lit(",["),
                    F.array_join(feats, ","), F.lit("])"))


def write_text(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row; fails if the folder exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
