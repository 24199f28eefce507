"""Ranked word search over stored texts, by an inverted index.

An index lies under one folder on shared storage: ``texts`` holds each distinct
text, ``postings`` one row per word and text, partitioned by a hash of the word, and
``size`` the number of texts and their mean length.  A search reads only the
postings of its words, and the texts of its results.

Texts are ranked by Okapi BM25: rare words weigh more, repeats add less and less,
and long texts need more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 64
#: How fast repeats of a word stop to count, and how much a text's length matters.
REPEATS, LENGTH = 1.2, 0.75


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets)).cast("int")


def build_index(rows: DataFrame, words: Column, path: str, buckets: int = BUCKETS) -> None:
    """Write an index of (line_no, text) rows; ``words`` gives the words of ``text``.

    Equal texts are one, with their smallest line_no; texts without words are left out.
    """
    texts = rows.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("line_no").alias("line_no"))
    texts.select("line_no", "text", words.alias("words")).where(F.size("words") > 0).write.parquet(f"{path}/texts")
    stored = rows.sparkSession.read.parquet(f"{path}/texts")
    postings = stored.select("line_no", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "word", "line_no", "length").agg(F.count(F.lit(1)).cast("int").alias("times"))
    # A frequent word is split over tasks, and rare ones share files.
    (postings.withColumn("bucket", _bucket(F.col("word"), buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    stored.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("words")).alias("mean_length"),
               F.lit(buckets).alias("buckets")).write.parquet(f"{path}/size")


def search(spark: SparkSession, path: str, searches: Sequence[str], words: Column, n: int = 10) -> DataFrame:
    """The ``n`` best texts for each search: search, rank, line_no, text, score.

    ``words`` gives the words of a search in ``text``; repeats count once.  Scores are
    rounded to 6 decimals; a tie goes to the smaller line_no.
    """
    size = spark.read.parquet(f"{path}/size").first()
    asked = [(r.text, word) for r in spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "text string").select(
        "text", F.array_distinct(words).alias("words")).collect() for word in r.words]
    wanted = F.broadcast(spark.createDataFrame(asked, "search string, word string"))
    known = sorted({word for _, word in asked})
    buckets = [r[0] for r in spark.createDataFrame([(w,) for w in known], "word string").select(
        _bucket(F.col("word"), size.buckets)).distinct().collect()]
    schema = "word string, line_no bigint, length int, times int, bucket int"
    postings = spark.read.schema(schema).parquet(f"{path}/postings").where(
        F.col("bucket").isin(buckets) & F.col("word").isin(known))
    holding = F.broadcast(postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding")))  # one row per asked word
    rarity = F.log1p((F.lit(size.texts) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    slack = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(size.mean_length))
    part = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + slack)
    scored = (postings.join(holding, "word").join(wanted, "word").groupBy("search", "line_no")
              .agg(F.round(F.sum(part), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "line_no")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    texts = spark.read.parquet(f"{path}/texts").select("line_no", "text")
    return texts.join(F.broadcast(best), "line_no").select("search", "rank", "line_no", "text", "score")
