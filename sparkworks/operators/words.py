"""Word counting, top-N ranking and statistics over text columns.

The plans these functions build are scan → generate (explode) → filter →
partial hash aggregate → exchange on the word → final aggregate, and, for
top-N, a per-partition bounded sort merged in one small step
(``TakeOrderedAndProject``).  Hot words are combined map-side before the
shuffle, so a word holding a third of all tokens costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.text import (
    BATCH_STOP_WORDS,
    TITLE_SPLIT_PATTERN,
    title_words,
)
from sparkworks.session import checkpoint_dir


def tokenize(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (),
             pattern: str = TITLE_SPLIT_PATTERN,
             stop_words: Iterable[str] | None = BATCH_STOP_WORDS,
             with_pos: bool = False) -> DataFrame:
    """One row per surviving word of each text: ``keep`` columns, [pos,] word.

    Words are split on runs of the delimiter pattern, lower-cased and stripped
    of control characters; empty pieces and words of the literal stop list are
    dropped.  ``pos`` is the 0-based index among the surviving words of a row.
    """
    words = title_words(F.col(text_col), pattern, stop_words)
    cols = [F.col(c) for c in keep]
    if with_pos:
        return df.select(*cols, F.posexplode(words).alias("pos", "word"))
    return df.select(*cols, F.explode(words).alias("word"))


def remove_stop_words(words: DataFrame, stop_words: DataFrame,
                      col: str = "word", stop_col: str = "word") -> DataFrame:
    """Drop rows whose word equals, byte for byte, an entry of a stop-word table.

    Entries are used as typed; repeats act once.  Pass word counts rather than
    tokens where that will do: then one row per word enters the join.
    """
    stops = (stop_words.select(F.col(stop_col).alias(col))
             .where(F.col(col).isNotNull()).distinct())
    return words.join(stops, col, "left_anti")


def word_count(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Occurrences of each distinct word: (word, count)."""
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def top_ranked(counts: DataFrame, n: int, key: str = "word",
               count_col: str = "count") -> DataFrame:
    """First ``n`` rows by count descending, ties to the smaller key: rank, key, count."""
    order = [F.col(count_col).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    # The window sees at most n rows, so its single partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.col(key), F.col(count_col))


def top_ascending(counts: DataFrame, n: int, key: str = "word",
                  count_col: str = "count") -> DataFrame:
    """The ``n`` greatest (count, key) pairs, returned ascending by (count, key).

    A tie at the cut goes to the larger key.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).desc()).limit(n)
    return top.orderBy(F.col(count_col).asc(), F.col(key).asc())


def top_count_stats(top: DataFrame, n: int, count_col: str = "count") -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the counts of a top-N result.

    Mean is the sum divided by the row count m, truncated; Var is the sum of
    squared deviations from that truncated mean divided by ``n`` (not m).  The
    squared deviations are summed exactly in decimal(38,0) through
    m·Mean² − 2·Mean·S + Σc², so no row list is gathered.  Empty input gives no
    rows.
    """
    c = F.col(count_col).cast("decimal(20,0)")
    agg = top.agg(F.count(F.lit(1)).alias("m"), F.sum(c).alias("s"),
                  F.min(count_col).alias("mn"), F.max(count_col).alias("mx"),
                  F.sum(c * c).alias("q"))
    mean = F.expr("s div m")
    dev = (F.col("m").cast("decimal(38,0)") * mean * mean
           - F.lit(2).cast("decimal(38,0)") * mean * F.col("s") + F.col("q"))
    stats = agg.where(F.col("m") > 0).select(
        mean.cast("bigint").alias("Mean"), F.col("s").cast("bigint").alias("Sum"),
        F.col("mn").cast("bigint").alias("Min"), F.col("mx").cast("bigint").alias("Max"),
        F.floor(dev.cast("decimal(38,0)") / F.lit(n)).cast("bigint").alias("Var"))
    return stats.selectExpr(
        "stack(5, 'Mean', Mean, 'Sum', Sum, 'Min', Min, 'Max', Max, 'Var', Var)"
        " as (stat, value)")


def word_pairs(df: DataFrame, words: Column) -> DataFrame:
    """Neighbouring words of each row's array: (first_word, second_word, count, lift).

    ``lift`` is how many times more often the pair stands together than its
    words' frequencies as first and second word would make it by chance.  Pairs
    are counted before their words' totals are joined, and all sides are
    stored first, so a word that starts very many pairs can be split.
    """
    checkpoint_dir(df.sparkSession)
    ws = F.col("ws")
    pair = F.transform(F.sequence(F.lit(0), F.size(ws) - 2), lambda i: F.struct(
        F.get(ws, i).alias("first_word"), F.get(ws, i + 1).alias("second_word")))
    pairs = df.select(words.alias("ws")).where(F.size(ws) > 1).select(F.inline(pair))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("_first")).checkpoint()
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("_second")).checkpoint()
    total = float(firsts.agg(F.sum("_first")).first()[0] or 0)
    lift = F.col("count") * F.lit(total) / (F.col("_first").cast("double") * F.col("_second"))
    return (counts.join(firsts, "first_word").join(seconds, "second_word")
            .select("first_word", "second_word", "count", lift.alias("lift")))


def vocabulary(df: DataFrame, words: Column) -> DataFrame:
    """One row: lines, empty_lines, tokens, distinct_words, hapax_words.

    ``words`` is an array column of the surviving words of each row.  The line
    figures and the word figures come from two aggregates over one scan,
    combined by a union and a final sum instead of a cross join.
    """
    per_line = df.select(F.coalesce(F.size(words), F.lit(0)).alias("n_words"),
                         words.alias("words"))
    zero = F.lit(0).cast("bigint")
    lines = per_line.agg(F.count(F.lit(1)).alias("lines"),
                         F.sum(F.when(F.col("n_words") <= 0, 1).otherwise(0))
                         .cast("bigint").alias("empty_lines"))
    lines = lines.select("lines", "empty_lines", zero.alias("tokens"),
                         zero.alias("distinct_words"), zero.alias("hapax_words"))
    counts = word_count(per_line.select(F.explode("words").alias("word")))
    vocab = counts.agg(F.sum("count").cast("bigint").alias("tokens"),
                       F.count(F.lit(1)).alias("distinct_words"),
                       F.sum(F.when(F.col("count") == 1, 1).otherwise(0))
                       .cast("bigint").alias("hapax_words"))
    vocab = vocab.select(zero.alias("lines"), zero.alias("empty_lines"),
                         F.coalesce("tokens", zero).alias("tokens"),
                         "distinct_words", F.coalesce("hapax_words", zero).alias("hapax_words"))
    both = lines.unionByName(vocab)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in
                      ("lines", "empty_lines", "tokens", "distinct_words", "hapax_words")])
