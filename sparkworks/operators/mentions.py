"""Places where known phrases stand in running text.

Every run of up to ``RUN_WORDS`` words is looked up among the phrases.  A longer
phrase is known by the runs that it consists of: it stands where all of them
stand at their distances from its start.  So no run is long, however long a
phrase is.  Long lines are cut into overlapping pieces, and a task never holds
all runs of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import bounded_broadcast
from sparkworks.session import checkpoint_dir

#: Most words that are looked up at once.
RUN_WORDS = 4
#: Starting places in one piece of a line.
PIECE_WORDS = 1000


def _runs(piece: Column, first: Column, lengths: list[int]) -> Column:
    """Runs of the given lengths that start in the first ``PIECE_WORDS`` words: (pos, run)."""
    def at(i: Column, n: int) -> Column:
        return F.struct((first + i - 1).alias("pos"), F.array_join(F.slice(piece, i, F.lit(n)), " ").alias("run"))

    def of_length(n: int) -> Column:
        starts = F.least(F.lit(PIECE_WORDS), F.size(piece) - n + 1)
        return F.transform(F.slice(F.sequence(F.lit(1), F.greatest(starts, F.lit(1))), F.lit(1), F.greatest(starts, F.lit(0))),
                           lambda i: at(i, n))

    return F.concat(*map(of_length, lengths))


def count_mentions(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each phrase stands in the lines: ``phrase``, ``mentions``, ``texts``.

    ``lines`` has ``text_id``, ``line`` (its number in the text) and ``words``,
    ``phrases`` has ``words``; words hold no spaces.  Overlapping places count,
    ``texts`` counts distinct ``text_id``.  Phrases without words or mentions
    have no row.
    """
    checkpoint_dir(lines.sparkSession)
    known = (phrases.where(F.size("words") > 0).select("words").distinct()
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    last = F.greatest(F.size("words") - RUN_WORDS, F.lit(0))
    parts = known.withColumn("offsets", F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(RUN_WORDS)), F.array(last)))).select(
        "id", "words", F.size("offsets").alias("parts"), F.explode("offsets").alias("offset")).select(
        "id", "parts", "offset", F.array_join(F.slice("words", F.col("offset") + 1, F.lit(RUN_WORDS)), " ").alias("run"))
    pieces = lines.where(F.size("words") > 0).select(
        "text_id", "line", "words", F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(PIECE_WORDS))).alias("first")).select(
        "text_id", "line", "first", F.slice("words", F.col("first"), F.lit(PIECE_WORDS + RUN_WORDS - 1)).alias("piece"))

    def hits(wanted: DataFrame, lengths: range) -> DataFrame:
        runs = pieces.select("text_id", "line", F.explode(_runs(F.col("piece"), F.col("first"), list(lengths))).alias("r"))
        return runs.select("text_id", "line", "r.pos", "r.run").join(bounded_broadcast(wanted), "run")

    short = hits(parts.where("parts = 1"), range(1, RUN_WORDS + 1)).select("id", "text_id")
    long = (hits(parts.where("parts > 1"), range(RUN_WORDS, RUN_WORDS + 1))
            .groupBy("id", "parts", "text_id", "line", F.col("pos") - F.col("offset")).agg(F.count(F.lit(1)).alias("found"))
            .where("found = parts").select("id", "text_id"))
    counts = (short.unionByName(long).groupBy("id", "text_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("id").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("texts")))
    return known.hint("merge").join(counts, "id").select(F.array_join("words", " ").alias("phrase"), "mentions", "texts")
