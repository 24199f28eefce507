"""Sessions of a feed: when it delivered and when it fell silent.

A session ends where the next time is more than a gap later.  Times are first put
into slices as wide as the gap.  Those of one slice belong together, so the feed's
history shrinks to one row per slice, however many lines it has, and sessions
follow from the first and last time of each slice.

The stream keeps one piece per file and slice of every micro-batch and renews the
sessions from all pieces.  So late rows count wherever they belong, and may join
two sessions into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkworks.operators.joins import bounded_broadcast
from sparkworks.streaming.words import _batch_dir, _read_batches, _write_batch, start

_PIECES = "slice bigint, file_name string, first bigint, last bigint, lines bigint"
_SESSIONS = "started_at timestamp_ntz, ended_at timestamp_ntz, files bigint, lines bigint, silent_seconds double"


def pieces_of(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Lines per file and slice of time, with their first and last time in microseconds."""
    time = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    width = F.lit(gap_seconds * 1_000_000)
    placed = lines.select("file_name", time.alias("t")).where(F.col("t").isNotNull())
    return (placed.withColumn("slice", ((F.col("t") - F.pmod("t", width)) / width).cast("bigint"))
            .groupBy("slice", "file_name").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                               F.count(F.lit(1)).alias("lines")))


def sessions_of(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per session: started_at, ended_at, files, lines, silent_seconds (NULL for the last)."""
    slices = pieces.groupBy("slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # One row per slice of time: its number depends on how long the feed runs, not on its lines.
    order = Window.orderBy("slice")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_seconds * 1_000_000, F.lit(True))
    numbered = slices.withColumn("begins", begins.cast("int")).select("slice", F.sum("begins").over(order).alias("session"))
    sessions = pieces.join(bounded_broadcast(numbered), "slice").groupBy("session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.countDistinct("file_name").alias("files"),
        F.sum("lines").alias("lines"))
    silent = (F.lead("first").over(Window.orderBy("session")) - F.col("last")) / 1e6
    started, ended = (F.timestamp_micros(c).cast("timestamp_ntz").alias(name)
                      for c, name in (("first", "started_at"), ("last", "ended_at")))
    return sessions.select(started, ended, "files", "lines", silent.alias("silent_seconds"))


def sessions_handler(out: str, gap_seconds: int):
    """foreachBatch handler that adds a batch's pieces and renews the sessions."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        pieces = f"{out}_pieces"
        _write_batch(pieces_of(batch, gap_seconds), pieces, batch_id)
        known = _read_batches(batch.sparkSession, pieces, _PIECES).where(F.col("batch_id") <= batch_id)
        _write_batch(sessions_of(known, gap_seconds), out, batch_id)
    return handle


def start_sessions(lines: DataFrame, out: str, checkpoint: str, gap_seconds: int, **trigger) -> StreamingQuery:
    """Sessions of a stream of lines; ``<out>/batch_id=<n>`` holds all sessions after batch n."""
    return start(lines.select("file_name", "arrived_at"), sessions_handler(out, gap_seconds), checkpoint,
                 output_mode="append", **trigger)


def latest_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions after the last micro-batch."""
    last = _read_batches(spark, out, _SESSIONS).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], _SESSIONS)
    return spark.read.schema(_SESSIONS).parquet(_batch_dir(out, last))
