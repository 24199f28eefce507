"""Running word counts, leaderboards and ingest over a folder of sentence files.

Files land in a watched folder; each file is one delivery of sentence lines.
Spark's file source picks files up oldest first by modification time, whole
files per micro-batch, and records its offsets in the checkpoint, so a stopped
query resumes where it left off.

Sinks are written with ``foreachBatch`` into ``<out>/batch_id=<n>`` folders,
overwriting that folder if the batch is replayed after a failure, so each
batch's rows are delivered exactly once.  Running totals live in Spark's
state store (checkpointed every batch); per-batch leaderboards and sketches
are derived from the previous batch's stored result, so they too survive a
restart without double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkworks.functions.text import (
    STREAM_STOP_WORDS,
    has_visible,
    normalized_sentence_words,
    sentence_pieces,
)
from sparkworks.operators.sketches import DEFAULT_SKETCH_ITEMS

SENTENCE_FILE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_in_file", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

#: Size of a micro-batch when no number of files is given.
BYTES_PER_TRIGGER = 8 << 30

REPORT_PREFIX, REPORT_SUFFIX = "top-words = [ ", " ]"


# -- sources and stateless steps ---------------------------------------------
def sentence_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                    fmt: str = "parquet", schema: T.StructType = SENTENCE_FILE_SCHEMA) -> DataFrame:
    """A streaming DataFrame of the sentence files arriving in ``folder``.

    ``fmt='text'`` reads plain text files, one sentence per line, as ``text``.
    A micro-batch takes ``files_per_trigger`` files or, by default, about
    ``BYTES_PER_TRIGGER`` of them.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "text":
        reader = reader.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    df = reader.load(folder)
    return df.withColumnRenamed("value", "text") if fmt == "text" else df


def kept_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines whose text is not NULL and holds a character above U+0020."""
    return lines.where(F.col(text_col).isNotNull() & has_visible(F.col(text_col)))


def sentence_words(lines: DataFrame, normalize: bool = False,
                   stop_words=STREAM_STOP_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of the kept lines: case kept, or lower-cased less stop words."""
    text = F.col("text")
    words = normalized_sentence_words(text, stop_words) if normalize else sentence_pieces(text)
    return kept_lines(lines).select(*keep, F.explode(words).alias("word"))


def running_counts(words: DataFrame) -> DataFrame:
    """Count per word since the start: a stateful aggregation (word, count)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# -- sink helpers --------------------------------------------------------------
def _batch_dir(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch's rows; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(_batch_dir(out, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    if _exists(spark, out):
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(out)
    return spark.createDataFrame([], f"{schema}, batch_id bigint")


def _previous(spark: SparkSession, out: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of the latest stored batch before ``batch_id`` (empty if none).

    Batches are numbered consecutively, so the folder of ``batch_id - 1`` is
    read directly; the full listing is only a fallback.
    """
    direct = _batch_dir(out, batch_id - 1)
    if batch_id > 0 and _exists(spark, direct):
        return spark.read.schema(schema).parquet(direct)
    stored = _read_batches(spark, out, schema).where(F.col("batch_id") < F.lit(batch_id))
    last = stored.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``.

    ``state_partitions`` sets the shuffle (and state) partitions of a new
    query; the query keeps its own copy of the session settings from the
    start, and a restart takes the number from its checkpoint.
    """
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def write_stream(df: DataFrame, out: str, checkpoint: str, output_mode: str = "append",
                 **trigger) -> StreamingQuery:
    """Deliver any streaming DataFrame to ``<out>/batch_id=<n>`` folders, once per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)
    return start(df, handle, checkpoint, output_mode=output_mode, **trigger)


def read_stream_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows written by :func:`write_stream`, with their ``batch_id``."""
    return _read_batches(spark, out, schema)


# -- running counts and their changelog -----------------------------------------
def count_updates_handler(out: str, top_out: str | None = None, n: int = 10):
    """foreachBatch handler for running counts in update mode.

    Writes the batch's changed totals to ``out`` (the changelog).  With
    ``top_out`` it also keeps the top ``n``: the new top is the top of the
    previous top and the changed words, which is exact because totals only
    grow, so a word that did not change cannot overtake the previous top.
    """
    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        _write_batch(updates.select("word", "count"), out, batch_id)
        if top_out is not None:
            # The changelog just written, so the batch itself is computed once.
            changed = spark.read.schema("word string, count bigint").parquet(_batch_dir(out, batch_id))
            prev = _previous(spark, top_out, "rank int, word string, count bigint", batch_id)
            merged = (prev.select("word", "count").unionByName(changed)
                      .groupBy("word").agg(F.max("count").alias("count")))
            order = [F.col("count").desc(), F.col("word").asc()]
            top = merged.orderBy(*order).limit(n)
            ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                "word", "count")
            _write_batch(ranked, top_out, batch_id)
            stored = spark.read.schema("rank int, word string, count bigint") \
                .parquet(_batch_dir(top_out, batch_id))
            _write_batch(report_of(stored), f"{top_out}_reports", batch_id)
    return handle


def start_running_counts(lines: DataFrame, out: str, checkpoint: str, normalize: bool = False,
                         top_out: str | None = None, n: int = 10,
                         **trigger) -> StreamingQuery:
    """Running word counts; the changed totals of each batch go to ``out``."""
    counts = running_counts(sentence_words(lines, normalize))
    return start(counts, count_updates_handler(out, top_out, n), checkpoint, **trigger)


def count_changelog(spark: SparkSession, out: str) -> DataFrame:
    """(batch_id, word, count) rows written by :func:`start_running_counts`."""
    return _read_batches(spark, out, "word string, count bigint").select("batch_id", "word", "count")


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest total of every word in a changelog (totals only grow)."""
    return count_changelog(spark, out).groupBy("word").agg(F.max("count").alias("count"))


def top_history(spark: SparkSession, top_out: str) -> DataFrame:
    """(batch_id, rank, word, count): the top after every batch."""
    return _read_batches(spark, top_out, "rank int, word string, count bigint")


def final_top(spark: SparkSession, top_out: str) -> DataFrame:
    """The top after the last batch: rank, word, count."""
    hist = top_history(spark, top_out)
    last = hist.agg(F.max("batch_id").alias("batch_id"))
    return hist.join(last, "batch_id", "left_semi").select("rank", "word", "count") \
        .orderBy("rank")


def report_of(top: DataFrame) -> DataFrame:
    """One row: the ``top-words = [ (w , c) , … ]`` text of a ranked top (n rows)."""
    entry = F.struct("rank", F.concat(F.lit("("), "word", F.lit(" , "),
                                      F.col("count").cast("string"), F.lit(")")).alias("e"))
    entries = top.agg(F.sort_array(F.collect_list(entry)).alias("es"))
    return entries.select(F.concat(
        F.lit(REPORT_PREFIX), F.array_join(F.transform("es", lambda x: x["e"]), " , "),
        F.lit(REPORT_SUFFIX)).alias("report"))


def top_reports(spark: SparkSession, top_out: str) -> DataFrame:
    """One text report per batch, as delivered: batch_id, report."""
    return _read_batches(spark, f"{top_out}_reports", "report string").select("batch_id", "report")


# -- top words of each day --------------------------------------------------------
_DAILY_SCHEMA = "day date, rank int, word string, count bigint"


def daily_top_handler(out: str, n: int = 10):
    """foreachBatch handler that keeps the top ``n`` words of every day.

    Takes the totals (day, word, count) that a batch changed.  As totals only
    grow, the new lists follow from the previous ones and the changed words.
    """
    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        changes = f"{out}_changes"
        _write_batch(updates.select("day", "word", "count"), changes, batch_id)
        changed = spark.read.schema("day date, word string, count bigint") \
            .parquet(_batch_dir(changes, batch_id))
        previous = _previous(spark, out, _DAILY_SCHEMA, batch_id).select("day", "word", "count")
        merged = previous.unionByName(changed).groupBy("day", "word").agg(F.max("count").alias("count"))
        order = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("word").asc())
        ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        _write_batch(ranked.select("day", "rank", "word", "count"), out, batch_id)
    return handle


def start_daily_top_words(lines: DataFrame, out: str, checkpoint: str, n: int = 10,
                          **trigger) -> StreamingQuery:
    """Keep the top normalised words of each day of ``arrived_at``, refreshed by every batch.

    With ``processing_time`` the query goes on taking up files until it is
    stopped.  Lines without a time belong to no day.
    """
    dated = lines.withColumn("day", F.to_date("arrived_at")).where(F.col("day").isNotNull())
    counts = (sentence_words(dated, normalize=True, keep=("day",)).groupBy("day", "word")
              .agg(F.count(F.lit(1)).alias("count")))
    return start(counts, daily_top_handler(out, n), checkpoint, **trigger)


def daily_top_words(spark: SparkSession, out: str) -> DataFrame:
    """The lists after the last batch: day, rank, word, count."""
    history = _read_batches(spark, out, _DAILY_SCHEMA)
    last = history.agg(F.max("batch_id").alias("batch_id"))
    return history.join(last, "batch_id", "left_semi").select("day", "rank", "word", "count")


# -- per-event totals ----------------------------------------------------------
# Totals per exploded chunk of a word's range; chunks are spread over tasks.
PER_EVENT_CHUNK = 100_000


def per_event_from_changelog(changelog: DataFrame, chunk: int = PER_EVENT_CHUNK) -> DataFrame:
    """(word, count) once per incoming word, derived from a changelog of totals.

    A word whose total went from P to T in a micro-batch received T - P words
    in it, numbered P + 1 to T.  P is the word's total at its previous
    changelog row (a ``lag`` over at most one row per word and batch), and
    each range is cut into chunks that are spread over tasks before being
    exploded, so a very frequent word is numbered by many tasks.
    """
    by_batch = Window.partitionBy("word").orderBy("batch_id")
    ranges = changelog.select("word", "count", F.coalesce(
        F.lag("count").over(by_batch), F.lit(0)).cast("bigint").alias("_prev"))
    starts = ranges.select("word", "count", F.explode(F.sequence(
        F.col("_prev") + 1, F.col("count"), F.lit(chunk).cast("bigint"))).alias("_start"))
    chunks = starts.select("word", "_start", F.least(
        F.col("_start") + F.lit(chunk - 1), F.col("count")).alias("_end"))
    parts = int(changelog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(parts).select(
        "word", F.explode(F.sequence("_start", "_end")).alias("count"))


def start_per_event_counts(lines: DataFrame, out: str, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Keep the running-count changelog from which per-event totals are derived."""
    return start_running_counts(lines, out, checkpoint, **trigger)


def per_event_counts(spark: SparkSession, out: str, chunk: int = PER_EVENT_CHUNK) -> DataFrame:
    """Every intermediate running total, one row per incoming word: (word, count)."""
    return per_event_from_changelog(count_changelog(spark, out), chunk)


# -- ingest --------------------------------------------------------------------
def start_line_ingest(lines: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Deliver each kept line (line_id, file_name, text) to a sink keyed by batch id."""
    kept = kept_lines(lines).select("line_id", "file_name", "text")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)
    return start(kept, handle, checkpoint, output_mode="append", **trigger)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "line_id bigint, file_name string, text string") \
        .select("line_id", "file_name", "text")


# -- bounded-memory top words -------------------------------------------------
# A sketch is stored flat (its bytes, size and item type); the struct that the
# sketch functions take is rebuilt on read.  Its third field is a NULL whose
# type is the item type, here string.
_SKETCH_SCHEMA = "sketch_bytes binary, max_items int, item_ddl string, total bigint"


def _flatten_sketch(df: DataFrame) -> DataFrame:
    return df.select(F.col("sketch.sketch").alias("sketch_bytes"),
                     F.col("sketch.maxItemsTracked").alias("max_items"),
                     F.col("sketch.itemDataTypeDDL").alias("item_ddl"), "total")


def _sketch_struct(df: DataFrame) -> DataFrame:
    return df.select(F.struct(F.col("sketch_bytes").alias("sketch"),
                              F.col("max_items").alias("maxItemsTracked"),
                              F.lit(None).cast("string").alias("itemDataType"),
                              F.col("item_ddl").alias("itemDataTypeDDL")).alias("sketch"),
                     "total")


def start_approx_top_words(lines: DataFrame, out: str, checkpoint: str,
                           items: int = DEFAULT_SKETCH_ITEMS, **trigger) -> StreamingQuery:
    """Keep a frequent-items sketch of the normalised words, one per batch.

    Each batch's words are summarised into a sketch of at most ``items``
    tracked words and merged with the previous batch's stored sketch, so the
    state is bounded whatever the vocabulary.
    """
    words = sentence_words(lines, normalize=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.agg(F.expr(f"approx_top_k_accumulate(word, {items})").alias("sketch"),
                          F.count(F.lit(1)).alias("total"))
        prev = _previous(spark, out, _SKETCH_SCHEMA, batch_id).cache()
        if not prev.limit(1).count():
            merged = fresh
        else:
            # Two one-row inputs in one partition: the combine must not see an
            # empty partial buffer.
            both = _sketch_struct(prev).unionByName(fresh).coalesce(1)
            merged = both.agg(F.expr(f"approx_top_k_combine(sketch, {items})").alias("sketch"),
                              F.sum("total").cast("bigint").alias("total"))
        _write_batch(_flatten_sketch(merged).coalesce(1), out, batch_id)
        prev.unpersist()
    return start(words, handle, checkpoint, output_mode="append", **trigger)


def approx_top_words(spark: SparkSession, out: str, n: int = 10) -> DataFrame:
    """rank, word, est_count of the last stored sketch, by estimate descending."""
    hist = _read_batches(spark, out, _SKETCH_SCHEMA)
    last = hist.agg(F.max("batch_id").alias("batch_id"))
    sketch = _sketch_struct(hist.join(last, "batch_id", "left_semi"))
    top = sketch.select(F.posexplode(F.expr(f"approx_top_k_estimate(sketch, {n})")).alias("i", "t"))
    return top.select((F.col("i") + 1).cast("int").alias("rank"), F.col("t.item").alias("word"),
                      F.col("t.count").cast("bigint").alias("est_count"))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception():
        raise RuntimeError(str(query.exception()))
