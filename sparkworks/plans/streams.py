"""Stream jobs over a folder of arriving sentence files, and their batch twin.

The streaming jobs take the folder the files arrive in; ``sentence_word_count``
reads the same lines as a table and must agree with the streams' final state.
Table read by the batch job: ``stream_lines(line_id, file_name, line_in_file,
text, arrived_at)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import SENTENCE_SPLIT_PATTERN, STREAM_STOP_WORDS
from sparkworks.session import scratch_path
from sparkworks.sources.tables import read_text_table
from sparkworks.streaming import sessions
from sparkworks.streaming import words as sw


@dataclass
class StreamRun:
    """Where a stream job keeps its sink and checkpoint."""

    out: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        root = scratch_path(spark, name)
        return cls(f"{root}/out", f"{root}/checkpoint")


def _lines(spark: SparkSession, folder: str, files_per_trigger: int | None) -> DataFrame:
    return sw.sentence_stream(spark, folder, files_per_trigger)


def state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stream job: twice the cores of the cluster."""
    return 2 * spark.sparkContext.defaultParallelism


def run_running_counts(spark: SparkSession, folder: str, normalize: bool,
                       run: StreamRun | None = None, files_per_trigger: int | None = None,
                       with_top: bool = False, n: int = 10) -> StreamRun:
    """Run running counts over every file present; return where the sink is."""
    run = run or StreamRun.fresh(spark, "running_counts")
    top_out = f"{run.out}_top" if with_top else None
    q = sw.start_running_counts(_lines(spark, folder, files_per_trigger), run.out,
                                run.checkpoint, normalize=normalize, top_out=top_out, n=n,
                                state_partitions=state_partitions(spark))
    sw.run_to_end(q)
    return run


def stream_word_count(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                      run: StreamRun | None = None) -> DataFrame:
    """Final running count of every word (case kept, stop words included)."""
    run = run_running_counts(spark, folder, False, run, files_per_trigger)
    return sw.final_counts(spark, run.out)


def stream_normalized_word_count(spark: SparkSession, folder: str,
                                 files_per_trigger: int | None = None,
                                 run: StreamRun | None = None) -> DataFrame:
    """Final running count of lower-cased words less the stream stop words."""
    run = run_running_counts(spark, folder, True, run, files_per_trigger)
    return sw.final_counts(spark, run.out)


def stream_count_updates(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                         run: StreamRun | None = None) -> DataFrame:
    """Changelog: (batch_id, word, count) for every word a micro-batch touched."""
    run = run_running_counts(spark, folder, False, run, files_per_trigger)
    return sw.count_changelog(spark, run.out)


def stream_top_words(spark: SparkSession, folder: str, n: int = 10,
                     files_per_trigger: int | None = None,
                     run: StreamRun | None = None) -> DataFrame:
    """Top n of the normalised running counts after the last batch: rank, word, count."""
    run = run_running_counts(spark, folder, True, run, files_per_trigger, with_top=True, n=n)
    return sw.final_top(spark, f"{run.out}_top")


def stream_top_word_reports(spark: SparkSession, folder: str, n: int = 10,
                            files_per_trigger: int | None = None,
                            run: StreamRun | None = None) -> DataFrame:
    """One ``top-words = [ … ]`` report per micro-batch: batch_id, report."""
    run = run_running_counts(spark, folder, True, run, files_per_trigger, with_top=True, n=n)
    return sw.top_reports(spark, f"{run.out}_top")


def daily_top_words(spark: SparkSession, folder: str, n: int = 10,
                    files_per_trigger: int | None = None, run: StreamRun | None = None) -> DataFrame:
    """Top n normalised words of each day after the last batch: day, rank, word, count."""
    run = run or StreamRun.fresh(spark, "daily_top")
    q = sw.start_daily_top_words(_lines(spark, folder, files_per_trigger), run.out, run.checkpoint, n,
                                 state_partitions=state_partitions(spark))
    sw.run_to_end(q)
    return sw.daily_top_words(spark, run.out)


def feed_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800,
                  files_per_trigger: int | None = None, run: StreamRun | None = None) -> DataFrame:
    """When the feed delivered: started_at, ended_at, files, lines, silent_seconds until the next session."""
    run = run or StreamRun.fresh(spark, "feed_sessions")
    sw.run_to_end(sessions.start_sessions(_lines(spark, folder, files_per_trigger), run.out, run.checkpoint, gap_seconds))
    return sessions.latest_sessions(spark, run.out)


def running_counts_per_event(spark: SparkSession, folder: str,
                             files_per_trigger: int | None = None,
                             run: StreamRun | None = None) -> DataFrame:
    """(word, count) once per incoming word, count being its new running total."""
    run = run or StreamRun.fresh(spark, "per_event")
    q = sw.start_per_event_counts(_lines(spark, folder, files_per_trigger), run.out,
                                  run.checkpoint, state_partitions=state_partitions(spark))
    sw.run_to_end(q)
    return sw.per_event_counts(spark, run.out)


def stream_line_ingest(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                       run: StreamRun | None = None) -> DataFrame:
    """Each non-blank line, delivered once: line_id, file_name, text."""
    run = run or StreamRun.fresh(spark, "line_ingest")
    q = sw.start_line_ingest(_lines(spark, folder, files_per_trigger), run.out, run.checkpoint)
    sw.run_to_end(q)
    return sw.ingested_lines(spark, run.out)


def stream_approx_top_words(spark: SparkSession, folder: str, n: int = 10,
                            files_per_trigger: int | None = None,
                            run: StreamRun | None = None) -> DataFrame:
    """Top n normalised words from a bounded sketch: rank, word, est_count."""
    run = run or StreamRun.fresh(spark, "approx_top")
    q = sw.start_approx_top_words(_lines(spark, folder, files_per_trigger), run.out,
                                  run.checkpoint)
    sw.run_to_end(q)
    return sw.approx_top_words(spark, run.out, n)


def sentence_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count of stream_lines: word, count, files (distinct file names)."""
    lines = read_text_table(spark, data_dir, "stream_lines", "file_name", "text")
    words = sw.sentence_words(lines, keep=("file_name",))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                     F.countDistinct("file_name").alias("files"))


# Reference SQL (DuckDB dialect) over tables registered under their names.
# SENTENCE_PIECES_SQL defines the CTEs pieces, words (case kept) and norm
# (lower-cased, stream stop words removed) over stream_lines.
_SQL_P2 = SENTENCE_SPLIT_PATTERN.replace("'", "''")
_SQL_STREAM_STOPS = ", ".join(f"'{w}'" for w in STREAM_STOP_WORDS)
KEPT_LINES_SQL = r"text IS NOT NULL AND regexp_matches(text, '[^\x00-\x20]')"
SENTENCE_PIECES_SQL = f"""
pieces AS (SELECT file_name, CAST(arrived_at AS DATE) AS day,
                  unnest(regexp_split_to_array(text, '{_SQL_P2}')) AS word
           FROM stream_lines WHERE {KEPT_LINES_SQL}),
words AS (SELECT file_name, day, word FROM pieces WHERE word <> ''),
norm AS (SELECT day, lower(word) AS word FROM words WHERE lower(word) NOT IN ({_SQL_STREAM_STOPS}))
"""

SENTENCE_WORD_COUNT_SQL = f"""
WITH {SENTENCE_PIECES_SQL}
SELECT word, count(*) AS count, count(DISTINCT file_name) AS files FROM words GROUP BY word
"""
