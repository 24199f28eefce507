"""Jobs over the title corpus: counts, rankings, statistics, samples and sketches.

Tables read: ``title_lines(line_no, text)`` and ``stop_words(word)``; title
mentions are looked for in ``stream_lines(text)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import (
    BATCH_STOP_WORDS,
    TITLE_DELIMITERS,
    TITLE_SPLIT_PATTERN,
    delimiter_pattern,
    title_words,
)
from sparkworks.operators import mentions, sampling, search, sketches, words
from sparkworks.session import scratch_path
from sparkworks.sources.tables import read_table, read_text_table, spread
from sparkworks.sources.text_files import (
    distinct_characters,
    read_delimiters,
    read_key_values,
    read_list,
    write_key_values,
)

# Positions fetched by take_title_lines when none are given: repeats, an
# unordered tail and positions past either end of the corpus.
DEFAULT_POSITIONS = (0, 0, 0, 2, 1, 10, 100, 99, 1000, 10_000, 100_000, 1_000_000, -1)


# Searches that search_titles answers when none are given.
DEFAULT_SEARCHES = ("North-East film", "the draft album", "re-entry of the band 1999")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "title_lines", "line_no", "text")


def _pattern(delimiters: str | None) -> str:
    if delimiters is None or delimiters == TITLE_DELIMITERS:
        return TITLE_SPLIT_PATTERN
    # Line ends and tabs always split: they can't stand in a word of a text output.
    return delimiter_pattern(delimiters + "\t\r\n")


def title_word_counts(spark: SparkSession, data_dir: str, delimiters: str | None = None,
                      stop_words: DataFrame | None = None,
                      delimiter_file: str | None = None,
                      stop_words_file: str | None = None) -> DataFrame:
    """Word counts of the titles less a user's stop words.

    Stop words come from ``stop_words`` (a ``word`` table), or a text file
    with one entry per line (``stop_words_file``), or the stop_words table.
    The delimiter set is ``delimiters``, or every character of
    ``delimiter_file`` plus newline, or the default title delimiters.
    """
    if delimiter_file is not None:
        delimiters = read_delimiters(spark, delimiter_file)
    if stop_words is None and stop_words_file is not None:
        stop_words = read_list(spark, stop_words_file, "word")
    stops = stop_words if stop_words is not None else read_table(
        spark, data_dir, "stop_words", "word")
    tokens = words.tokenize(_titles(spark, data_dir), pattern=_pattern(delimiters),
                            stop_words=None)
    return words.remove_stop_words(words.word_count(tokens), stops)


def _write_and_reload(spark: SparkSession, df: DataFrame, key: str, value: str,
                      out_dir: str | None, name: str, single_file: bool = False) -> DataFrame:
    path = out_dir or scratch_path(spark, name)
    write_key_values(df, path, key, value, single_file=single_file)
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").alias(key), F.col("value").cast("bigint").alias(value))


def title_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                delimiters: str | None = None, stop_words: DataFrame | None = None,
                delimiter_file: str | None = None, stop_words_file: str | None = None) -> DataFrame:
    """Count title words less the user's stop words; write word<TAB>count lines.

    The folder must not exist.  Returns the counts as read back from it.
    """
    counts = title_word_counts(spark, data_dir, delimiters, stop_words, delimiter_file, stop_words_file)
    return _write_and_reload(spark, counts, "word", "count", out_dir, "title_count")


def title_count_with_delimiter_file(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Like :func:`title_count`, split on the characters that the delimiter_file table lists.

    Tabs and line ends always split; the default delimiters don't.
    """
    listed = distinct_characters(read_table(spark, data_dir, "delimiter_file", "line"), "line")
    return title_count(spark, data_dir, out_dir, delimiters=listed)


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring title words with their count and lift: the phrases of the corpus."""
    return words.word_pairs(_titles(spark, data_dir), title_words(F.col("text")))


def reload_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the title counts as word<TAB>count text, read the folder back as key and value."""
    path = out_dir or scratch_path(spark, "word_counts")
    write_key_values(title_word_counts(spark, data_dir), path, "word", "count")
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def top_titles(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None,
               delimiters: str | None = None, stop_words: DataFrame | None = None,
               delimiter_file: str | None = None, stop_words_file: str | None = None) -> DataFrame:
    """The n greatest (count, word) pairs, ascending; written as word<TAB>count lines."""
    counts = title_word_counts(spark, data_dir, delimiters, stop_words, delimiter_file, stop_words_file)
    top = words.top_ascending(counts, n)
    written = _write_and_reload(spark, top, "word", "count", out_dir, "top_titles",
                                single_file=True)
    return written.orderBy("count", "word")


def top_title_statistics(spark: SparkSession, data_dir: str, n: int = 10,
                         out_dir: str | None = None, delimiters: str | None = None,
                         stop_words: DataFrame | None = None, delimiter_file: str | None = None,
                         stop_words_file: str | None = None) -> DataFrame:
    """Mean, Sum, Min, Max and Var of the top-n title counts; written as stat<TAB>value."""
    counts = title_word_counts(spark, data_dir, delimiters, stop_words, delimiter_file, stop_words_file)
    top = words.top_ascending(counts, n)
    stats = words.top_count_stats(top, n)
    return _write_and_reload(spark, stats, "stat", "value", out_dir, "top_title_statistics")


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most frequent title words with the built-in stop list: rank, word, count."""
    tokens = words.tokenize(_titles(spark, data_dir))
    return words.top_ranked(words.word_count(tokens), n)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surviving title word: line_no, pos, word."""
    return words.tokenize(_titles(spark, data_dir), keep=("line_no",), with_pos=True)


def search_titles(spark: SparkSession, data_dir: str, searches: Iterable[str] = DEFAULT_SEARCHES, n: int = 10,
                  index: str | None = None) -> DataFrame:
    """The n titles that match each search best: search, rank, line_no, text, score.

    ``index`` names the folder of an index that ``operators.search.build_index``
    wrote; without it, one is built from the titles.
    """
    found_words = title_words(F.col("text"))
    if index is None:
        index = scratch_path(spark, "title_index")
        search.build_index(_titles(spark, data_dir), found_words, index)
    return search.search(spark, index, list(searches), found_words, n)


def title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the sentence files mention each title: title, mentions, sentences.

    Titles and sentences are compared by their normalised words, stop words
    included; a title never spans two lines of a text.
    """
    def lines(texts: DataFrame, *keep: str) -> DataFrame:
        return (texts.select(*keep, F.posexplode(F.split("text", r"[\r\n]+")).alias("line", "content"))
                .select(*keep, "line", title_words(F.col("content"), stop_words=None).alias("words")))

    # Numbered as read, before any shuffle, so that a repeated task gives the same numbers.
    sentences = spread(read_table(spark, data_dir, "stream_lines", "text")
                       .withColumn("text_id", F.monotonically_increasing_id()))
    found = mentions.count_mentions(lines(sentences, "text_id"), lines(_titles(spark, data_dir)))
    return found.select(F.col("phrase").alias("title"), "mentions", F.col("texts").alias("sentences"))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, lines without a word, tokens, distinct words and words seen once."""
    return words.vocabulary(_titles(spark, data_dir), title_words(F.col("text")))


def sample_title_lines(spark: SparkSession, data_dir: str, seed: str = "cloud",
                       draws: int = 10_000) -> DataFrame:
    """Exactly ``draws`` title lines drawn with replacement from a text seed."""
    picked = sampling.sample_rows(_titles(spark, data_dir), "line_no", seed, draws)
    return picked.select("draw", "line_no", "text")


def sampled_top_words(spark: SparkSession, data_dir: str, seed: str = "cloud",
                      draws: int = 10_000, n: int = 20) -> DataFrame:
    """Most frequent words of a seeded draw of title lines: rank, word, count."""
    picked = sampling.sample_rows(_titles(spark, data_dir), "line_no", seed, draws)
    tokens = words.tokenize(picked)
    return words.top_ranked(words.word_count(tokens), n)


def take_title_lines(spark: SparkSession, data_dir: str,
                     positions: Iterable[int] = DEFAULT_POSITIONS) -> DataFrame:
    """Title lines at 0-based positions by line_no; repeated positions repeat rows."""
    picked = sampling.take_positions(_titles(spark, data_dir), "line_no", positions)
    return picked.select("position", "line_no", "text")


def approx_distinct_title_words(spark: SparkSession, data_dir: str,
                                lg_k: int = 18) -> DataFrame:
    """Exact token count and a HyperLogLog estimate of the distinct words."""
    return sketches.approx_distinct(words.tokenize(_titles(spark, data_dir)), lg_k=lg_k)


def approx_top_title_words(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Title words holding at least phi of all tokens, with their counts."""
    return sketches.heavy_hitters(words.tokenize(_titles(spark, data_dir)), phi)


# Reference SQL (DuckDB dialect) over tables registered under their names.
# Each states what the job of the same name returns; tests compare the two.
_SQL_BATCH_STOPS = ", ".join(f"'{w}'" for w in BATCH_STOP_WORDS)
_SQL_STRIP = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
# Spark lower-cases with the full Unicode mapping, which turns U+0130 into
# "i" plus U+0307; DuckDB's lower() maps it to a plain "i", so spell it out.
_SQL_LOWER = "lower(replace(x, '\u0130', 'i\u0307'))"
_SQL_TITLE_WORDS = (
    f"list_filter(list_transform(regexp_split_to_array(text, '{TITLE_SPLIT_PATTERN}'), "
    f"lambda x: regexp_replace({_SQL_LOWER}, {_SQL_STRIP}, '', 'g')), lambda x: x <> '')")
_SQL_BATCH_WORDS = f"list_filter({_SQL_TITLE_WORDS}, lambda x: NOT list_contains([{_SQL_BATCH_STOPS}], x))"

USER_STOP_COUNTS_SQL = f"""
WITH w AS (SELECT unnest({_SQL_TITLE_WORDS}) AS word FROM title_lines)
SELECT word, count(*) AS count FROM w
WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word
"""

TITLE_COUNT_SQL = USER_STOP_COUNTS_SQL

TITLE_COUNT_WITH_DELIMITER_FILE_SQL = f"""
WITH d AS (SELECT chr(9) || chr(10) || chr(13) || coalesce(string_agg(DISTINCT c, ''), '') AS ds
           FROM (SELECT unnest(string_split(line, '')) AS c FROM delimiter_file)),
p AS (SELECT unnest(string_split(translate(text, ds, repeat(chr(9), length(ds))), chr(9))) AS x
      FROM title_lines, d),
w AS (SELECT regexp_replace({_SQL_LOWER}, {_SQL_STRIP}, '', 'g') AS word FROM p)
SELECT word, count(*) AS count FROM w
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY word
"""

TITLE_WORD_PAIRS_SQL = f"""
WITH a AS (SELECT {_SQL_BATCH_WORDS} AS ws FROM title_lines),
p AS (SELECT unnest(ws[:-2]) AS first_word, unnest(ws[2:]) AS second_word FROM a WHERE len(ws) > 1),
c AS (SELECT first_word, second_word, count(*) AS count FROM p GROUP BY ALL)
SELECT first_word, second_word, count,
       count::DOUBLE * sum(count) OVER () / (sum(count) OVER (PARTITION BY first_word)::DOUBLE
                                             * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM c
"""

RELOAD_WORD_COUNTS_SQL = USER_STOP_COUNTS_SQL

TOP_TITLES_SQL = f"""
WITH c AS ({USER_STOP_COUNTS_SQL})
SELECT word, count FROM (SELECT * FROM c ORDER BY count DESC, word DESC LIMIT 10)
ORDER BY count, word
"""

TOP_TITLE_STATISTICS_SQL = f"""
WITH c AS ({USER_STOP_COUNTS_SQL}),
top AS (SELECT CAST(count AS HUGEINT) AS c FROM c ORDER BY count DESC, word DESC LIMIT 10),
a AS (SELECT count(*) AS m, sum(c) AS s, min(c) AS mn, max(c) AS mx FROM top HAVING count(*) > 0),
v AS (SELECT sum((a.s // a.m - top.c) * (a.s // a.m - top.c)) // 10 AS var FROM top, a)
SELECT stat, CAST(value AS BIGINT) AS value FROM (
  SELECT 'Mean' AS stat, s // m AS value FROM a UNION ALL SELECT 'Sum', s FROM a
  UNION ALL SELECT 'Min', mn FROM a UNION ALL SELECT 'Max', mx FROM a
  UNION ALL SELECT 'Var', var FROM v, a)
"""

BATCH_COUNTS_SQL = f"""
WITH w AS (SELECT unnest({_SQL_BATCH_WORDS}) AS word FROM title_lines)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH c AS ({BATCH_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""

TITLE_TOKENS_SQL = f"""
WITH a AS (SELECT line_no, {_SQL_BATCH_WORDS} AS ws FROM title_lines)
SELECT line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM a
"""

TITLE_MENTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT {_SQL_TITLE_WORDS} AS ws FROM
           (SELECT unnest(regexp_split_to_array(text, '[\\r\\n]+')) AS text FROM title_lines)),
s AS (SELECT id, {_SQL_TITLE_WORDS} AS ws FROM
      (SELECT id, unnest(regexp_split_to_array(text, '[\\r\\n]+')) AS text FROM
       (SELECT row_number() OVER () AS id, text FROM stream_lines))),
p AS (SELECT id, ws, unnest(range(1, len(ws) + 1)) AS i FROM s),
r AS (SELECT id, ws[i:i + n - 1] AS ws FROM p, (SELECT DISTINCT len(ws) AS n FROM t WHERE len(ws) > 0)
      WHERE i + n - 1 <= len(p.ws))
SELECT array_to_string(ws, ' ') AS title, count(*) AS mentions, count(DISTINCT id) AS sentences
FROM r JOIN t USING (ws) GROUP BY ws
"""

SEARCH_TITLES_SQL = f"""
WITH t AS (SELECT min(line_no) AS line_no, text, {_SQL_BATCH_WORDS} AS ws FROM title_lines
           WHERE text IS NOT NULL GROUP BY text),
d AS (SELECT line_no, text, ws, len(ws) AS length FROM t WHERE len(ws) > 0),
p AS (SELECT line_no, length, word, count(*) AS tf FROM (SELECT line_no, length, unnest(ws) AS word FROM d) GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM p GROUP BY word),
q AS (SELECT DISTINCT search, unnest({_SQL_BATCH_WORDS}) AS word
      FROM (SELECT s AS search, s AS text FROM (SELECT unnest([{", ".join(repr(s) for s in DEFAULT_SEARCHES)}]) AS s))),
c AS (SELECT search, line_no, round(sum(ln(1 + ((SELECT count(*) FROM d) - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 0.3 + 0.9 * length / (SELECT avg(length) FROM d))), 6) AS score
      FROM p JOIN q USING (word) JOIN df USING (word) GROUP BY search, line_no)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, line_no) AS INTEGER) AS rank,
       line_no, text, score FROM c JOIN d USING (line_no) QUALIFY rank <= 10
"""

TITLE_VOCABULARY_SQL = f"""
WITH a AS (SELECT {_SQL_BATCH_WORDS} AS ws FROM title_lines),
c AS (SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM a) GROUP BY word)
SELECT (SELECT count(*) FROM a) AS lines,
       (SELECT count(*) FROM a WHERE ws IS NULL OR len(ws) = 0) AS empty_lines,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM c) AS tokens,
       (SELECT count(*) FROM c) AS distinct_words,
       (SELECT count(*) FROM c WHERE n = 1) AS hapax_words
"""

_SQL_POSITIONED = "SELECT line_no, text, row_number() OVER (ORDER BY line_no) - 1 AS position FROM title_lines"
_SQL_DRAWS = """
SELECT k AS draw, CAST(('0x' || substr(sha1('cloud:' || CAST(k AS VARCHAR)), 1, 15)) AS BIGINT)
       % (SELECT count(*) FROM title_lines) AS position
FROM range(10000) t(k) WHERE (SELECT count(*) FROM title_lines) > 0
"""

SAMPLE_TITLE_LINES_SQL = f"""
WITH p AS ({_SQL_POSITIONED}), d AS ({_SQL_DRAWS})
SELECT d.draw, p.line_no, p.text FROM d JOIN p USING (position)
"""

SAMPLED_TOP_WORDS_SQL = f"""
WITH p AS ({_SQL_POSITIONED}), d AS ({_SQL_DRAWS}),
s AS (SELECT p.text FROM d JOIN p USING (position)),
w AS (SELECT unnest({_SQL_BATCH_WORDS}) AS word FROM s),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""

TAKE_TITLE_LINES_SQL = f"""
WITH p AS ({_SQL_POSITIONED}),
q AS (SELECT unnest([{", ".join(str(p) for p in DEFAULT_POSITIONS)}]) AS position)
SELECT q.position, p.line_no, p.text FROM q JOIN p USING (position)
"""

APPROX_TOP_TITLE_WORDS_SQL = f"""
WITH c AS ({BATCH_COUNTS_SQL})
SELECT word, count AS est_count FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""
