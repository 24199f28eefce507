"""Word counting, ranking and statistics on small hand-built corpora."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.functions.text import delimiter_pattern
from sparkworks.operators import words
from sparkworks.plans import text
from sparkworks.sources.text_files import read_key_values, write_key_values

TITLES = ["The_Red_Fox", "Red_River_(film)", "Blue_River", "red-fox:_A_Story", "Blue_Moon",
          "Zebra's_42"]


def titles_df(spark, rows=TITLES):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no long, text string")


def counts_of(spark, rows=TITLES, **kw):
    return {r.word: r["count"] for r in words.word_count(words.tokenize(titles_df(spark, rows), **kw))
            .collect()}


def test_word_count_of_titles(spark):
    assert counts_of(spark) == {"red": 3, "blue": 2, "fox": 2, "river": 2, "42": 1, "film": 1,
                                "moon": 1, "story": 1, "zebra's": 1}


def test_top_ranked_ties_go_to_smaller_word(spark):
    counts = words.word_count(words.tokenize(titles_df(spark)))
    rows = [tuple(r) for r in words.top_ranked(counts, 3).collect()]
    assert rows == [(1, "red", 3), (2, "blue", 2), (3, "fox", 2)]


def test_top_ascending_ties_go_to_larger_word(spark):
    counts = words.word_count(words.tokenize(titles_df(spark)))
    rows = [tuple(r) for r in words.top_ascending(counts, 3).collect()]
    assert rows == [("fox", 2), ("river", 2), ("red", 3)]


def test_take_positions_then_count(spark):
    from sparkworks.operators import sampling
    picked = sampling.take_positions(titles_df(spark), "line_no", [0, 0, 2])
    got = {r.word: r["count"] for r in words.word_count(words.tokenize(picked)).collect()}
    assert got == {"fox": 2, "red": 2, "blue": 1, "river": 1}


def test_dirty_titles(spark):
    # Made-up titles for the test: NULL text, only stop words, CRLF inside a row,
    # blank and delimiter-only rows, control characters and non-ASCII letters.
    rows = [None, "the_of_and", "Alpha\r\nBeta", "  ", "___", "\x0bgamma\x0c", "Ünïcode_ÜNÏCODE",
            "a|b_x&y_o'neil's", "İstanbul"]
    got = counts_of(spark, rows)
    assert got == {"alpha": 1, "beta": 1, "gamma": 1, "ünïcode": 2, "a|b": 1, "x&y": 1,
                   "o'neil's": 1, "i̇stanbul": 1}


def test_custom_delimiters_with_regex_specials(spark):
    pattern = delimiter_pattern("]^-\\&")
    got = counts_of(spark, ["a]b^c-d\\e&f", "a_b"], pattern=pattern, stop_words=None)
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "a_b": 1}


def test_user_stop_words_match_exactly(spark):
    tokens = words.tokenize(titles_df(spark, ["The_of_red", "and_x"]), stop_words=None)
    stops = spark.createDataFrame([("The",), ("of ",), (" and",), ("",), ("red",), ("red",)],
                                  "word string")
    got = {r.word: r["count"] for r in
           words.word_count(words.remove_stop_words(tokens, stops)).collect()}
    assert got == {"the": 1, "of": 1, "and": 1, "x": 1}


@pytest.mark.parametrize("n,expected", [
    (2, {"Mean": 7, "Sum": 15, "Min": 5, "Max": 10, "Var": 6}),
    (3, {"Mean": 5, "Sum": 17, "Min": 2, "Max": 10, "Var": 11}),
    (10, {"Mean": 5, "Sum": 17, "Min": 2, "Max": 10, "Var": 3}),
])
def test_top_count_stats_integer_arithmetic(spark, n, expected):
    counts = spark.createDataFrame([("a", 10), ("b", 5), ("c", 2)], "word string, count long")
    top = words.top_ascending(counts, n)
    got = {r.stat: r.value for r in words.top_count_stats(top, n).collect()}
    assert got == expected


def test_top_count_stats_of_empty_input(spark):
    counts = spark.createDataFrame([], "word string, count long")
    assert words.top_count_stats(words.top_ascending(counts, 10), 10).count() == 0


def test_top_count_stats_does_not_overflow(spark):
    big = 3_000_000_000
    counts = spark.createDataFrame([("a", big), ("b", 1)], "word string, count long")
    got = {r.stat: r.value for r in words.top_count_stats(counts, 2).collect()}
    mean = (big + 1) // 2
    assert got["Var"] == ((mean - big) ** 2 + (mean - 1) ** 2) // 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab_ -:xY\r\n", max_size=12), max_size=12))
def test_counts_sum_to_tokens_and_ignore_partitioning(spark, rows):
    df = titles_df(spark, rows)
    expected = {}
    for t in rows:
        for w in t.replace("\r", " ").replace("\n", " ").replace("_", " ").replace("-", " ") \
                .replace(":", " ").split():
            w = w.lower()
            if w and w not in words.BATCH_STOP_WORDS:
                expected[w] = expected.get(w, 0) + 1
    for parts in (1, 3):
        got = {r.word: r["count"] for r in
               words.word_count(words.tokenize(df.repartition(parts))).collect()}
        assert got == expected


def test_key_value_round_trip(spark, tmp_dir):
    counts = spark.createDataFrame([("a|b", 3), ("x", 1)], "word string, count long")
    path = os.path.join(tmp_dir, "kv")
    write_key_values(counts, path, "word", "count")
    got = sorted(tuple(r) for r in read_key_values(spark, path).collect())
    assert got == [("a|b", "3"), ("x", "1")]
    with pytest.raises(Exception):
        write_key_values(counts, path, "word", "count")


def test_title_vocabulary_counts_lines_and_hapax(spark):
    from pyspark.sql import functions as F
    from sparkworks.functions.text import title_words
    df = titles_df(spark, TITLES + [None, "the"])
    row = words.vocabulary(df, title_words(F.col("text"))).first()
    assert tuple(row) == (8, 2, 14, 9, 5)


def test_reload_matches_counts(spark, small_dir):
    counts = {tuple(r) for r in text.title_word_counts(spark, small_dir).collect()}
    reloaded = {tuple(r) for r in text.reload_word_counts(spark, small_dir).collect()}
    assert counts == reloaded


def test_distinct_estimate_within_two_percent(spark, small_dir):
    from sparkworks.operators import sketches
    tokens = words.tokenize(text._titles(spark, small_dir))
    exact = tokens.select("word").distinct().count()
    row = sketches.approx_distinct(tokens).first()
    assert row.tokens == tokens.count()
    assert abs(row.distinct_words - exact) <= 0.02 * exact


def test_heavy_hitters_exact_including_fallback(spark):
    from sparkworks.operators import sketches
    rows = [(i, " ".join(["hot"] * 5 + [f"w{i % 7}", f"u{i}"])) for i in range(300)]
    df = spark.createDataFrame(rows, "line_no long, text string")
    tokens = words.tokenize(df)
    exact = {r.word: r["count"] for r in words.word_count(tokens).collect()}
    total = sum(exact.values())
    for phi in (0.01, 0.2):
        got = {r.word: r.est_count for r in sketches.heavy_hitters(tokens, phi).collect()}
        assert got == {w: c for w, c in exact.items() if c >= phi * total}


def test_heavy_hitters_near_the_threshold(spark):
    from sparkworks.operators import sketches
    # Eleven words of almost equal frequency, all close to the threshold.
    rows = [(i, " ".join(f"k{j}" for j in range(10 + (i == 0)))) for i in range(50)]
    tokens = words.tokenize(spark.createDataFrame(rows, "line_no long, text string"))
    exact = {r.word: r["count"] for r in words.word_count(tokens).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_count for r in sketches.heavy_hitters(tokens, 0.099).collect()}
    assert got == {w: c for w, c in exact.items() if c >= 0.099 * total}
    assert got


def test_delimiter_file_option(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "delims.txt")
    with open(path, "w") as f:
        f.write("_ :")
    counts = {r.word: r["count"] for r in
              text.title_word_counts(spark, small_dir, delimiter_file=path).collect()}
    assert counts and all("_" not in w and " " not in w and ":" not in w for w in counts)
    assert any("-" in w for w in counts) or any("(" in w for w in counts)


def test_stop_words_file_option(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "stops.txt")
    with open(path, "w") as f:
        f.write("the\nof \n")
    counts = {r.word: r["count"] for r in
              text.title_word_counts(spark, small_dir, stop_words_file=path).collect()}
    assert "the" not in counts and "of" in counts
