"""Feed sessions and title search on lines made up for the tests."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import functions as F

from sparkworks.functions.text import title_words
from sparkworks.operators import search
from sparkworks.streaming import sessions
from sparkworks.streaming import words as sw

LINES = "line_id long, file_name string, line_in_file int, text string, arrived_at timestamp"
NOON = datetime.datetime(2026, 3, 2, 12)


def at(minutes: float) -> datetime.datetime:
    return NOON + datetime.timedelta(minutes=minutes)


def test_sessions_across_batches_restarts_and_late_rows(spark, tmp_dir):
    folder, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("in", "out", "checkpoint"))
    expected = [
        # 30 minutes later is still the same session, a moment more is not.
        ([("a", 0), ("a", 30), ("b", 60.001)], [(at(0), at(30), 1, 2, 30.001 * 60), (at(60.001), at(60.001), 1, 1, None)]),
        ([("c", 200), ("c", 201)], [(at(0), at(30), 1, 2, 30.001 * 60), (at(60.001), at(60.001), 1, 1, 139.999 * 60),
                                    (at(200), at(201), 1, 2, None)]),
        # A late file fills the first silence.
        ([("d", 45), ("b", 44)], [(at(0), at(60.001), 3, 5, 139.999 * 60), (at(200), at(201), 1, 2, None)]),
    ]
    for n, (rows, wanted) in enumerate(expected):
        lines = [(i, name, i, None if i else "", at(m)) for i, (name, m) in enumerate(rows)]
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(folder)
        sw.run_to_end(sessions.start_sessions(sw.sentence_stream(spark, folder), out, checkpoint, 1800))
        got = sorted(map(tuple, sessions.latest_sessions(spark, out).collect()))
        assert [(*r[:4], r[4] and round(r[4], 3)) for r in got] == [(*r[:4], r[4] and round(r[4], 3)) for r in wanted]
    # The last batch handed over again changes nothing.
    sessions.sessions_handler(out, 1800)(spark.createDataFrame(lines, LINES), n)
    assert sorted(map(tuple, sessions.latest_sessions(spark, out).collect())) == got


def test_no_lines_give_no_sessions(spark, tmp_dir):
    assert sessions.latest_sessions(spark, f"{tmp_dir}/none").collect() == []
    none = sessions.pieces_of(spark.createDataFrame([], LINES), 60)
    assert sessions.sessions_of(none, 60).collect() == []


def test_search_ranks_by_rarity_repeats_and_length(spark, tmp_dir):
    titles = ["red_fox", "red_red_fox_runs", "blue_fox", "red_fox", None, "_", "fox_" * 5, "grey owl"]
    rows = spark.createDataFrame(list(enumerate(titles)), "line_no long, text string")
    words = title_words(F.col("text"))
    search.build_index(rows, words, f"{tmp_dir}/index", buckets=3)

    docs = {i: t.replace("_", " ").split() for i, t in enumerate(titles) if t and t != "_" and i != 3}
    mean = sum(map(len, docs.values())) / len(docs)

    def score(asked: set[str], doc: list[str]) -> float:
        total = 0.0
        for word in asked:
            df = sum(word in d for d in docs.values())
            tf = doc.count(word)
            total += math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len(doc) / mean)
        return round(total, 6)

    asked = ["Red fox fox", "fox red", "owl", "unknown", "_"]
    got = {(r.search, r["rank"]): (r.line_no, r.text, r.score) for r in
           search.search(spark, f"{tmp_dir}/index", asked, words, n=3).collect()}
    expected = {}
    for text in asked[:3]:
        wanted = set(text.lower().split())
        found = sorted((-score(wanted, d), i) for i, d in docs.items() if wanted & set(d))[:3]
        expected |= {(text, k): (i, titles[i], -s) for k, (s, i) in enumerate(found, 1)}
    assert got == expected
