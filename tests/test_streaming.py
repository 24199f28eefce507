"""Stream jobs over a folder of sentence files written by the test."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.plans import streams
from sparkworks.plans.streams import StreamRun
from sparkworks.streaming import words as sw

SENTENCES = ["the cow jumped over the moon", "an apple a day keeps the doctor away",
             "four score and seven years ago", "snow white and the seven dwarfs",
             "i am at two with nature"]


def write_files(folder, batches, start=0):
    """One Parquet file per list of lines, modification times in list order."""
    os.makedirs(folder, exist_ok=True)
    line_id = start * 1000
    for i, lines in enumerate(batches, start=start):
        rows = {"line_id": [], "file_name": [], "line_in_file": [], "text": [], "arrived_at": []}
        for j, text in enumerate(lines):
            rows["line_id"].append(line_id)
            rows["file_name"].append(f"f{i:04d}.txt")
            rows["line_in_file"].append(j)
            rows["text"].append(text)
            rows["arrived_at"].append(pa.scalar(1_772_323_200_000_000 + i, pa.timestamp("us")))
            line_id += 1
        table = pa.table({k: rows[k] for k in rows}, schema=pa.schema([
            ("line_id", pa.int64()), ("file_name", pa.string()), ("line_in_file", pa.int32()),
            ("text", pa.string()), ("arrived_at", pa.timestamp("us"))]))
        path = os.path.join(folder, f"{i:06d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_772_323_200 + i, 1_772_323_200 + i))
    return folder


def run_of(tmp_dir, name="run"):
    return StreamRun(os.path.join(tmp_dir, name, "out"), os.path.join(tmp_dir, name, "ckpt"))


def test_word_count_of_five_sentences(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [[s] for s in SENTENCES])
    got = {r.word: r["count"] for r in
           streams.stream_word_count(spark, folder, files_per_trigger=1,
                                     run=run_of(tmp_dir)).collect()}
    assert sum(got.values()) == 32 and len(got) == 27
    assert got["the"] == 4 and got["and"] == 2 and got["seven"] == 2


def test_normalized_top_and_reports(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [[s] for s in SENTENCES])
    run = run_of(tmp_dir)
    top = [tuple(r) for r in streams.stream_top_words(spark, folder, n=3, files_per_trigger=1,
                                                     run=run).orderBy("rank").collect()]
    assert top == [(1, "seven", 2), (2, "ago", 1), (3, "apple", 1)]
    counts = {r.word: r["count"] for r in sw.final_counts(spark, run.out).collect()}
    assert sum(counts.values()) == 20 and len(counts) == 19 and counts["over"] == 1
    reports = {r.batch_id: r.report for r in sw.top_reports(spark, f"{run.out}_top").collect()}
    assert len(reports) == 5
    assert reports[4] == "top-words = [ (seven , 2) , (ago , 1) , (apple , 1) ]"


def test_per_event_totals(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [[s] for s in SENTENCES])
    rows = streams.running_counts_per_event(spark, folder, files_per_trigger=2,
                                            run=run_of(tmp_dir)).collect()
    assert len(rows) == 32
    assert sorted(r["count"] for r in rows if r.word == "the") == [1, 2, 3, 4]


def test_restart_resumes_without_double_counting(spark, tmp_dir):
    # Made-up sentence lines, including blank, vertical-tab-only and NULL lines.
    first = [["Well-known a|b it's 42nd (x)", "", "\x0b"], ["the THE the", None]]
    later = [["a|b again", "x x"], ["Well-known"]]
    folder = write_files(os.path.join(tmp_dir, "in"), first)
    run = run_of(tmp_dir)
    streams.stream_word_count(spark, folder, files_per_trigger=1, run=run)
    write_files(folder, later, start=len(first))
    got = {r.word: r["count"] for r in
           streams.stream_word_count(spark, folder, files_per_trigger=1, run=run).collect()}
    assert got == {"Well-known": 2, "a|b": 2, "it": 1, "s": 1, "nd": 1, "x": 3, "the": 2,
                   "THE": 1, "again": 1}
    changelog = sw.count_changelog(spark, run.out).collect()
    assert sorted({r.batch_id for r in changelog}) == [0, 1, 2, 3]
    per_word = {}
    for r in sorted(changelog, key=lambda r: r.batch_id):
        assert r["count"] > per_word.get(r.word, 0)
        per_word[r.word] = r["count"]


def test_ingest_is_exactly_once_across_restart(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [["a", " "], ["b"]])
    run = run_of(tmp_dir)
    streams.stream_line_ingest(spark, folder, files_per_trigger=1, run=run)
    write_files(folder, [["c", None]], start=2)
    rows = streams.stream_line_ingest(spark, folder, files_per_trigger=1, run=run).collect()
    assert sorted(r.text for r in rows) == ["a", "b", "c"]


def test_sketch_top_words_matches_exact_counts_on_small_input(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [[s] for s in SENTENCES])
    rows = streams.stream_approx_top_words(spark, folder, n=3, files_per_trigger=2,
                                           run=run_of(tmp_dir)).collect()
    assert rows[0].word == "seven" and rows[0].est_count == 2
    assert [r.rank for r in rows] == [1, 2, 3]


def test_plain_text_sentence_folder(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "txt")
    os.makedirs(folder)
    for i, s in enumerate(SENTENCES):
        path = os.path.join(folder, f"{i:03d}.txt")
        with open(path, "w") as f:
            f.write(s + "\n\n")
        os.utime(path, (1_772_323_200 + i, 1_772_323_200 + i))
    run = run_of(tmp_dir)
    lines = sw.sentence_stream(spark, folder, files_per_trigger=2, fmt="text")
    sw.run_to_end(sw.start_running_counts(lines, run.out, run.checkpoint))
    got = {r.word: r["count"] for r in sw.final_counts(spark, run.out).collect()}
    assert sum(got.values()) == 32 and got["the"] == 4


def test_per_event_ranges_are_split_into_chunks(spark):
    changelog = spark.createDataFrame(
        [(0, "hot", 7), (1, "hot", 12), (1, "cold", 1), (2, "hot", 13)],
        "batch_id long, word string, count long")
    rows = sw.per_event_from_changelog(changelog, chunk=3).collect()
    assert sorted(r["count"] for r in rows if r.word == "hot") == list(range(1, 14))
    assert [r["count"] for r in rows if r.word == "cold"] == [1]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="ab AB-|_,1\t", max_size=10), min_size=1, max_size=3),
                min_size=1, max_size=4),
       st.integers(min_value=1, max_value=3))
def test_stream_count_equals_batch_for_any_split(spark, files, per_trigger):
    import tempfile
    root = tempfile.mkdtemp(prefix="split-")
    folder = write_files(os.path.join(root, "in"), files)
    got = {r.word: r["count"] for r in
           streams.stream_word_count(spark, folder, files_per_trigger=per_trigger,
                                     run=run_of(root)).collect()}
    lines = spark.createDataFrame([(t,) for f in files for t in f], "text string")
    expected = {r.word: r["count"] for r in sw.running_counts(sw.sentence_words(lines)).collect()}
    assert got == expected


def test_write_stream_delivers_each_batch_once(spark, tmp_dir):
    folder = write_files(os.path.join(tmp_dir, "in"), [[s] for s in SENTENCES])
    run = run_of(tmp_dir)
    words = sw.sentence_words(sw.sentence_stream(spark, folder, files_per_trigger=2),
                              keep=("file_name",))
    sw.run_to_end(sw.write_stream(words, run.out, run.checkpoint))
    rows = sw.read_stream_output(spark, run.out, "file_name string, word string").collect()
    assert len(rows) == 32 and sorted({r.batch_id for r in rows}) == [0, 1, 2]
