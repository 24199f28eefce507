"""A micro-batch that is handed over again after a failure changes no result."""

from __future__ import annotations

import datetime
import os

from sparkworks.streaming import words as sw

MONDAY, TUESDAY = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)


def test_replayed_batch_keeps_counts_and_top_list(spark, tmp_dir):
    out, top = os.path.join(tmp_dir, "counts"), os.path.join(tmp_dir, "top")
    handle = sw.count_updates_handler(out, top, n=2)
    first = spark.createDataFrame([("a", 3), ("b", 2), ("c", 1)], "word string, count long")
    second = spark.createDataFrame([("c", 4), ("d", 1)], "word string, count long")
    handle(first, 0)
    for _ in range(2):
        handle(second, 1)
        assert {tuple(r) for r in sw.final_counts(spark, out).collect()} == {
            ("a", 3), ("b", 2), ("c", 4), ("d", 1)}
        assert [tuple(r) for r in sw.final_top(spark, top).collect()] == [(1, "c", 4), (2, "a", 3)]


def test_replayed_batch_keeps_daily_lists(spark, tmp_dir):
    out = os.path.join(tmp_dir, "daily")
    handle = sw.daily_top_handler(out, n=2)
    schema = "day date, word string, count long"
    handle(spark.createDataFrame([(MONDAY, "a", 2), (MONDAY, "b", 2), (MONDAY, "c", 1)], schema), 0)
    second = spark.createDataFrame([(MONDAY, "c", 5), (TUESDAY, "a", 1)], schema)
    for _ in range(2):
        handle(second, 1)
        assert {tuple(r) for r in sw.daily_top_words(spark, out).collect()} == {
            (MONDAY, 1, "c", 5), (MONDAY, 2, "a", 2), (TUESDAY, 1, "a", 1)}


def test_daily_lists_survive_a_restart(spark, tmp_dir):
    folder, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("in", "out", "checkpoint"))
    schema = "line_id long, file_name string, line_in_file int, text string, arrived_at timestamp"
    noon = datetime.datetime(2026, 3, 2, 12)
    # Made-up sentences for the test.
    for i, text in enumerate(["Rivers carry silt", "silt settles; rivers bend"]):
        spark.createDataFrame([(i, f"f{i}", 0, text, noon)], schema).write.mode("append").parquet(folder)
        query = sw.start_daily_top_words(sw.sentence_stream(spark, folder), out, checkpoint, n=2,
                                         state_partitions=2)
        sw.run_to_end(query)
    assert sorted(tuple(r) for r in sw.daily_top_words(spark, out).collect()) == [
        (MONDAY, 1, "rivers", 2), (MONDAY, 2, "silt", 2)]
