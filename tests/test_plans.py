"""Physical plans: built-in expressions only, bounded top-N, pruned scans."""

from __future__ import annotations

import os
import re

from sparkworks.operators.cells import CellStore
from sparkworks.plans import links, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_word_jobs_run_no_python(spark, small_dir):
    for df in (text.top_words(spark, small_dir), text.title_tokens(spark, small_dir),
               links.in_link_counts(spark, small_dir)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_is_a_bounded_sort(spark, small_dir):
    counts = text.title_word_counts(spark, small_dir)
    from sparkworks.operators import words
    plan = plan_of(words.top_ascending(counts, 10))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(text.top_words(spark, small_dir))
    assert "ReadSchema: struct<text:string>" in plan


def test_counts_combine_before_the_shuffle(spark, small_dir):
    plan = plan_of(links.in_link_counts(spark, small_dir))
    assert "partial_count" in plan


def test_cell_reads_prune_partitions(spark, tmp_dir):
    store = CellStore(spark, os.path.join(tmp_dir, "store"), buckets=4)
    store.create_table("t", ["personal", "professional"])
    rows = [(i, "t", f"row{i}", "personal", "name", f"v{i}", i) for i in range(20)]
    store.put(spark.createDataFrame(rows, "put_id long, table_name string, row_key string, "
                                          "family string, qualifier string, value string, ts long"))
    plan = store.scan("t", ["personal:name"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_name" in plan and "family" in plan


def test_link_lines_are_split_once(spark, small_dir):
    plan = plan_of(links.in_link_counts(spark, small_dir))
    assert "Generate explode(array(" in plan
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("split(" not in line for line in filters)


def test_cell_get_reads_only_the_keys_buckets(spark, tmp_dir):
    store = CellStore(spark, os.path.join(tmp_dir, "store"), buckets=8)
    store.create_table("t", ["personal"])
    rows = [(i, "t", f"row{i}", "personal", "name", f"v{i}", i) for i in range(40)]
    store.put(spark.createDataFrame(rows, "put_id long, table_name string, row_key string, "
                                          "family string, qualifier string, value string, ts long"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = store.get("t", ["row1", "row2"], ["personal:name"])._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert re.search(r"bucket#\d+ (= \d+|IN \()", filters)


def test_command_line_exposes_every_job():
    from sparkworks.__main__ import jobs
    names = set(jobs())
    assert {"top_titles", "connected_components", "insert_cells", "stream_word_count",
            "kmeans_clusters", "sentence_word_count"} <= names
    assert "link_graph" not in names and "new_store" not in names
