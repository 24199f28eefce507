"""Deletions, the value index and merges of the wide-column store.  All cells are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from sparkworks.operators.cells import CellStore

PUTS = "put_id long, table_name string, row_key string, family string, qualifier string, value string, ts long"


def new_store(spark, root, buckets=4):
    store = CellStore(spark, root, buckets=buckets)
    for name in ("staff", ""):
        store.create_table(name, ["f", ""])
    return store


def puts_of(spark, rows):
    return spark.createDataFrame([(i, t, k, f, q, v, ts) for i, t, k, f, q, v, ts in rows], PUTS)


@pytest.fixture(scope="module")
def log():
    rng = random.Random(8)
    return [(i, rng.choice(["staff", ""]), f"r{rng.randint(1, 12)}", rng.choice(["f", ""]), rng.choice("ab"),
             rng.choice([None, "", "x", "y"]), rng.randint(1, 40)) for i in range(400)]


def live(log, null_deletes):
    newest = {}
    for i, *cell, value, ts in log:
        if null_deletes or value is not None:
            newest[tuple(cell)] = max(newest.get(tuple(cell), (0, 0, "")), (ts, i, value), key=lambda v: v[:2])
    return {(*cell, v, ts, i) for cell, (ts, i, v) in newest.items() if v is not None}


def test_deletions_hold_in_any_order_of_loads(spark, log, tmp_dir):
    order = list(log)
    for n, loads in enumerate((1, 2, 4)):
        store = new_store(spark, os.path.join(tmp_dir, str(n)))
        for k in range(loads):
            store.put(puts_of(spark, order[k::loads]), null_deletes=True)
        store.put(puts_of(spark, order[:50]), null_deletes=True)
        assert {tuple(r) for r in store.live_cells().collect()} == live(log, True)
        random.Random(n).shuffle(order)


def test_compacted_store_holds_live_values_only(spark, tmp_dir):
    store = new_store(spark, os.path.join(tmp_dir, "s"), buckets=1)
    store.index_values()
    store.put(puts_of(spark, [(1, "staff", "r", "f", "q", "secret", 1), (2, "staff", "s", "f", "q", "kept", 1),
                              (3, "staff", "t", "", "q", "secret", 1)]))
    store.put(puts_of(spark, [(4, "staff", "r", "f", "q", None, 5), (5, "staff", "t", "", "q", None, 6)]), null_deletes=True)
    store.compact(before=100)
    stored = spark.read.parquet(store.cells_path).collect()
    # A partition can't be left without rows: the family "" keeps its marker.
    assert sorted((r.row_key, r.value) for r in stored) == [("s", "kept"), ("t", None)]
    assert {r.value for r in spark.read.parquet(store.values_path).collect()} == {"kept", None}
    assert [r.row_key for r in store.rows_with_value("staff", "f:q", "kept").collect()] == ["s"]
    store.put(puts_of(spark, [(6, "staff", "t", "", "q", "late", 2)]))
    assert [r.row_key for r in store.live_cells().collect()] == ["s"]


def test_value_index_follows_the_live_cells(spark, log, tmp_dir):
    for late in (False, True):
        store = new_store(spark, os.path.join(tmp_dir, str(late)))
        if not late:
            store.index_values()
        store.put(puts_of(spark, log[1::2]))
        store.index_values()
        store.put(puts_of(spark, log[::2]))
        store.put(puts_of(spark, log[::2]))
        for table, family, value in (("staff", "f", "x"), ("", "", ""), ("staff", "", "y"), ("staff", "f", "z"), ("none", "f", "x")):
            got = sorted(map(tuple, store.rows_with_value(table, f"{family}:a", value).collect()))
            assert got == sorted((r[1], r[5], r[6]) for r in live(log, False) if (r[0], *r[2:5]) == (table, family, "a", value))


def test_merge_reads_only_the_touched_partitions(spark, log, tmp_dir):
    store = new_store(spark, os.path.join(tmp_dir, "s"), buckets=16)
    store.put(puts_of(spark, log))
    delta = store.stored_cells("staff").where("row_key = 'r1'").checkpoint()
    old = store._in_partitions(store._stored(), delta)
    assert "dynamicpruning" in old._jdf.queryExecution().executedPlan().toString()
    touched = {(r.table_name, r.family, r.bucket) for r in delta.collect()}
    assert {(r.table_name, r.family, r.bucket) for r in old.collect()} == touched
