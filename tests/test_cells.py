"""The wide-column store: creation, upserts, gets, scans and merges."""

from __future__ import annotations

import os

import pytest

from sparkworks.operators.cells import CellStore, TableExistsError, newest_cells

PUT_SCHEMA = ("put_id long, table_name string, row_key string, family string, qualifier string, "
              "value string, ts long")

# Two small tables made up for the test: one employee row, and three rows of a
# second table.
EMP = [("row1", "personal", "name", "raju"), ("row1", "personal", "city", "hyderabad"),
       ("row1", "professional", "designation", "manager"),
       ("row1", "professional", "salary", "50000")]
POWERS = [("row1", "personal", "hero", "superman"), ("row1", "personal", "power", "strength"),
          ("row1", "professional", "name", "clark"), ("row1", "professional", "xp", "100"),
          ("row2", "personal", "hero", "batman"), ("row2", "personal", "power", "money"),
          ("row2", "professional", "name", "bruce"), ("row2", "professional", "xp", "50"),
          ("row3", "personal", "hero", "wolverine"), ("row3", "personal", "power", "healing"),
          ("row3", "professional", "name", "logan"), ("row3", "professional", "xp", "75")]


def puts_df(spark, table, cells, start=1, ts=1000):
    rows = [(start + i, table, k, f, q, v, ts + i) for i, (k, f, q, v) in enumerate(cells)]
    return spark.createDataFrame(rows, PUT_SCHEMA)


@pytest.fixture()
def store(spark, tmp_dir):
    s = CellStore(spark, os.path.join(tmp_dir, "store"), buckets=4)
    requests = spark.createDataFrame(
        [(1, "emp", ["personal", "professional"]), (2, "powers", ["personal", "professional"]),
         (3, "emp", ["personal"]), (4, "empty", []), (5, "Emp", ["personal", "personal"])],
        "request_id long, table_name string, families array<string>")
    outcomes = {r.request_id: (r.outcome, list(r.families)) for r in s.create_tables(requests).collect()}
    assert outcomes == {1: ("created", ["personal", "professional"]),
                        2: ("created", ["personal", "professional"]),
                        3: ("exists", ["personal"]), 4: ("invalid", []),
                        5: ("created", ["personal"])}
    s.put(puts_df(spark, "emp", EMP).unionByName(puts_df(spark, "powers", POWERS, start=100)))
    return s


def test_list_tables(store):
    got = {r.table_name: list(r.families) for r in store.list_tables().collect()}
    assert got == {"emp": ["personal", "professional"], "powers": ["personal", "professional"],
                   "Emp": ["personal"]}


def test_create_table_twice_raises(store):
    with pytest.raises(TableExistsError):
        store.create_table("emp", ["personal"])
    store.create_table("EMP", ["personal"])
    assert store.tables().where("table_name = 'emp'").count() == 1


def test_get_reads_named_cells(store):
    row = store.get("emp", ["row1", "row1", "nope"], ["personal:name", "personal:city"])
    got = {r.row_key: (r.personal_name, r.personal_city) for r in row.collect()}
    assert got == {"row1": ("raju", "hyderabad"), "nope": (None, None)}


def test_scan_cells_shows_value_lengths(store):
    got = [(r.row_key, r.value_length) for r in
           store.scan_cells("powers", ["personal:hero"]).collect()]
    assert got == [("row1", 8), ("row2", 6), ("row3", 9)]


def test_second_put_changes_one_cell_and_byte_order(spark, store):
    store.put(puts_df(spark, "powers", [("row1", "personal", "hero", "superboy"),
                                        ("row10", "personal", "power", "flight")],
                      start=500, ts=5000))
    rows = [tuple(r) for r in store.scan("powers", ["personal:hero", "personal:power"]).collect()]
    assert rows == [("row1", "superboy", "strength"), ("row10", None, "flight"),
                    ("row2", "batman", "money"), ("row3", "wolverine", "healing")]
    hero = store.scan("powers", ["personal:hero"]).collect()
    assert [r.row_key for r in hero] == ["row1", "row2", "row3"]


def test_late_and_repeated_puts_are_idempotent(spark, store):
    before = sorted(tuple(r) for r in store.live_cells().collect())
    late = puts_df(spark, "emp", [("row1", "personal", "name", "old")], start=2, ts=1)
    store.put(late)
    store.put(puts_df(spark, "emp", EMP))
    assert sorted(tuple(r) for r in store.live_cells().collect()) == before


def test_null_values_write_nothing_and_bad_puts_are_quarantined(spark, store):
    rows = [(900, "emp", "row9", "personal", "name", None, 9000),
            (901, "emp", "row9", "contact", "mail", "x", 9001),
            (902, "staf", "row9", "personal", "name", "y", 9002),
            (902, "staf", "row9", "personal", "name", "y", 9002)]
    store.put(spark.createDataFrame(rows, PUT_SCHEMA))
    assert store.live_cells().where("row_key = 'row9'").count() == 0
    got = {r.put_id: r.reason for r in store.quarantine().collect()}
    assert got == {901: "unknown_family", 902: "unknown_table"}


def test_newest_cell_uses_put_id_to_break_ts_ties(spark):
    rows = [(1, "t", "r", "f", "q", "a", 5), (2, "t", "r", "f", "q", "b", 5),
            (3, "t", "r", "f", "q", "c", 4)]
    got = newest_cells(spark.createDataFrame(rows, PUT_SCHEMA)).collect()
    assert [(r.value, r.put_id) for r in got] == [("b", 2)]


def test_merge_equals_full_load(spark, tmp_dir, small_dir):
    from sparkworks.plans import cells
    full = {tuple(r) for r in cells.insert_cells(spark, small_dir,
                                                 os.path.join(tmp_dir, "a")).collect()}
    merged = {tuple(r) for r in cells.merge_cell_updates(spark, small_dir).collect()}
    assert full == merged


def test_row_maps_give_empty_maps(store):
    got = {(r.table_name, r.row_key): (dict(r.personal), dict(r.professional))
           for r in store.row_maps().collect()}
    assert got[("emp", "row1")] == ({"name": "raju", "city": "hyderabad"},
                                    {"designation": "manager", "salary": "50000"})
    store.put(puts_df(store.spark, "emp", [("row7", "personal", "name", "")], start=700))
    alone = store.row_maps().where("table_name = 'emp' AND row_key = 'row7'").first()
    assert (alone.personal, alone.professional) == ({"name": ""}, {})


def test_empty_table_name_is_kept(spark, tmp_dir):
    store = CellStore(spark, os.path.join(tmp_dir, "nameless"), buckets=2)
    store.create_table("", ["personal"])
    for start, value in ((1, "old"), (2, "new")):
        store.put(puts_df(spark, "", [("row1", "personal", "name", value)], start=start, ts=start))
    assert [(r.table_name, r.value) for r in store.live_cells().collect()] == [("", "new")]
    assert store.get("", ["row1"], ["personal:name"]).first().personal_name == "new"


def test_versions_follow_each_other_across_hours(spark, store):
    hour = 3_600_000
    rows = [(1, "emp", "r", "personal", "name", "a", 5), (2, "emp", "r", "personal", "name", "b", 5),
            (3, "emp", "r", "personal", "name", "b", 7 * hour), (4, "emp", "r", "personal", "name", None, 8 * hour),
            (5, "emp", "r", "personal", "name", "", 9 * hour), (5, "emp", "r", "personal", "name", "", 9 * hour),
            (6, "emp", "r", "contact", "name", "x", 1)]
    got = {r.put_id: r.replaced_at for r in store.versions(spark.createDataFrame(rows, PUT_SCHEMA)).collect()}
    assert got == {1: 5, 2: 7 * hour, 3: 9 * hour, 5: None}


def test_reopened_store_keeps_its_buckets(spark, store):
    again = CellStore(spark, store.root, buckets=9)
    assert again.buckets == 4
    before = again.get("emp", ["row1"], ["personal:name"]).collect()
    assert len(before) == 1 and before[0][1] is not None
    again.put(puts_df(spark, "emp", [("row1", "personal", "name", "renamed")], start=900, ts=9000))
    live = again.scan_cells("emp", ["personal:name"]).where("row_key = 'row1'").collect()
    assert len(live) == 1
    assert again.get("emp", ["row1"], ["personal:name"]).collect()[0][1] == "renamed"


def test_rows_at_the_end_of_days(spark, store):
    day = 86_400_000
    columns = ["personal:name", "professional:salary"]
    rows = [(1, "emp", "r", "personal", "name", "late", 3 * day - 1), (2, "emp", "r", "personal", "name", "early", 2 * day),
            (3, "emp", "r", "professional", "salary", "7", 3 * day), (4, "emp", "r", "personal", "name", "new", 5 * day),
            (5, "emp", "r", "personal", "name", None, 6 * day), (6, "emp", "r", "personal", "city", "x", 7 * day),
            (7, "powers", "r", "personal", "name", "x", 0), (8, "emp", "s", "professional", "salary", "", -1)]
    got = store.rows_by_day(spark.createDataFrame(rows, PUT_SCHEMA), "emp", columns).collect()
    since = {(r.row_key, r.day.isoformat(), r.until and r.until.isoformat()): tuple(r)[3:] for r in got}
    assert since == {("r", "1970-01-03", "1970-01-04"): ("late", None), ("r", "1970-01-04", "1970-01-06"): ("late", "7"),
                     ("r", "1970-01-06", None): ("new", "7"), ("s", "1969-12-31", None): (None, "")}
