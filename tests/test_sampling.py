"""Dense positions and repeatable draws."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.operators import sampling


@settings(max_examples=5, deadline=None)
@given(st.sets(st.integers(min_value=-10**12, max_value=10**12), max_size=300),
       st.integers(min_value=1, max_value=5))
def test_positions_are_the_rank_by_key(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(parts)
    got = {r.line_no: r.position for r in sampling.with_positions(df, "line_no", 3).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_draws_follow_the_sha1_rule(spark):
    got = [(r.draw, r.position) for r in
           sampling.draw_positions(spark, "  Cloud ", 20, 7).orderBy("draw").collect()]
    expected = [(k, int(hashlib.sha1(f"cloud:{k}".encode()).hexdigest()[:15], 16) % 7)
                for k in range(20)]
    assert got == expected


def test_sample_rows_repeats_and_empty_table(spark):
    df = spark.createDataFrame([(10, "a"), (20, "b"), (30, None)], "line_no long, text string")
    rows = sampling.sample_rows(df, "line_no", "seed", 50).collect()
    assert len(rows) == 50 and {r.line_no for r in rows} <= {10, 20, 30}
    assert all(r.text is None for r in rows if r.line_no == 30)
    assert sampling.sample_rows(df.limit(0), "line_no", "seed", 50).count() == 0
    again = sampling.sample_rows(df, "line_no", "seed", 50).collect()
    assert sorted((r.draw, r.line_no) for r in rows) == sorted((r.draw, r.line_no) for r in again)
