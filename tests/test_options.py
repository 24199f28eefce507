"""Job options: command-line values, delimiter sets and strict line ends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkworks.__main__ import parse_option
from sparkworks.functions.parsing import split_fields
from sparkworks.plans import text
from sparkworks.sources.text_files import read_delimiters


def test_option_types():
    assert parse_option("row1,row2", "Iterable[str] | DataFrame") == ["row1", "row2"]
    assert parse_option("0,-1", "Sequence[int]") == [0, -1]
    assert parse_option("42", "str") == "42" and parse_option("42", "int | None") == 42


def test_own_delimiters_keep_lines_apart(spark, small_dir):
    counts = text.title_count(spark, small_dir, delimiters="_ ").collect()
    assert counts and not any(set(r[0]) & set("\t\r\n") for r in counts)


def test_line_break_after_commas_is_no_trailing_field(spark):
    row = spark.range(1).select(split_fields(F.lit("a,1,\n")).alias("f"), split_fields(F.lit("a,1,,")).alias("g")).first()
    assert row.f == ["a", "1", "\n"] and row.g == ["a", "1"]


def test_delimiter_folder_is_read_whole(spark, tmp_dir):
    for i in range(30):
        with open(os.path.join(tmp_dir, f"{i}.txt"), "w", encoding="utf-8") as file:
            file.write(chr(65 + i) + "\n")
    assert set(read_delimiters(spark, tmp_dir)) == {chr(65 + i) for i in range(30)} | {"\n"}
