"""Phrase mentions on small made-up lines, also where lines are cut into pieces."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sparkworks.operators import mentions
from sparkworks.plans import text


def count(lines: list[tuple], phrases: list[list[str]]) -> set[tuple]:
    places, texts = Counter(), {}
    for phrase in {tuple(p) for p in phrases if p}:
        for i, words in lines:
            n = sum(tuple(words[at:at + len(phrase)]) == phrase for at in range(len(words or []) - len(phrase) + 1)) if words else 0
            if n:
                places[phrase] += n
                texts.setdefault(phrase, set()).add(i)
    return {(" ".join(p), n, len(texts[p])) for p, n in places.items()}


@pytest.mark.parametrize("piece", [1, 3, 1000])
@pytest.mark.parametrize("most", [1, 200_000])
def test_mentions_equal_a_plain_count(spark, monkeypatch, piece, most):
    monkeypatch.setattr(mentions, "PIECE_WORDS", piece)
    monkeypatch.setattr(mentions, "bounded_broadcast", lambda side: side if most == 1 else side.hint("broadcast"))
    rng = random.Random(2)
    lines = [(i // 2, [rng.choice("abc") for _ in range(rng.randrange(12))]) for i in range(40)] + [(99, None), (98, ["a"] * 50)]
    phrases = [["a"], ["a", "a"], ["a", "b", "c"], ["b", "b", "a", "c"], ["x"], ["a"], [], None, ["a"] * 50,
               ["a"] * 7, lines[5][1], lines[7][1][1:], lines[9][1][:5]]
    rows = [(i, n, words) for n, (i, words) in enumerate(lines)]
    found = mentions.count_mentions(spark.createDataFrame(rows, "text_id long, line int, words array<string>"),
                                    spark.createDataFrame([(p,) for p in phrases], "words array<string>"))
    assert {tuple(r) for r in found.collect()} == count(lines, phrases)
    assert found.count() == len(count(lines, phrases))


def test_titles_in_sentences(spark, tmp_dir):
    titles = [(0, "New_York"), (1, "new york\r\nYork"), (2, None), (3, "..."), (4, "York new")]
    sentences = [("In New York, new York!",), ("york\nnew",), ("york\nnew",), (None,), ("",)]
    spark.createDataFrame(titles, "line_no long, text string").write.parquet(f"{tmp_dir}/title_lines.parquet")
    spark.createDataFrame(sentences, "text string").write.parquet(f"{tmp_dir}/stream_lines.parquet")
    assert {tuple(r) for r in text.title_mentions(spark, tmp_dir).collect()} == {
        ("new york", 2, 1), ("york", 4, 3), ("york new", 1, 1)}


def test_without_titles_nothing_is_mentioned(spark):
    lines = spark.createDataFrame([(1, 0, ["a"])], "text_id long, line int, words array<string>")
    found = mentions.count_mentions(lines, spark.createDataFrame([], "words array<string>"))
    assert found.columns == ["phrase", "mentions", "texts"] and found.count() == 0
