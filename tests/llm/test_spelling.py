"""Spelling variants against brute force on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkworks.llm import spelling

TEXTS = ["Colour colour colour COLOUR colour, color color color color coloor colourful", None, "", " \n\t",
         "aaaaaa aaaaaaa aaaaaaa aaaaaaaa baaaaaa " * 3, "éèéèéè éèéèéè éèéèé éèéèéèé ßtraße ßtraße straße", "İstanbul ıstanbul Ωmega",
         "x" * 30_000, "x" * 30_000 + " " + "x" * 29_999 + "y", "don't re-use 123abcdef456 abcdef_abcdef"]


def edits(word: str, alphabet: set[str]) -> set[str]:
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in alphabet}
    return (found | {a + c + b[1:] for a, b in parts if b for c in alphabet}) - {word}


def variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    alphabet = {c for w in counts for c in w}
    near = {w: edits(w, alphabet) & set(counts) if len(w) < 100 else {v for v in counts if v != w and len(v) > 100}
            for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=w) for w in counts}
    form = {w: v if counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in TEXTS for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    for length, count in ((1, 1), (6, 2)):
        got = {r.word: r.n for r in spelling.count_words(docs, length, count).collect()}
        assert got == {w: n for w, n in runs.items() if len(w) >= length and n >= count}


@pytest.mark.parametrize("ratio", [2, 5])
def test_variants_match_brute_force(spark, ratio):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): 5 ** rng.randint(0, 4) for _ in range(300)}
    counts |= {"z" * 3000: 50, "z" * 2999: 5, "z" * 2999 + "y": 5}
    words = spark.createDataFrame([*counts.items(), (None, 3), ("lost", None)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(words, ratio).collect()}
    assert got == variants(counts, ratio)


def test_repeated_words_add_up_and_no_words_give_no_rows(spark):
    words = spark.createDataFrame([("form", 3), ("form", 7), ("forn", 2), ("alone", 1)], "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == {
        ("form", None, "form", 10, 1, None), ("forn", "form", "form", 2, 1, 10), ("alone", None, "alone", 1, 0, None)}
    assert spelling.group_variants(words.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(words, ratio=1)
