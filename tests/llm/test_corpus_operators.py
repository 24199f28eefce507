"""Corpus operators against brute force on small rows, odd rows included.

All texts, labels and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkworks.llm import (
    decontaminate, jaccard_join, licenses, mixing, nearest, queries, range_coder, repeats, substring_dedup,
    suffix_dedup, token_files, toxicity, url_filter)

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, n long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, a repetitive text, and odd rows."""
    rng = random.Random(5)
    base, passage = sentence(rng, 150), sentence(rng, 30)
    texts = [base, base, *(" ".join(w if rng.random() > e else "new" for w in base.split()) for e in [0.005] * 8 + [0.03] * 8)]
    texts += [f"{sentence(rng, 40)} {passage}\n{sentence(rng, 35)}" for _ in range(6)]
    texts += [sentence(rng, n) for n in (1, 2, 3, 12, 19, 20, 21, 90)] + ["a b c " * 30, "A  b\tc", "a b c", "é" * 500]
    texts += [" ".join(WORDS[:15]), " ".join(WORDS[:16]), " ".join(WORDS[1:16]), "", " \n", None, "  " + base + " "]
    rows = [(i * 3, t, "s", i) for i, t in enumerate(texts)]
    return [*rows, (None, base, None, None), (None, None, "s", 1)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(rows: list[tuple], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t, *_ in rows:
        w = words((t or "").lower())
        sets[i] = {tuple(w[j:j + n]) for j in range(max(len(w) - n + 1, min(len(w), 1)))}
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    found[a] = min(found[a], found[b])
    return {i: (len(sets[i]), found[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicate_groups(spark, corpus, n, percent):
    rows = [r for r in corpus if r[0] is not None]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(corpus, DOCS), n, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found if r[0] is not None} == groups(rows, n, percent)
    assert [r.component_id for r in found if r.doc_id is None] == [None, None]
    kept = jaccard_join.remove_near_duplicates(spark.createDataFrame(corpus, DOCS), n, percent)
    first = {c for _, c in groups(rows, n, percent).values()}
    assert kept.columns == ["doc_id", "text", "source", "n"]
    assert {r.doc_id for r in kept.collect()} == first | {None}


def test_subsets_cover_every_link():
    for percent in (60, 80, 90):
        for a in range(1, 30):
            for b in range(a, 100 * a // percent + 1):
                c = jaccard_join.least_overlap(a, b, percent)
                assert c in jaccard_join.subset_sizes(a, percent) and c in jaccard_join.subset_sizes(b, percent)


def test_repeated_passages(spark, corpus):
    window, seen, expected = 20, set(), {}
    for i, t, *_ in sorted(r for r in corpus if r[0] is not None):
        w = words(t)
        gone = [False] * len(w)
        for j in range(len(w) - window + 1):
            key = tuple(w[j:j + window])
            if key in seen:
                gone[j:j + window] = [True] * window
            seen.add(key)
        expected[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(corpus, DOCS), window).collect()
    assert {r[0]: tuple(r)[1:] for r in found if r[0] is not None} == expected
    assert sorted(r.n_removed for r in found if r.doc_id is None) == [0, 0]


@pytest.mark.parametrize(("units", "window", "gram"), [(repeats.word_units, 20, 6), (repeats.byte_units, 100, 32)])
def test_common_phrase_does_not_gather_its_documents(spark, units, window, gram):
    rng = random.Random(8)
    phrase = sentence(rng, 12)
    texts = [f"{sentence(rng, 25)} {phrase} {sentence(rng, 25)}" for _ in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def group_sizes(batches):
        anchors = Counter(a for b in batches for a in b.column("anchor").to_pylist())
        yield pa.RecordBatch.from_pylist([{"doc_id": -1, "start": 0, "n": n} for n in anchors.values()], pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32())]))

    found = repeats.find_repeats(docs, units, window, gram, True, group_sizes).where("doc_id = -1").collect()
    assert max((x.n for r in found for x in r.runs), default=0) < 2500


@pytest.mark.parametrize("test", ["test_repeated_passages", "test_repeated_strings", "test_repeated_rows_count_once"])
def test_windows_of_crowded_anchors_still_meet(spark, corpus, monkeypatch, test):
    monkeypatch.setattr(repeats, "CROWD", 1)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    globals()[test](*[spark, corpus][:globals()[test].__code__.co_argcount])


def test_matching_statistics():
    rng = random.Random(1)
    read, automaton = [], substring_dedup.SuffixAutomaton()
    for _ in range(12):
        s = [rng.randrange(3) for _ in range(rng.randrange(25))]
        expected = []
        for i in range(1, len(s) + 1):
            earlier = [*read, s[:i - 1]]
            expected.append(max(n for n in range(i + 1) if not n or any(
                e[j:j + n] == s[i - n:i] for e in earlier for j in range(len(e) - n + 1))))
        assert automaton.read(s) == expected
        read.append(s)


def test_repeated_strings(spark, corpus):
    length = 60
    texts = {i: (t or "").encode() for i, t, *_ in corpus if i is not None}
    count = Counter(t[j:j + length] for t in texts.values() for j in range(len(t) - length + 1))
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(spark.createDataFrame(corpus, DOCS), length).collect()}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - length + 1):
            if count[t[j:j + length]] > 1:
                gone[j:j + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), gone.sum(), spans)
        assert bytes(r.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_suffix_levels_merge_geometrically():
    index = suffix_dedup.SuffixIndex()
    codes = np.random.default_rng(0).integers(0, 500, 640).astype(np.uint64)
    for batch in codes.reshape(64, 10):
        index.add(batch)
    assert len(index.levels) <= 7
    counts = Counter(codes.tolist())
    assert index.repeated.tolist() == [counts[c] > 1 for c in codes.tolist()]


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(2)
    items = [("b", sentence(rng, 25)), ("a", "Short item HERE"), ("c", None), (None, "w1 w2"), ("d", ""), ("a", "another short one")]
    docs = [(1, f"x {items[0][1][:80]} y", "s", 1), (2, "the short, ITEM-here; and another short one", "s", 2), (3, "short item", "s", 3),
            (4, None, None, None), (None, "", "s", 0), (5, f"{items[0][1]} {items[0][1]}", "s", 5)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, t, *_ in docs:
        w = word.findall((t or "").lower())
        hit, names = set(), set()
        for name, text in items:
            k = word.findall((text or "").lower())
            size = min(10, len(k))
            for j in range(len(w) - size + 1):
                if name and size and any(w[j:j + size] == k[m:m + size] for m in range(len(k) - size + 1)):
                    hit.update(range(j, j + size))
                    names.add(name)
        expected[i] = (len(w), len(hit), sorted(names))
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    for block in (decontaminate.BLOCK_WORDS, 5):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = decontaminate.find_benchmark_passages(table, benchmark)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
        kept = decontaminate.remove_contaminated(table, benchmark)
        assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}
    cut = {r.doc_id: r.text for r in decontaminate.remove_contaminated(table, benchmark, spans_only=True).collect()}
    assert cut[2] == "the ; and " and cut[3] == "short item"


def test_benchmark_blocks_keep_every_row(spark, monkeypatch):
    docs = [(None, "w1 w2 x", "s", 1), (None, "y", "s", 1), (None, None, "s", 1), (7, "w3 w4", "s", 1), (7, "w3 w4", "s", 1), (7, "w1 w2", "s", 1)]
    items = spark.createDataFrame([("a", "w1 w2"), ("b", "w3 w4"), ("c", "w5 w6 w7 w8")], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 1)
    found = decontaminate.find_benchmark_passages(spark.createDataFrame(docs, DOCS), items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in found) == {
        (None, 3, 2, "a"): 1, (None, 1, 0): 1, (None, 0, 0): 1, (7, 2, 2, "b"): 2, (7, 2, 2, "a"): 1}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    bad = ["blargh", "zornish", "fuddled"]
    rows, labels = [], []
    for i in range(900):
        w = [rng.choice(WORDS) for _ in range(rng.randrange(1, 120))]
        toxic, rude = i % 5 == 0, i % 3 == 0
        w += [rng.choice(bad) + rng.choice(["", "es", "ing"])] * toxic + ["grumph"] * rude
        rng.shuffle(w)
        rows.append((i, " ".join(w), "s", 1))
        labels.append((i, int(rude), int(toxic) if i != 7 else None))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], DOCS)
    known = spark.createDataFrame(labels, "doc_id long, rude int, toxic int")
    models = toxicity.train_toxicity(docs, known.where("doc_id < 600"), ["rude", "toxic"])
    found = toxicity.score_toxicity(docs, models, ["rude", "toxic"]).where("doc_id is null or doc_id >= 600").collect()
    right = [r.rejected == (r.doc_id is not None and r.doc_id % 5 == 0) for r in found]
    assert np.mean(right) > 0.98
    assert np.mean([(r.p_rude > 0.5) == (r.doc_id % 3 == 0) for r in found if r.doc_id is not None]) > 0.98
    kept = toxicity.remove_toxic(docs, models)
    assert kept.count() == toxicity.score_toxicity(docs, models, ["rude", "toxic"]).where("not rejected").count()
    assert toxicity.train_toxicity(docs, known.limit(0), ["rude", "toxic"]) == []
    assert toxicity.remove_toxic(docs, []).count() == docs.count()


def test_urls(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "bad.org", "/x/")]
    urls = {"http://A.Bad.org/x/1?q": ("a.bad.org", "/x/1", "bad.org/x/", "block"), "http://bad.org": ("bad.org", "", None, "allow"),
            "http://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"), None: ("", "", None, "allow"), "casino": ("", "", None, "allow"),
            "http://a.com/porn": ("a.com", "/porn", None, "block"), "http://a.com/popcorn-porno": ("a.com", "/popcorn-porno", None, "allow"),
            "http://casino.com/?free": ("casino.com", "/", None, "block"), "http://casino.com/casino": ("casino.com", "/casino", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(150, 8)), 2)
    vectors[20:60] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [None] * 8), (204, [float("nan")] * 8), (205, [1.0]), (206, [float("inf")] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table.where("vec_id % 5 = 0"), table, 7).orderBy("query_id", "rank").collect()
    for q in range(0, 150, 5):
        score = (vectors * vectors[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(150), -score)) if i != q][:7]
        own = [r for r in found if r.query_id == q]
        assert [r.vec_id for r in own] == best and [r["rank"] for r in own] == list(range(1, 8))
        assert np.allclose([r.score for r in own], score[best], atol=1e-12)
    assert {r.query_id for r in found} == set(range(0, 150, 5))


def test_licenses(spark):
    docs = [(1, "x MIT  license, Apache-license mit LICENSE", "s", 1), (2, "permission is hereby granted free of charge to any person obtaining a "
            "copy of this fine software and associated documentation files to deal in the software without restriction", "s", 2),
            (3, None, "s", 3), (4, "mit", "s", 4), (None, "mit license", "s", 5), (5, "general public general public license", "s", 5)]
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert found[1][:5] == (7, 3, 1, 5, "apache,mit")
    assert found[2][1:6] == (0, None, None, "", "mit") and 0.75 <= found[2][6] <= 1
    assert found[3] == (0, 0, None, None, "", "", 0.0) and found[4][:2] == (1, 0)
    assert found[5][:5] == (5, 1, 2, 2, "gpl") and found[None][:2] == (2, 0)


def test_restricted_notices_are_not_permissive(spark):
    long, short = "This work is licensed under a Creative Commons Attribution{} International License.", "Licensed under CC BY{} 4.0"
    cases = {long.format(" 4.0"): "cc-by", long.format(" 3.0"): "cc-by", long.format("-NonCommercial 4.0"): "cc-by-nc",
             long.format("-NonCommercial 3.0"): "cc-by-nc", long.format("-Non-Commercial 4.0"): "cc-by-nc",
             long.format("-ShareAlike 4.0"): "cc-by-sa", long.format("-NoDerivatives 4.0"): "cc-by-nd",
             long.format("-NonCommercial-ShareAlike 4.0"): "cc-by-nc-sa", long.format("-NonCommercial-NoDerivatives 4.0"): "cc-by-nc-nd",
             short.format("-NC"): "cc-by-nc", short.format("-SA"): "cc-by-sa", short.format("-NC-ND"): "cc-by-nc-nd",
             f"{long.format(' 4.0')} {long.format('-NonCommercial 4.0')}": "cc-by,cc-by-nc",
             "Licensed under the MIT License and Apache License, Version 2.0": "apache,mit"}
    docs = spark.createDataFrame([(i, f"Some words. {t} More words.", "s", 1) for i, t in enumerate(cases)], DOCS)
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_budget_goes_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    found = mixing.leaf_budgets(tokens, {("a",): 3, ("b",): 1}, 80, 1)
    assert found == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 20}
    assert mixing.share_budget(100, [1, 1, 2], [10, 50, 15]) == [10, 50, 15]


def test_mixing_meets_budgets(spark):
    rows = [(i, "one two three", "ab"[i % 10 == 0], 1) for i in range(3000)] + [(9000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    weights, level = {("a",): 0.5, ("b",): 0.5}, {"source": F.col("source")}
    drawn = mixing.mix_sources(docs, level, weights, share=0.4, seed=1).collect()
    assert Counter(r.source for r in drawn) == {"a": 600, "b": 600}
    assert set(Counter(r.doc_id for r in drawn if r.source == "b").values()) == {2}
    assert set(drawn) == set(mixing.mix_sources(docs, level, weights, share=0.4, seed=1).collect())
    assert mixing.mix_sources(docs.limit(0), level, weights).count() == 0
    # Columns named like those that mixing works with come back as they were.
    own = {n: F.lit(99) for n in ("_uses", "_rest", "_epoch", "_mix_uses", "_tokens", "_range", "_Mix")}
    same = mixing.mix_sources(docs.withColumns(own), level, weights, share=0.4, seed=1, epoch_col="use").collect()
    assert {tuple(r) for r in same} == {(*r[:-1], *[99] * len(own), r[-1]) for r in drawn}
    with pytest.raises(ValueError):
        mixing.mix_sources(docs.withColumns(own), level, weights)


def draw(rows: list[tuple], weights: dict, share: float, most: int) -> dict[str, tuple[float, int]]:
    """Words due and words in all of each source, with weights shared out by plain steps of one word."""
    room = Counter()
    for _, text, source, _ in rows:
        room[source or ""] += len((text or "").split())
    due, left = dict.fromkeys(room, 0.0), share * sum(room.values())
    while left > 1e-6:
        open_ = [s for s in room if weights.get((s,), 1.0) > 0 and due[s] < room[s] * most - 1e-9]
        if not open_:
            break
        total, step = sum(weights.get((s,), 1.0) for s in open_), min(left, 0.5)
        for s in open_:
            part = min(step * weights.get((s,), 1.0) / total, room[s] * most - due[s])
            due[s] += part
            left -= part
    return {s: (due[s], room[s]) for s in room}


@pytest.mark.parametrize("share", [0.3, 1.0, 3.0])
def test_every_source_gets_its_words_in_whole_epochs(spark, share):
    rng = random.Random(11)
    rows = [(i % 170, sentence(rng, rng.randint(0, 9)), rng.choice(["a", "a", "a", "b", "c", None]), i) for i in range(180)]
    weights = {("a",): 1.0, ("b",): 4.0, ("c",): 0.0}
    drawn = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"source": F.col("source")}, weights, share, 3).collect()
    for source, (due, room) in draw(rows, weights, share, 3).items():
        uses = Counter(r.n for r in drawn if (r.source or "") == source)
        words_drawn = sum(len(r.text.split()) for r in drawn if (r.source or "") == source)
        # The last epoch ends before the document that would pass the budget.
        assert due - 10 <= words_drawn <= due + 1
        own = [n for _, t, s, n in rows if (s or "") == source and due > 0]
        assert {uses[n] for n in own} <= {int(due / room + 1e-6), int(due / room + 1e-6) + 1}


def test_mix_draws_as_many_words_as_the_corpus_has(spark):
    rows = [(i, "one two", f"src{int(i >= 100)}", 7) for i in range(1000)]
    drawn = queries.mix(spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit("en"))).collect()
    # The crawl reaches its weight by four uses of each document.
    assert Counter(r.source for r in drawn) == {"src0": 400, "src1": 600}


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(6)
    for ids in (rng.integers(0, 65536, 5000), rng.geometric(0.01, 9000), np.zeros(0, int), np.array([65535]), np.zeros(3000, int)):
        data = range_coder.encode_ids(ids)
        assert (range_coder.decode_ids(data) == ids).all()
    data = bytearray(range_coder.encode_ids(rng.integers(0, 60000, 5000)))
    data[-100] ^= 4
    with pytest.raises(range_coder.ChecksumError):
        range_coder.decode_ids(bytes(data))


def test_token_files(spark, corpus, tmp_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, {}
    rows = [(i, t, s, n) for i, t, s, n in corpus if i is not None] + [(9999, "It's fun <|endoftext|>x Ⅳ ﬁne", "s", 1)]
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_ids(spark.createDataFrame(rows, DOCS).repartition(5), definition, 2, f"{tmp_dir}/ids")
    found = token_files.read_token_ids(spark, f"{tmp_dir}/ids").collect()
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) for r in found} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert jaccard_join.near_duplicate_groups(docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0
    assert suffix_dedup.remove_repeated_strings(docs).count() == 0
    assert decontaminate.find_benchmark_passages(docs, docs.selectExpr("doc_id as item_id", "text")).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(vectors, vectors, 3).count() == 0


def test_repeated_rows_count_once(spark):
    text = " ".join(WORDS[:80])
    docs = spark.createDataFrame([(1, text, "s", 1), (1, text, "s", 1), (2, text, "s", 1)], DOCS)
    found = substring_dedup.remove_repeated_passages(docs, 20).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 80)]
    assert {r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()} == {1}
