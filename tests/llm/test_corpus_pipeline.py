"""The corpus pipeline on a small corpus made up for the test, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sparkworks.llm import decontaminate, jaccard_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _copy int"
KIND, RUDE = [f"w{i}" for i in range(300)], [f"insult{i}" for i in range(20)]


def text_of(rng: random.Random, words: list[str], n: int = 40) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(2)
    item = text_of(rng, KIND, 15)
    docs = [(i, text_of(rng, KIND + 30 * RUDE if i % 4 == 0 else KIND), "en", f"src{i % 3}", 1, 5) for i in range(240)]
    copy = docs[1][1]
    docs += [(300 + i, copy, "en", "src1", 1, 5) for i in range(5)] + [(1, copy, "en", "src1", 1, 5), (None, copy, None, None, None, None)]
    docs += [(400, f"{text_of(rng, KIND)} {item} w1", "de", "src2", 1, 5), (401, None, None, None, None, None), (402, "", "en", "src0", 0, 5)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    folder = tmp_path_factory.mktemp("corpus")
    for name, n in (("full", None), ("none", 0)):
        def store(rows, schema, table):
            spark.createDataFrame(rows[:n], schema).write.parquet(f"{folder}/{name}/{table}.parquet")
        store(docs, DOCS, "documents")
        store(labels, "doc_id long, quality int, toxic int", "labels")
        store([("b1", item), ("short", "w1 w2"), (None, "w3"), ("b2", None)], "item_id string, text string", "benchmark")
    return str(folder), docs, copy


def test_stages_remove_what_they_should(spark, tables):
    folder, docs, copy = tables
    kept = spark.createDataFrame(docs, DOCS)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, f"{folder}/full").checkpoint()
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "_copy"]
        seen[name] = kept.collect()
    toxic = {i for i in range(0, 240, 4)}
    clean = {d[0] for d in docs if d[0] is not None and d[0] not in toxic}
    left = {r.doc_id for r in seen["toxicity"]}
    assert len(left & toxic) <= 3 and len(clean - left) <= 3
    assert [r.text for r in seen["near duplicates"]].count(copy) == 1
    assert len(seen["near duplicates"]) == len({r.text for r in seen["toxicity"]} - {None, ""}) + 2
    before, after = ({r.doc_id for r in seen[n]} for n in ("near duplicates", "benchmark decontamination"))
    assert before - after == {400}


def test_whole_run_and_empty_tables(spark, tables):
    folder = tables[0]
    tokens = corpus_pipeline.run(spark, f"{folder}/full").collect()
    assert len(tokens) > 100 and min(r.start for r in tokens) == 0
    assert corpus_pipeline.run(spark, f"{folder}/none").collect() == []


def test_copies_without_own_ids_leave_one(spark):
    text = " ".join(KIND[:30])
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, text, 3), (None, text, 4), (1, "other words", 5), (2, None, 6)],
                                 "doc_id long, text string, _row int")
    kept = jaccard_join.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "other words", text]


def test_short_items_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "the cat sat"), (2, " ".join(KIND[:20]))], "doc_id long, text string")
    items = spark.createDataFrame([("a", "The Cat"), ("b", " ".join(KIND[5:16]).upper())], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, items, shortest=10).collect()] == [1]
