"""SentencePiece ids against the library on whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sparkworks.llm import queries, sentence_pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    odd = [None, "", " ", "   ", "▁a ▁ b", "aaaa" * 500, "\n\r\t a", "中文 😀\x00 Ωß", "<s> </s> <unk> <0x0A>", "word " * 30_000, "é" * 20_000]
    return odd + ["".join(rng.choice("abcdehlnorstu  ▁é\n.,'\"12中") for _ in range(rng.randint(1, 80))) for _ in range(300)]


def test_ids_and_texts_equal_those_of_the_library(spark, model, texts):
    docs = spark.createDataFrame([(i % 300, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2)], "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_proto=model)
    expected = [(i % 300, library.encode(t or "")) for i, t in enumerate(texts)] + [(None, library.encode("no id"))]
    got = [tuple(r) for r in sentence_pieces.encode_texts(docs, model).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, ids, library.decode(ids))) for i, ids in expected)


def test_digests(spark, model, tmp_dir):
    text = "Two words\n"
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    library = SentencePieceProcessor(model_proto=model)
    ids = library.encode(text)
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids), "")]
    assert sorted(map(tuple, queries.piece_ids(spark, tmp_dir).collect())) == [
        (7, len(ids), *digests[:2]), (8, 0, digests[2], digests[2])]


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        sentence_pieces.PieceEncoder(b"")
