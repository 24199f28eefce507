"""Token id coder: exact round trips, independent blocks and the gain of mixed contexts."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pytest

from sparkworks.llm import range_coder, textscan, token_files

RNG = np.random.default_rng(3)
CASES = {
    "empty": [], "one": [5], "extremes": [65535, 0, 65535], "every id": np.arange(65536), "constant": [7] * 5000,
    "uniform": RNG.integers(0, 60000, 5000), "skewed": RNG.zipf(1.3, 20000) % 65536,
    "whole blocks": RNG.integers(0, 9, 2 * range_coder.BLOCK_IDS), "one over": RNG.integers(0, 9, range_coder.BLOCK_IDS + 1)}


@pytest.mark.parametrize("case", CASES)
def test_ids_come_back(case):
    ids = np.array(CASES[case], np.uint16)
    found = range_coder.decode_ids(range_coder.encode_ids(ids))
    assert found.dtype == np.uint32 and found.tolist() == ids.tolist()


def phrases(n: int) -> np.ndarray:
    """Ids in which frequent phrases stand among random words."""
    known = RNG.integers(0, 3000, (50, 6))
    return np.concatenate([np.append(known[RNG.integers(50)], RNG.zipf(1.4, 6) % 3000) for _ in range(n // 12)]).astype(np.uint16)


def test_contexts_save_bits():
    ids = phrases(120_000)
    share = np.bincount(ids) / len(ids)
    order_0 = -(share[share > 0] * np.log2(share[share > 0])).sum()
    bits = 8 * len(range_coder.encode_ids(ids)) / len(ids)
    assert bits < 0.8 * order_0


def test_shares_fill_the_range_without_overlap():
    ids = phrases(6000)
    prior, places = range_coder._learn_prior(ids)
    model, n = range_coder._Model(prior, 1), len(prior.ids)
    for place in places[:200]:
        start, size = (np.concatenate(x) for x in zip(*(model.interval(np.array([i], np.int32)) for i in range(n))))
        assert (size > 0).all() and start[0] == 0 and (start[1:] == (start + size)[:-1]).all()
        assert start[-1] + size[-1] <= range_coder._TOTAL
        for at in (start, start + size - 1):
            assert [int(model.find(a[None])[0]) for a in at[:40]] == list(range(min(n, 40)))
        model.learn(np.array([place], np.int32))


@pytest.mark.parametrize("at", [0, 25, 12_000, -1])
def test_damage_is_found(at):
    data = bytearray(range_coder.encode_ids(RNG.integers(0, 60000, 5000)))
    data[at] ^= 1
    with pytest.raises(range_coder.ChecksumError):
        range_coder.decode_ids(bytes(data))


@pytest.mark.parametrize("odd", [[], ["\x01"], ["a\x01b", "\x01\x01"]])
def test_words_tokenized_together_equal_words_alone(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read(), 2)
    texts = ["don't", "\u0301e", "x", "'s", "Ünï-code,", "12ab", "...", "<|endoftext|>", "中文", "é", "e\u0301"] * 20 + odd
    ids, sizes = words._tokenize(texts)
    alone = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(a) for a in alone] and ids.tolist() == sum(alone, [])


def word_tokenizer(**changed) -> token_files.WordTokenizer:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_files.WordTokenizer(json.dumps(json.load(file) | changed), 2)


def encoded(words: token_files.WordTokenizer, texts: list[str]) -> list[int]:
    batch = pa.record_batch({"text": pa.array(texts)})
    return np.concatenate([words.encode(part)[0] for part in textscan.text_slices([batch])]).tolist()


@pytest.mark.parametrize("changed", [{}, {"normalizer": None}, {"pre_tokenizer": {"type": "WhitespaceSplit"}}])
def test_words_of_shared_pieces_equal_whole_texts(changed):
    # Made-up words: letters, signs, special tokens and characters that change when they are composed or lower-cased.
    signs = [*"abestvmlrdBESTVMLRD''.,;-_|09 ", "é", "É", "ß", "Þ", "×", "÷", "ª", "µ", "İ", "中", "—", "H\u0331", "<|endoftext|>"]
    texts = ["".join(RNG.choice(signs, 60)) for _ in range(300)] + ["x'SS don't DON'T ''s 're're <|ENDOFTEXT|>"]
    words = word_tokenizer(**changed)
    assert (words.pieces is None) == bool(changed)
    for part in (texts[:150], texts[100:]):
        assert encoded(words, part) == sum(([*words.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in part), [])


def test_a_run_of_letters_is_tokenized_once():
    words, seen = word_tokenizer(), []
    tokenize = words.pieces._new_ids
    words.pieces._new_ids = lambda pieces: seen.extend(pieces) or tokenize(pieces)
    encoded(words, ["Bridge bridge, (bridge) BRIDGE's", "über Über. bridge!"])
    encoded(words, ["bridge; über"])
    assert sorted(seen) == sorted(set(seen)) and {"bridge", "über"} <= set(seen)
