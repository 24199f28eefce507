"""Token ids of a corpus in compressed, checksummed files.

Documents are range-partitioned and sorted by id, tokenized, and coded by
``range_coder`` in files of about a million ids.  The files lie in a Parquet
folder, one per row beside the ids and lengths of its documents, so Spark's
commit protocol covers lost tasks and any storage that Spark reaches will do.

Words between ASCII white space are tokenized once and remembered.  That equals
tokenizing whole texts for tokenizers that drop white space and never join
across it.  Where the tokenizer allows it, words also share the ids of their
runs of letters.  Null and empty texts have no ids but the end id.  Documents with a
null id come first; the order of equal ids is undefined.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W
from tokenizers import Tokenizer

from sparkworks.llm import textscan as ts
from sparkworks.llm.range_coder import decode_ids, encode_ids

#: Ids after which a file is closed; a longer document makes a longer file.
FILE_IDS = 1_200_000
#: Words whose ids a worker remembers, at about 30 bytes each.
CACHED_WORDS = 1_000_000
#: Most files whose offsets are sent to all tasks; more are joined by a shuffle.
BROADCAST_FILES = 1_000_000

#: Stands between words tokenized together, if it is one id; words that hold it are tokenized one by one.
_MARK = "\x01"
_JOINED = 64

#: Steps of a tokenizer that lower-cases texts and splits them into runs of letters, digits and runs of signs.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLIT = {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True}
#: Bytes of words of visible ASCII and Latin-1 letters (0xC3 and a byte after it, but for two signs), which
#: normal forms leave as they are.  "<" may begin a special token.
_PLAIN = np.zeros(256, bool)
_PLAIN[33:127] = _PLAIN[0x80:0xC0] = _PLAIN[0xC3] = True
_PLAIN[[ord("<"), 0x97, 0xB7]] = False
#: ``SPLIT`` for plain words in lower case, and the space between them.
_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-zß-öø-ÿ0-9]+| ")

_SCHEMA = "shard int, file int, doc_ids array<long>, lengths array<int>, data binary"


class _IdLists:
    """A growing list of id lists: list i is ``ids[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, first: np.ndarray):
        self.bounds, self.ids = np.array([0, len(first)]), first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def join(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen lists in a row, and where each list begins and the last one ends."""
        begin = self.bounds[which]
        lengths = self.bounds[which + 1] - begin
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], lengths)], offsets


class PieceTokenizer:
    """Token ids of plain words, each distinct run of letters or signs tokenized once.

    A tokenizer that lower-cases texts and splits them by ``SPLIT`` gives a run
    the same ids in every word, so "word", "Word" and "word," share theirs.
    """

    def __init__(self, definition: dict):
        kept = definition["pre_tokenizer"]["pretokenizers"][1:]
        split = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *kept]}
        self.tokenizer = Tokenizer.from_str(json.dumps(definition | {"normalizer": None, "pre_tokenizer": split}))
        suffix = definition["model"]["end_of_word_suffix"]
        self.last = np.zeros(1 << 16, bool)
        self.last[[i for token, i in definition["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.forget()

    @staticmethod
    def fits(definition: dict) -> bool:
        """Whether plain words may be lower-cased and split before the tokenizer gets them."""
        first, *others = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [None]
        return (definition.get("normalizer") == NORMALIZER and first == SPLIT
                and bool(definition["model"].get("end_of_word_suffix"))
                and all(step == step | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False} for step in others)
                and all(token["content"].startswith("<") for token in definition.get("added_tokens", [])))

    def forget(self) -> None:
        # Piece 0 is the space between two words.
        self.numbers = defaultdict(count(1).__next__, {" ": 0})
        self.lists = _IdLists(np.zeros(0, np.uint16))

    def tokenize(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space behind it, and the number of ids of each."""
        pieces = _PIECE.findall(words.lower())
        which = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        new = len(self.numbers) - len(self.lists)
        if new:
            self.lists.add(*self._new_ids(list(islice(reversed(self.numbers), new))[::-1]))
        ids, offsets = self.lists.join(which)
        return ids, np.diff(offsets[np.flatnonzero(which == 0)], prepend=0)

    def _new_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The last id of a piece, and no other, stands for the end of a word.
        ids = _flat_ids(self.tokenizer, [" ".join(pieces[i:i + _JOINED]) for i in range(0, len(pieces), _JOINED)])[0]
        ends = np.flatnonzero(self.last[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(pieces) else _flat_ids(self.tokenizer, pieces)


class WordTokenizer:
    """Token ids of slices of texts, each distinct word tokenized once.

    ``codes`` holds the hashes of all known words in order, ``places`` the
    number of each word in ``lists``.  Word 0 is the end of a document.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.pieces = PieceTokenizer(parts) if PieceTokenizer.fits(parts) else None
        self.end = np.array([end_id], np.uint16)
        self.forget()

    def forget(self) -> None:
        self.codes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lists = _IdLists(self.end)
        if self.pieces:
            self.pieces.forget()

    def learn(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenize new words, given by their hashes in ascending order and their places in ``data``."""
        odd = np.concatenate([[0], np.cumsum(~_PLAIN[data])])
        plain = (odd[starts] == odd[ends]) & (self.pieces is not None)
        places = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1 + len(self.lists)
        if plain.any():
            sizes = (ends - starts)[plain] + 1
            after = np.cumsum(sizes)
            text = np.append(data, np.uint8(0))[np.arange(after[-1]) + np.repeat(starts[plain] - after + sizes, sizes)]
            text[after - 1] = ord(" ")
            self.lists.add(*self.pieces.tokenize(text.tobytes().decode()))
        if not plain.all():
            content = data.tobytes()
            self.lists.add(*self._tokenize([content[a:b].decode() for a, b in
                                            zip(starts[~plain].tolist(), ends[~plain].tolist())]))
        at = np.searchsorted(self.codes, codes)
        self.codes, self.places = np.insert(self.codes, at, codes), np.insert(self.places, at, places)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of ids of each."""
        return _marked_ids(self.tokenizer, texts)

    def encode(self, part: ts.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each with the end id, and the number of ids of each row."""
        words = ts.split_words(part.data, part.bounds, ts.NOT_BLANK, fold=False)
        codes, first, which = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self.codes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.codes, codes)
        new = np.append(self.codes, np.uint64(0))[at] != codes
        new |= at == len(self.codes)
        if new.any():
            self.learn(codes[new], part.data, words.starts[first[new]], words.ends[first[new]])
        place = self.places[np.searchsorted(self.codes, codes)]
        ids, offsets = self.lists.join(np.insert(place[which], words.bounds[1:], 0))
        return ids, np.diff(offsets[words.bounds + np.arange(len(words.bounds))])


def _marked_ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and the number of ids of each."""
    mark = _flat_ids(tokenizer, [_MARK])[0]
    if len(mark) == 1:
        # One call for many words costs less than one for each; marks tell them apart again.
        joined = [f" {_MARK} ".join(texts[i:i + _JOINED]) + f" {_MARK}" for i in range(0, len(texts), _JOINED)]
        ids = _flat_ids(tokenizer, joined)[0]
        ends = np.flatnonzero(ids == mark[0])
        if len(ends) == len(texts):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
    return _flat_ids(tokenizer, texts)


def _flat_ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint16, sizes.sum()), sizes


_tokenizers: dict[int, WordTokenizer] = {}


def write_token_ids(docs: DataFrame, definition: str, end_id: int, path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Tokenize documents in ascending order of id and write their ids to a new folder.

    ``definition`` is the JSON text of a tokenizer of the tokenizers library
    with ids below 65,536; ``end_id`` follows each document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    name = hash((definition, end_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task on each core, so the tokenizer's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if name not in _tokenizers:
            _tokenizers[name] = WordTokenizer(shared.value, end_id)
        shard, files = TaskContext.get().partitionId(), 0
        docs_of, lengths_of, ids_of, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.record_batch({
                "shard": pa.array([shard], pa.int32()), "file": pa.array([files], pa.int32()),
                "doc_ids": pa.array([sum(docs_of, [])], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths_of)], pa.list_(pa.int32())),
                "data": pa.array([encode_ids(np.concatenate(ids_of))], pa.binary())})

        for part in ts.text_slices(batches):
            ids, lengths = _tokenizers[name].encode(part)
            docs_of.append(part.rows.column("doc_id").to_pylist())
            lengths_of.append(lengths)
            ids_of.append(ids)
            size += len(ids)
            if size >= FILE_IDS:
                yield close()
                files += 1
                docs_of, lengths_of, ids_of, size = [], [], [], 0
        if docs_of:
            yield close()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.  A damaged file raises an error.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    before = F.sum("size").over(W.Window.orderBy("shard", "file").rowsBetween(W.Window.unboundedPreceding, -1))
    offsets = files.select("shard", "file", size.alias("size")).select(
        "shard", "file", F.coalesce(before, F.lit(0)).alias("start"))
    offsets = F.broadcast(offsets) if files.select("shard").count() <= BROADCAST_FILES else offsets

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, lengths = (batch.column(c)[i].values for c in ("doc_ids", "lengths"))
                bounds = np.concatenate([[0], np.cumsum(lengths.to_numpy(), dtype=np.int64)])
                ids = decode_ids(batch.column("data")[i].as_py()).astype("<u4")
                content = pa.Array.from_buffers(pa.large_binary(), len(docs), [
                    None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "doc_id": docs, "start": pa.array(batch.column("start")[i].as_py() + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds)), "ids": content.cast(pa.binary())})

    return files.join(offsets, ["shard", "file"]).select("doc_ids", "lengths", "data", "start").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
