"""SentencePiece ids of whole texts, and the texts that the ids stand for.

Vocabularies of merge type (BPE) are applied by an agenda of neighbouring
symbols: the pair whose joined piece has the best score is merged first, equal
scores from the left, until no pair makes a piece.  Characters outside the
vocabulary become bytes.

Two characters that no piece holds side by side are never merged, so texts fall
into short chunks there, and a worker encodes each distinct chunk once.  Every
chunk that a batch brings anew is checked against the sentencepiece library,
which also decodes.

Null and empty texts have no ids and decode to the empty text.  Each row gives
one row, also rows that repeat an id or have none.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sparkworks.llm import textscan as ts

#: Chunks whose ids a worker remembers.
CACHED_CHUNKS = 500_000
#: Largest place of a character in a text, as a bit mask.
PLACES = (1 << 32) - 1
#: The character that stands for a space in pieces.
SPACE = "▁"


class PieceEncoder:
    """Ids of slices of texts under one model, given as the content of its file."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        piece, norm = ModelProto.SentencePiece, proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or piece.BYTE not in kinds
                or kinds & {piece.USER_DEFINED, piece.UNUSED} or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("the model must be of merge type with byte pieces, keep texts unchanged and add a first space")
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == piece.NORMAL}
        order = {score: i * (PLACES + 1) for i, score in enumerate(sorted({-p.score for p in proto.pieces}))}
        self.ranks = {p: order[-proto.pieces[i].score] for p, i in self.pieces.items()}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == piece.BYTE]
        #: joins[a, b]: some piece holds a character ending in byte a before one starting with byte b.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 128:192] = True
        for a, b in {pair for p in self.pieces for pair in zip(p, p[1:])}:
            for x in {a, a.replace(SPACE, " ")}:
                for y in {b, b.replace(SPACE, " ")}:
                    self.joins[x.encode()[-1], y.encode()[0]] = True
        follows = np.delete(self.joins, np.s_[128:192], axis=1)[:128].any(axis=1)
        #: A character that joins with no other, to keep chunks apart in the library's check.
        self.separator = chr(1 + int(np.argmin((self.joins[:, :128].any(axis=0) | follows)[1:])))
        self.forget()

    def forget(self) -> None:
        self.codes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def merge(self, text: str) -> list[int]:
        """The ids of a text in which ``SPACE`` stands for spaces."""
        ranks, symbols, size = self.ranks, [*text], len(text)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry is the rank of a pair's piece plus the place of its left symbol.
        agenda = [ranks[pair] + i for i, pair in enumerate(map(str.__add__, text, text[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & PLACES
            right = after[left]
            if right == size or not symbols[left] or ranks.get(pair := symbols[left] + symbols[right]) != entry - left:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (pair := symbols[left] + symbols[right]) in ranks:
                    heapq.heappush(agenda, ranks[pair] + left)
            if left:
                previous = before[left]
                if (pair := symbols[previous] + symbols[left]) in ranks:
                    heapq.heappush(agenda, ranks[pair] + previous)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def learn(self, codes: np.ndarray, texts: list[str]) -> None:
        """Encode new chunks, given with their hashes in ascending order, and check them."""
        found = [self.merge(t.replace(" ", SPACE)) for t in texts]
        apart = self.merge(self.separator)
        expected = self.merge(SPACE) + list(chain.from_iterable(apart + ids for ids in found))
        if self.library.encode(self.separator + self.separator.join(texts)) != expected:
            raise RuntimeError("merged pieces differ from those of the sentencepiece library")
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.places = np.insert(self.places, at, np.arange(len(found)) + len(self.bounds) - 1)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, part: ts.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and where those of each row begin and end."""
        filled = np.diff(part.bounds) > 0
        data = np.insert(part.data, part.bounds[:-1][filled], 32)
        bounds = part.bounds + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return self.ids[:0], bounds
        starts = np.ones(len(data), bool)
        starts[1:] = ~self.joins[data[:-1], data[1:]]
        starts[bounds[:-1][filled]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        codes, first, which = np.unique(ts.range_codes(ts.prefix_sums(ts.BYTE_CODES[data]), starts, ends),
                                        return_index=True, return_inverse=True)
        if len(self.codes) > CACHED_CHUNKS:
            self.forget()
        new = ~np.isin(codes, self.codes, assume_unique=True)
        if new.any():
            content, spots = data.tobytes(), first[new]
            self.learn(codes[new], [content[a:b].decode() for a, b in zip(starts[spots].tolist(), ends[spots].tolist())])
        place = self.places[np.searchsorted(self.codes, codes)][which]
        begin = self.bounds[place]
        lengths = self.bounds[place + 1] - begin
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], lengths)]
        return ids, offsets[np.searchsorted(starts, bounds)]


_encoders: dict[int, PieceEncoder] = {}


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the text ``decoded`` from them.

    ``model`` is the content of a sentencepiece model file.  No begin or end ids are added.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), hash(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = PieceEncoder(shared.value)
        encoder = _encoders[name]
        for part in ts.text_slices(batches):
            ids, bounds = encoder.encode(part)
            rows = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({
                "doc_id": part.rows.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                "decoded": pa.array(encoder.library.decode(rows, num_threads=1), pa.string())})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))
