"""Context-mixing range coder for token ids, many blocks at a time.

Three models predict each id.  Order 0 gives every id of the file its share.
Order 1 names the most frequent follower of the id before it, order 2 that of
the two ids before it.  The coder mixes them: an id's share of the range is its
order-0 share, plus the shares of the guesses that name it.  An id costs the
negative logarithm of its share (range variant of asymmetric numeral systems,
32-bit words).

A file stores the order-0 shares and the guesses once, as its prior.  Guesses
are graded by how often they were right in the file.  Each block starts from
the file's rate of right guesses per grade and adapts these rates as it goes, so
blocks are independent of each other but don't begin empty.

All blocks of a batch advance in step, so each operation handles one id of
every block at once.

File layout, little-endian: 4 bytes ``TIDM``, uint32 number of ids, number of
blocks, size and CRC-32 of the prior; the prior, compressed by zlib; per block
uint32 CRC-32 of its ids as uint32, uint64 final coder state, uint32 number of
words; then all blocks' words in order.  The prior holds uint32 number of
distinct ids, the ids (uint16) and their shares (uint32), guess (uint16, place
among the distinct ids) and grade (uint8) per id and per slot of two ids, and
the first rates of both orders (uint16).
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK_IDS = 512
MAX_ID = (1 << 16) - 1

_TOTAL_BITS, _BASE_BITS, _RATE_BITS = 28, 18, 15
_TOTAL = 1 << _TOTAL_BITS
#: Highest rate of a guess; what two such guesses leave still holds every other id.
_TOP_RATE = (1 << _RATE_BITS) * 31 // 32
_GRADES, _SLOTS = 16, 1 << 15
#: Times a guess must have been right in the file to be stored.
_LEAST_RIGHT = 3
_FLOOR = np.uint64(1 << 31)
_MAGIC = b"TIDM"
_HEADER = np.dtype([("crc", "<u4"), ("state", "<u8"), ("words", "<u4")])


class ChecksumError(ValueError):
    """A file or a block of it doesn't match its checksum."""


class _Guesses(NamedTuple):
    """Most frequent follower of each context and how often it was right, from 0 (no guess) up."""

    ids: np.ndarray
    grades: np.ndarray


class _Prior(NamedTuple):
    """What a file tells of its ids before any block is read; ids are places among the distinct ones."""

    ids: np.ndarray
    sizes: np.ndarray
    after_one: _Guesses
    after_two: _Guesses
    rates: np.ndarray

    def pack(self) -> bytes:
        parts = [(np.array([len(self.ids)]), "<u4"), (self.ids, "<u2"), (self.sizes, "<u4")]
        for guesses in (self.after_one, self.after_two):
            parts += [(guesses.ids, "<u2"), (guesses.grades, "u1")]
        return zlib.compress(b"".join(values.astype(kind).tobytes() for values, kind in [*parts, (self.rates, "<u2")]), 6)

    @classmethod
    def unpack(cls, data: bytes) -> _Prior:
        data, at = zlib.decompress(data), 4
        n = int(np.frombuffer(data, "<u4", 1)[0])
        columns = []
        for kind, count in (("<u2", n), ("<u4", n), ("<u2", n), ("u1", n), ("<u2", _SLOTS), ("u1", _SLOTS), ("<u2", 2 * _GRADES)):
            columns.append(np.frombuffer(data, kind, count, at))
            at += columns[-1].nbytes
        ids, sizes, one, one_grades, two, two_grades, rates = columns
        return cls(ids, sizes, _Guesses(one, one_grades), _Guesses(two, two_grades), rates.reshape(2, _GRADES))


def _slot(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Slot of two neighbouring ids."""
    return (last * 40_503 ^ before * 30_011) >> 3 & _SLOTS - 1


def _followers(contexts: np.ndarray, ids: np.ndarray, n_contexts: int) -> _Guesses:
    """The most frequent id after each context."""
    found = _Guesses(np.zeros(n_contexts, np.uint16), np.zeros(n_contexts, np.uint8))
    pairs = np.sort(contexts.astype(np.uint32) << np.uint32(16) | ids.astype(np.uint32))
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    times, pairs = np.diff(np.append(first, len(pairs))), pairs[first]
    context = pairs >> np.uint32(16)
    begins = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    best = np.maximum.reduceat(times << 16 | (pairs & np.uint32(MAX_ID)), begins)
    right, total = best >> 16, np.add.reduceat(times, begins)
    kept = right >= _LEAST_RIGHT
    at = context[begins][kept]
    found.ids[at] = (best & MAX_ID)[kept]
    found.grades[at] = 1 + right[kept] * (_GRADES - 2) // total[kept]
    return found


def _learn_prior(ids: np.ndarray) -> tuple[_Prior, np.ndarray]:
    """The prior of a file, and its ids as places among the distinct ones."""
    counts = np.bincount(ids, minlength=MAX_ID + 1)
    known = np.flatnonzero(counts)
    places = (np.cumsum(counts > 0) - 1)[ids].astype(np.int32)
    spare = (1 << _BASE_BITS) - len(known)
    sizes = 1 + counts[known] * spare // len(ids)
    sizes[np.argmax(sizes)] += (1 << _BASE_BITS) - sizes.sum()
    # Like a block, the file starts after two ids of place 0.
    last = np.append(np.int32(0), places[:-1])
    slots = _slot(last, np.append(np.int32(0), last[:-1]))
    one, two = _followers(last, places, len(known)), _followers(slots, places, _SLOTS)
    right_2, right_1 = two.ids.take(slots) == places, one.ids.take(last) == places
    # Ids by grade and by which guesses were right; order 1 counts only where order 2 was wrong.
    times_2 = np.bincount(two.grades.take(slots) + right_2 * np.uint8(_GRADES), minlength=2 * _GRADES).reshape(2, _GRADES)
    times_1 = np.bincount(one.grades.take(last) + right_1 * np.uint8(_GRADES) + right_2 * np.uint8(2 * _GRADES),
                          minlength=4 * _GRADES)[:2 * _GRADES].reshape(2, _GRADES)
    rates = [times[1] * _TOP_RATE // np.maximum(times.sum(axis=0), 1) for times in (times_1, times_2)]
    return _Prior(known, sizes, one, two, np.array(rates)), places


class _Model:
    """Mixed shares of the next id of each block."""

    def __init__(self, prior: _Prior, blocks: int):
        self.sizes = prior.sizes.astype(np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.at = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.guesses = [(g.ids.astype(np.int32), g.grades.astype(np.intp)) for g in (prior.after_one, prior.after_two)]
        self.rates = [np.tile(r.astype(np.int32), blocks) for r in prior.rates]
        self.row = np.arange(blocks) * _GRADES
        self.last = np.zeros(blocks, np.int32)
        self.predict(self.last)

    def predict(self, before: np.ndarray) -> None:
        """Set both guesses and the shares of all three orders."""
        found = []
        for (ids, grades), rates, context in zip(self.guesses, self.rates, (self.last, _slot(self.last, before))):
            grade = grades.take(context) + self.row
            found.append((ids.take(context), grade, rates.take(grade)))
        (self.one, self.grade_1, self.rate_1), (self.two, self.grade_2, self.rate_2) = found
        left = (1 << _RATE_BITS) - self.rate_2
        self.share_2 = self.rate_2 << _TOTAL_BITS - _RATE_BITS
        self.share_1 = (left * self.rate_1 >> _RATE_BITS) << _TOTAL_BITS - _RATE_BITS
        self.scale = _TOTAL - self.share_1 - self.share_2 >> _BASE_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' shares."""
        start = self.starts.take(ids) * self.scale + self.share_1 * (self.one < ids) + self.share_2 * (self.two < ids)
        size = self.sizes.take(ids) * self.scale + self.share_1 * (self.one == ids) + self.share_2 * (self.two == ids)
        return start, size

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids in whose shares ``at`` lies."""
        # A guess's own share lies before the order-0 share of its id; without both, order 0 is left.
        first_1 = self.starts.take(self.one) * self.scale + self.share_2 * (self.two <= self.one)
        first_2 = self.starts.take(self.two) * self.scale + self.share_1 * (self.one < self.two)
        base = (at - np.minimum(np.maximum(at - first_1, 0), self.share_1)
                - np.minimum(np.maximum(at - first_2, 0), self.share_2))
        return self.at.take(base // self.scale)

    def learn(self, ids: np.ndarray) -> None:
        """Adapt the rates of the guesses just used, order 1 only where order 2 was wrong."""
        right = self.two == ids
        self.rates[1][self.grade_2] = self.rate_2 + (right * np.int32(_TOP_RATE) - self.rate_2 >> 5)
        self.rates[0][self.grade_1] = self.rate_1 + ((self.one == ids) * np.int32(_TOP_RATE) - self.rate_1 >> 5) * ~right
        before, self.last = self.last, ids
        self.predict(before)


def encode_ids(ids: np.ndarray) -> bytes:
    """One file with the ids, each at most ``MAX_ID``."""
    if not len(ids):
        return _MAGIC + bytes(16)
    if int(ids.max()) > MAX_ID:
        raise ValueError(f"token ids above {MAX_ID} don't fit this format")
    blocks, steps = -(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))
    prior, places = _learn_prior(ids)
    table = np.zeros(blocks * BLOCK_IDS, np.int32)
    table[:len(ids)] = places
    table = np.ascontiguousarray(table.reshape(blocks, BLOCK_IDS).T)
    starts, sizes = np.zeros((steps, blocks), np.uint32), np.zeros((steps, blocks), np.uint32)
    model = _Model(prior, blocks)
    for i in range(steps):
        starts[i], sizes[i] = model.interval(table[i])
        model.learn(table[i])
    state = np.full(blocks, _FLOOR)
    words, written = np.zeros((steps, blocks), np.uint32), np.zeros((steps, blocks), bool)
    for i in range(steps - 1, -1, -1):
        size = sizes[i].astype(np.uint64)
        full = state >= size << np.uint64(63 - _TOTAL_BITS)
        words[i], written[i] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // size
        state = (whole << np.uint64(_TOTAL_BITS)) + (state - whole * size) + starts[i]
    header, packed = np.zeros(blocks, _HEADER), prior.pack()
    plain = np.asarray(ids, "<u4")
    header["crc"] = [zlib.crc32(plain[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) for i in range(blocks)]
    header["state"], header["words"] = state, written.sum(axis=0)
    return b"".join([_MAGIC, np.array([len(ids), blocks, len(packed), zlib.crc32(packed)], "<u4").tobytes(), packed,
                     header.tobytes(), words.T[written.T].astype("<u4").tobytes()])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of a file as uint32; raises :class:`ChecksumError` on damage."""
    if data[:4] != _MAGIC:
        raise ChecksumError("not a token id file")
    n, blocks, size, crc = np.frombuffer(data, "<u4", 4, 4).tolist()
    if not n:
        return np.zeros(0, np.uint32)
    packed, data = data[20:20 + size], data[20 + size:]
    if zlib.crc32(packed) != crc:
        raise ChecksumError("the prior is damaged")
    prior = _Prior.unpack(packed)
    header = np.frombuffer(data, _HEADER, blocks)
    words = np.append(np.frombuffer(data, "<u4", offset=header.nbytes), np.uint32(0)).astype(np.uint64)
    state = header["state"].astype(np.uint64)
    at = np.cumsum(header["words"], dtype=np.int64) - header["words"]
    steps = min(BLOCK_IDS, n)
    table = np.zeros((BLOCK_IDS, blocks), np.int32)
    model = _Model(prior, blocks)
    for i in range(steps):
        slot = (state & np.uint64(_TOTAL - 1)).astype(np.int32)
        ids = model.find(slot)
        start, share = model.interval(ids)
        state = share.astype(np.uint64) * (state >> np.uint64(_TOTAL_BITS)) + (slot - start).astype(np.uint64)
        short = state < _FLOOR
        state = np.where(short, (state << np.uint64(32)) | words.take(at, mode="clip"), state)
        at += short
        table[i] = ids
        model.learn(ids)
    if (state != _FLOOR).any():
        raise ChecksumError("the coder doesn't end where it began")
    found = prior.ids.astype(np.uint32)[np.ascontiguousarray(table.T).reshape(-1)[:n]]
    for i in range(blocks):
        if zlib.crc32(found[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4")) != header["crc"][i]:
            raise ChecksumError(f"block {i} is damaged")
    return found
