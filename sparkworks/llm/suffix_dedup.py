"""Removal of long repeated byte strings with a logarithmic family of suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else in the corpus is removed, first occurrences included.  Passages that may
repeat are gathered by ``repeats``.  Each new batch of them gets a suffix array,
which is scanned against the arrays of all existing levels for matches of the
full length; levels of equal size are then merged, so a suffix is merged a
logarithmic number of times.

The arrays order suffixes by a 64-bit hash of their first ``length`` bytes
instead of alphabetically: only equality over that length matters here, and
equal beginnings become neighbours either way.

Null and empty texts have no bytes and lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import repeats
from sparkworks.llm import textscan as ts

_GRAM_SHARE = 0.32


class SuffixIndex:
    """Sorted suffixes in levels of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, codes: np.ndarray) -> None:
        """Add a batch of suffixes, given by the hash of their beginnings."""
        first = len(self.repeated)
        self.repeated = np.append(self.repeated, np.zeros(len(codes), bool))
        order = np.argsort(codes)
        codes, suffixes = codes[order], order + first
        self._mark(codes, suffixes)
        for known, others in self.levels:
            at = np.searchsorted(known, codes).clip(max=len(known) - 1)
            same = known[at] == codes
            self.repeated[suffixes[same]] = True
            self.repeated[others[at[same]]] = True
        while self.levels and len(self.levels[-1][0]) <= len(codes):
            known, others = self.levels.pop()
            codes, suffixes = np.concatenate([known, codes]), np.concatenate([others, suffixes])
            order = np.argsort(codes, kind="stable")
            codes, suffixes = codes[order], suffixes[order]
        if len(codes):
            self.levels.append((codes, suffixes))

    def _mark(self, codes: np.ndarray, suffixes: np.ndarray) -> None:
        same = np.flatnonzero(codes[1:] == codes[:-1])
        self.repeated[suffixes[same]] = self.repeated[suffixes[same + 1]] = True


def _repeated_strings(length: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, docs, places = SuffixIndex(), [], []
        for part in ts.text_slices(batches, "codes"):
            sums = ts.prefix_sums(ts.BYTE_CODES[part.data])
            row = np.repeat(np.arange(part.rows.num_rows), np.diff(part.bounds))
            first = np.flatnonzero(np.arange(len(row)) + length <= part.bounds[row + 1])
            row = row[first]
            index.add(ts.range_codes(sums, first, first + length))
            wanted = part.rows.column("state").to_numpy()[row] == repeats.OPEN
            docs.append(np.where(wanted, part.rows.column("doc_id").to_numpy()[row], -1))
            places.append(np.where(wanted, part.rows.column("start").to_numpy()[row] + first - part.bounds[row], -1))
        if not docs:
            return
        doc, place = np.concatenate(docs), np.concatenate(places)
        chosen = index.repeated & (place >= 0)
        doc, place = doc[chosen], place[chosen]
        if len(doc):
            order = np.lexsort((place, doc))
            doc, place = doc[order], place[order]
            new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))
            first = np.flatnonzero(new)
            yield pa.record_batch({"doc_id": pa.array(doc[first]), "start": pa.array(place[first], pa.int32()),
                                   "n": pa.array(np.diff(np.append(first, len(doc))), pa.int32())})

    return resolve


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Documents without the bytes of strings of ``length`` bytes that start in two places.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the remaining bytes; a cut may fall inside a character.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gram = max(1, int(length * _GRAM_SHARE))
    found = repeats.find_repeats(texts, repeats.byte_units, length, gram, False, _repeated_strings(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            gone = repeats.covered_units(part.rows.column("runs"), part.bounds, length)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            rows = part.bounds[:-1][np.diff(part.bounds) > 0]
            begins[rows] = gone[rows]
            kept = [part.data[a:b][~gone[a:b]].tobytes() for a, b in zip(part.bounds[:-1], part.bounds[1:])]
            yield pa.record_batch({
                "doc_id": part.rows.column("doc_id"), "n_bytes": pa.array(np.diff(part.bounds), pa.int64()),
                "n_removed": pa.array(ts.per_row(gone, part.bounds), pa.int64()),
                "n_spans": pa.array(ts.per_row(begins, part.bounds), pa.int64()), "kept": pa.array(kept, pa.binary())})

    return texts.join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
