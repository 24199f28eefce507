"""Substring deduplication with suffix automata.

A passage of ``window`` words that already stands earlier in the corpus is
removed; its first occurrence stays.  Passages that may repeat are gathered by
``repeats``.  Each group of them is a reference shard: its suffix automaton
grows in corpus order while the passages stream past it, and the matching
statistics (the longest suffix read so far that has occurred before) tell which
windows reach the threshold.  A shard holds only passages that share an anchor,
so automata stay small and are spread over all tasks.

Null and empty texts have no words and lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import repeats
from sparkworks.llm import textscan as ts

_GRAM = 6


class SuffixAutomaton:
    """All substrings of the sequences read so far, in linear space."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, to: int, symbol: int) -> int:
        """The state for the substring of ``state`` plus ``symbol``, cut off from longer ones if needed."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = len(self.link)
        self.next.append(self.next[to].copy())
        self.link.append(self.link[to])
        self.length.append(self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.next[state].get(symbol) == to:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def read(self, symbols: list[int]) -> list[int]:
        """Add a sequence; for each place, the length of the longest suffix that ended earlier."""
        following, link, length = self.next, self.link, self.length
        last = state = matched = 0
        statistics = []
        for symbol in symbols:
            while state and symbol not in following[state]:
                state = link[state]
                matched = length[state]
            if symbol in following[state]:
                state = following[state][symbol]
                matched += 1
            statistics.append(matched)
            if symbol in following[last]:
                last = self._split(last, following[last][symbol], symbol)
            else:
                new = len(link)
                following.append({})
                link.append(0)
                length.append(length[last] + 1)
                while last >= 0 and symbol not in following[last]:
                    following[last][symbol] = new
                    last = link[last]
                if last >= 0:
                    link[new] = self._split(last, following[last][symbol], symbol)
                last = new
            # A split may have moved the matched substring to a shorter state.
            while state and matched <= length[link[state]]:
                state = link[state]
        return statistics


def _earlier_windows(window: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("anchor", "doc_id", "start")])
        codes = table["codes"]
        places = zip(table["anchor"].to_pylist(), table["doc_id"].to_pylist(), table["start"].to_pylist(), range(len(table)))
        rows = []
        for _, shard in groupby(places, lambda p: p[0]):
            automaton = SuffixAutomaton()
            for _, doc_id, start, i in shard:
                reached = np.array(automaton.read(codes[i].as_py())[window - 1:]) >= window
                edges = np.flatnonzero(np.diff(np.concatenate([[False], reached, [False]]).astype(int)))
                rows += [(doc_id, start + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
        if rows:
            doc_id, start, n = zip(*rows)
            yield pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int32()),
                                   "n": pa.array(n, pa.int32())})

    return resolve


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Documents without passages of ``window`` words that stand earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept
    joined by single spaces.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = repeats.find_repeats(texts, repeats.word_units, window, min(_GRAM, window), True, _earlier_windows(window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            words = ts.split_words(part.data, part.bounds, ts.NOT_BLANK, fold=False)
            gone = repeats.covered_units(part.rows.column("runs"), words.bounds, window)
            kept = ~gone
            # Each kept word with the byte after it, which becomes the space between words.
            size = (words.ends - words.starts + 1)[kept]
            offsets = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(offsets[-1]) + np.repeat(words.starts[kept] - offsets[:-1], size)
            joined = np.append(part.data, np.uint8(32))[at]
            joined[offsets[1:] - 1] = 32
            bounds = offsets[np.concatenate([[0], np.cumsum(kept)])[words.bounds]]
            yield pa.record_batch({
                "doc_id": part.rows.column("doc_id"), "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                "n_removed": pa.array(ts.per_row(gone, words.bounds), pa.int64()),
                "text": pa.array([joined[a:max(a, b - 1)].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())})

    return texts.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
