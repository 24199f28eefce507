"""Candidates for long passages that stand in several places of a corpus.

A passage is a window of a fixed number of units (words or bytes).  Every
window is named after the smallest hash among its grams, its anchor (the first
of equal ones), so equal windows have equal anchors.  Neighbouring windows
named after the same gram form a run, and only runs are shuffled.

Runs meet by anchor.  Runs with equal content are settled at once.  Runs that
share an anchor but differ are returned with their content as *open* runs, in
which the operators look for the windows that repeat.  Runs of equal content
within one slice of a task are settled before the shuffle, so a passage that
stands in a third of all documents sends one row per slice.

A phrase shorter than a window may stand in many documents, each time in other
words, and would gather all of them at one anchor.  Such crowded anchors are
found first, and their runs are split into single windows named after their own
hash.  Equal windows still meet, and different ones are spread over all tasks.

Documents are told apart by id: rows with equal id and text count once, and
rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import textscan as ts
from sparkworks.session import scratch_path

GONE, OPEN, KNOWN = 0, 1, 2
#: Most documents whose ids are sent to all tasks to pick their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Different runs from which an anchor is crowded, estimated from one in ``SAMPLED`` of them.
CROWD = 2048
SAMPLED = 32

_RUN = "anchor long, content long, doc_id long, start int, n int, twice boolean, done boolean"
_MARK = "anchor long, doc_id long, start int, n int, state int"


class Units(NamedTuple):
    """Codes of the words or bytes of a slice and the unit range of each row."""

    codes: np.ndarray
    bounds: np.ndarray


def word_units(part: ts.Slice) -> Units:
    """Words separated by ASCII white space, case kept."""
    words = ts.split_words(part.data, part.bounds, ts.NOT_BLANK, fold=False)
    return Units(words.codes, words.bounds)


def byte_units(part: ts.Slice) -> Units:
    """UTF-8 bytes."""
    return Units(ts.BYTE_CODES[part.data], part.bounds)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchored_runs(units: Units, window: int, gram: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and content hash of each run.

    Windows of ``crowded`` anchors are runs of their own, with their hash as anchor.
    """
    n, none = len(units.codes), (np.zeros(0, np.int64),) * 5
    if n < window:
        return none
    sums = ts.prefix_sums(units.codes)
    grams = ts.range_codes(sums, np.arange(n - gram + 1), np.arange(gram, n + 1))
    # The place in the low bits makes the first of equal grams the smallest.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least = _least_in_window((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low
    lengths = np.diff(units.bounds)
    inside = np.zeros(n + 1, np.int32)
    long = lengths >= window
    np.add.at(inside, units.bounds[:-1][long], 1)
    np.add.at(inside, units.bounds[1:][long] - window + 1, -1)
    valid = np.cumsum(inside[:len(least)]) > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    new[units.bounds[:-1][long]] = True
    first = np.flatnonzero(new)
    if not len(first):
        return none
    row = ts.row_of(units.bounds, first)
    last = np.minimum(np.append(first[1:], n), units.bounds[row + 1] - window + 1)
    size, anchor = last - first, grams[least[first]]
    split = np.isin(anchor, crowded) if crowded is not None and len(crowded) else np.zeros(len(first), bool)
    if split.any():
        times = np.where(split, size, 1)
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, first, anchor = np.repeat(row, times), np.repeat(first, times) + within, np.repeat(anchor, times)
        size, split = np.repeat(np.where(split, 1, size), times), np.repeat(split, times)
    content = ts.range_codes(sums, first, first + size + window - 1)
    return row, first, size, np.where(split, content, anchor), content


def crowded_anchors(texts: DataFrame, units: Callable[[ts.Slice], Units], window: int, gram: int) -> np.ndarray:
    """Anchors at which more than about ``CROWD`` different runs would meet."""
    sampled = SAMPLED

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            *_, anchor, content = anchored_runs(units(part), window, gram)
            chosen = content % np.uint64(sampled) == 0 if len(content) else np.zeros(0, bool)
            yield pa.record_batch({"anchor": pa.array(anchor[chosen].view(np.int64)),
                                   "content": pa.array(content[chosen].view(np.int64))})

    # Only crowded anchors reach the driver, one row for thousands of runs.
    found = (texts.select("text").mapInArrow(sample, "anchor long, content long").distinct()
             .groupBy("anchor").count().where(F.col("count") > CROWD // sampled).select("anchor").collect())
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, and whether the first key changes at each place of that order."""
    order = np.lexsort(keys[::-1])
    ordered = keys[0][order]
    return order, np.append(True, ordered[1:] != ordered[:-1]) if len(order) else np.zeros(0, bool)


def find_repeats(texts: DataFrame, units: Callable[[ts.Slice], Units], window: int, gram: int,
                 first_stays: bool, resolve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Windows that repeat, as runs per document: ``doc_id``, ``runs`` (start, number of windows).

    With ``first_stays`` a window counts only where it also starts earlier, by
    document id and place; else wherever it starts twice.  ``resolve`` finds
    the windows of open runs: it gets all runs of an anchor in one partition
    (``anchor``, ``doc_id``, ``start``, ``state``, ``codes``) and returns
    ``doc_id``, ``start``, ``n``.
    """
    spark = texts.sparkSession
    base = scratch_path(spark, "repeats")
    known = texts.where("doc_id is not null")
    crowded = spark.sparkContext.broadcast(crowded_anchors(known, units, window, gram))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            row, first, n, anchor, content = anchored_runs(units(part), window, gram, crowded.value)
            if not len(row):
                continue
            own = units(part).bounds
            doc, start = part.rows.column("doc_id").to_numpy()[row], first - own[row]
            order, new = _first_of_each(content, doc, start)
            group = np.cumsum(new) - 1
            twice = np.bincount(group)[group] > 1
            same = ~new & np.append(False, (doc[order][1:] == doc[order][:-1]) & (start[order][1:] == start[order][:-1]))
            done = ~new & ~same
            # Settled runs need no partner: their anchor only spreads them over the partitions.
            spread = np.where(done, ts.mix(np.arange(len(order), dtype=np.uint64) + content[order]), anchor[order])
            yield pa.record_batch({
                "anchor": pa.array(spread.view(np.int64)), "content": pa.array(content[order].view(np.int64)),
                "doc_id": pa.array(doc[order], pa.int64()), "start": pa.array(start[order], pa.int32()),
                "n": pa.array(n[order], pa.int32()), "twice": pa.array(twice), "done": pa.array(done)}).filter(pa.array(~same))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        anchor, content, doc, start, n, twice, done = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)

        def marks(chosen: np.ndarray, state: int) -> pa.RecordBatch:
            return pa.record_batch({"anchor": pa.array(anchor[chosen]), "doc_id": pa.array(doc[chosen]),
                                    "start": pa.array(start[chosen]), "n": pa.array(n[chosen]),
                                    "state": pa.array(np.full(len(chosen), state, np.int32))})

        yield marks(np.flatnonzero(done), GONE)
        left = np.flatnonzero(~done)
        left = left[np.argsort(anchor[left], kind="stable")]
        a = anchor[left]
        shared = np.append(a[1:] == a[:-1], False)
        shared[1:] |= shared[:-1].copy()
        left = left[shared | twice[left]]
        order = left[np.lexsort((start[left], doc[left], content[left], anchor[left]))]
        if not len(order):
            return
        a, c, d, s = anchor[order], content[order], doc[order], start[order]
        new = np.append(True, (a[1:] != a[:-1]) | (c[1:] != c[:-1]))
        again = np.append(False, ~new[1:] & (d[1:] == d[:-1]) & (s[1:] == s[:-1]))
        order, a, new = order[~again], a[~again], new[~again]
        group = np.cumsum(new) - 1
        several = (np.bincount(group)[group] > 1) | (np.bincount(group, twice[order])[group] > 0)
        place = np.cumsum(np.append(True, a[1:] != a[:-1])) - 1
        differ = np.bincount(place, new)[place] > 1
        if first_stays:
            yield marks(order[~new], GONE)
            yield marks(order[new & differ], OPEN)
        else:
            yield marks(order[several], GONE)
            yield marks(order[new & differ & several], KNOWN)
            yield marks(order[new & differ & ~several], OPEN)

    met = known.mapInArrow(runs, _RUN).repartition("anchor").mapInArrow(meet, _MARK)
    met.write.parquet(f"{base}/marks")
    met = spark.read.schema(met.schema).parquet(f"{base}/marks")

    to_read = met.where(F.col("state") != GONE).groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "n", "state")).alias("runs"))
    ids = met.where(F.col("state") != GONE).select("doc_id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    chosen = known.join(ids, "doc_id", "left_semi").join(to_read, "doc_id")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            own = units(part)
            runs = part.rows.column("runs")
            row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            anchor, start, n, state = (runs.flatten().field(c).to_numpy() for c in ("anchor", "start", "n", "state"))
            first = own.bounds[row] + start
            size = np.maximum(np.minimum(n + window - 1, own.bounds[row + 1] - first), 0)
            offsets = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)
            codes = part.data[at] if units is byte_units else own.codes[at].view(np.int64)
            kind = pa.uint8() if units is byte_units else pa.int64()
            content = (pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(codes)])
                       if units is byte_units else pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes, kind)))
            yield pa.record_batch({"anchor": pa.array(anchor), "doc_id": pa.array(part.rows.column("doc_id").to_numpy()[row]),
                                   "start": pa.array(start), "state": pa.array(state), "codes": content})

    kind = "binary" if units is byte_units else "array<long>"
    found = (chosen.mapInArrow(contents, f"anchor long, doc_id long, start int, state int, codes {kind}")
             .repartition("anchor").mapInArrow(resolve, "doc_id long, start int, n int"))
    gone = met.where(F.col("state") == GONE).select("doc_id", "start", "n").unionByName(found)
    return gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def covered_units(runs: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which units of a slice lie in the windows of each row's runs (null: none)."""
    row = np.repeat(np.arange(len(runs)), [len(r) if r.is_valid else 0 for r in runs])
    flat = runs.flatten()
    first = bounds[row] + flat.field("start").to_numpy()
    end = np.minimum(first + flat.field("n").to_numpy() + window - 1, bounds[row + 1])
    return ts.covered(int(bounds[-1]), np.minimum(first, end), end)
