"""Benchmark decontamination: find benchmark passages in training documents.

The n-grams of the benchmark's normalised words form a hash set that every task
gets.  Documents stream past it: each window of words is looked up by its
rolling hash, hits are verified word by word, and covered words are marked.
A benchmark larger than ``BLOCK_WORDS`` is scanned in several blocks, each
small enough to be sent to all tasks; the marks of all blocks are then joined
per document, so the size of the benchmark has no upper limit.

Words are runs of ASCII digits, letters (A-Z folded) and non-ASCII characters.
Null and empty texts have no words.  Items without an id or without words never
match; an item shorter than the window is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import textscan as ts

#: Most benchmark words in one broadcast hash set (about 100 bytes of memory each).
BLOCK_WORDS = 500_000
_SLOT_BITS = 22
#: A word as a regular expression.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SCAN_SCHEMA = ("doc_id long, key long, n_words long, spans array<struct<first:int,last:int>>, "
                "items array<string>")


class WindowSet:
    """Windows of benchmark items by hash, with their words for verification."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.known: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        self.slots: dict[int, np.ndarray] = {}
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            words = ts.split_words(data, np.array([0, len(data)]), ts.ALPHANUMERIC)
            length = min(window, len(words.codes))
            if not length:
                continue
            tokens = _tokens(ts.FOLD[data], words, 0, len(words.codes))
            first, codes = ts.window_codes(words, length)
            same = self.known.setdefault(length, {})
            for i, code in zip(first.tolist(), codes.tolist()):
                key = b" ".join(tokens[i:i + length])
                same.setdefault(code, {}).setdefault(key, set()).add(item_id)
        for length, same in self.known.items():
            slots = np.zeros(1 << _SLOT_BITS, bool)
            slots[np.fromiter(same, np.uint64, len(same)) >> np.uint64(64 - _SLOT_BITS)] = True
            self.slots[length] = slots

    def hits(self, data: np.ndarray, words: ts.Words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, item ids) of each verified window."""
        folded = None
        for length, same in self.known.items():
            first, codes = ts.window_codes(words, length)
            likely = self.slots[length][codes >> np.uint64(64 - _SLOT_BITS)]
            for i, code in zip(first[likely].tolist(), codes[likely].tolist()):
                if code in same:
                    folded = ts.FOLD[data] if folded is None else folded
                    key = b" ".join(_tokens(folded, words, i, i + length))
                    if key in same[code]:
                        yield i, i + length, same[code][key]


def _tokens(folded: np.ndarray, words: ts.Words, first: int, end: int) -> list[bytes]:
    return [folded[a:b].tobytes() for a, b in zip(words.starts[first:end], words.ends[first:end])]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of bounded size, read one partition of the table at a time."""
    items = (benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
             .where("id is not null and text is not null"))
    block: list[tuple[str, str]] = []
    size = 0
    for row in items.toLocalIterator():
        block.append((row.id, row.text))
        size += len(row.text) // 5 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def _scan(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(shared.value, window)
        for part in ts.text_slices(batches):
            words = ts.split_words(part.data, part.bounds, ts.ALPHANUMERIC)
            found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
            for first, end, ids in windows.hits(part.data, words):
                row = int(ts.row_of(words.bounds, first))
                spans, items_hit = found.setdefault(row, ([], set()))
                base = int(words.bounds[row])
                spans.append((first - base, end - base))
                items_hit.update(ids)
            n = part.rows.num_rows
            spans = [[{"first": a, "last": b - 1} for a, b in _merge(found[i][0])] if i in found else []
                     for i in range(n)]
            yield pa.record_batch({
                "doc_id": part.rows.column("doc_id"), "key": part.rows.column("key"),
                "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                "items": pa.array([sorted(found[i][1]) if i in found else [] for i in range(n)],
                                  pa.list_(pa.string()))})

    return docs.mapInArrow(scan, _SCAN_SCHEMA)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted disjoint ranges that cover the same words."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((first, end))
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that stand in a benchmark window.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a window), ``spans`` (their ranges of word positions, both ends
    included) and ``items`` (sorted ids of the items found).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    scans = [_scan(texts, items, window) for items in _blocks(benchmark, item_col, item_text_col)]
    found = scans[0]
    if len(scans) > 1:
        for more in scans[1:]:
            found = found.unionByName(more)
        # Rows of equal id and text have equal marks: they are joined once and then repeated.
        found = found.groupBy("doc_id", "key", "n_words").agg(
            (F.count("*") / len(scans)).cast("int").alias("rows"),
            F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
        ).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    hit = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["last"], x["first"] - 1))).alias("n"),
            F.greatest(s["last"], x["last"]).alias("last")))
    return found.select("doc_id", "n_words", hit["n"].alias("n_hit"), "spans", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        spans_only: bool = False, id_col: str = "doc_id",
                        text_col: str = "text", shortest: int = 1) -> DataFrame:
    """The documents without benchmark passages, all their columns kept.

    By default a document that holds a benchmark window goes; with
    ``spans_only`` it stays and loses the text from the first to the last word
    of each passage.  Items of fewer than ``shortest`` words remove nothing: a few
    common words stand in many clean documents.
    """
    benchmark = benchmark.where(F.regexp_count("text", F.lit(WORD)) >= shortest)
    schema, result = docs.schema, docs
    for items in _blocks(benchmark, "item_id", "text"):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = WindowSet(shared.value, window)
            for part in ts.text_slices(batches, text_col):
                words = ts.split_words(part.data, part.bounds, ts.ALPHANUMERIC)
                spans = [(a, b) for a, b, _ in windows.hits(part.data, words)]
                rows = ts.row_of(words.bounds, np.array([a for a, _ in spans], int))
                if not spans_only:
                    keep = np.ones(part.rows.num_rows, bool)
                    keep[rows] = False
                    yield part.rows.filter(pa.array(keep))
                    continue
                if spans:
                    starts, ends = (np.array(x) for x in zip(*spans))
                    kept = ~ts.covered(len(part.data), words.starts[starts], words.ends[ends - 1])
                    texts = part.rows.column(text_col).to_pylist()
                    for i in set(rows.tolist()):
                        a, b = part.bounds[i], part.bounds[i + 1]
                        texts[i] = part.data[a:b][kept[a:b]].tobytes().decode()
                    at = part.rows.schema.get_field_index(text_col)
                    yield part.rows.set_column(at, part.rows.schema.field(at), pa.array(texts, pa.string()))
                else:
                    yield part.rows

        result = result.mapInArrow(clean, schema)
    return result

