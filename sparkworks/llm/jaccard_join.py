"""Near-duplicate groups by a size-aware join of n-gram sets.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Equal sets are merged first.  The join then treats small
and large sets differently:

* Small sets (light): linked sets share a subset of a size that follows from
  their own sizes, so every set enumerates its subsets of those sizes.  Sets
  that meet at a subset link to the smallest of them without further checks.
* Large sets (heavy): every set puts its rarest n-grams, as many as a linked
  set can't all miss, into inverted lists, and the lists are scanned.  Rarity
  comes from a fixed-size count sketch over all n-grams of the corpus.

The boundary between the two is the size that makes the estimated number of
subsets plus list entries read smallest.

Candidates are first compared by parity signatures: bit k tells whether the set
has an odd number of elements in hash class k, so differing bits never exceed
differing elements and no link is lost.  What passes is verified on whole texts.

No list is expanded into all its pairs.  A first scan compares each entry with
the list's most typical set, the one with the fewest rare n-grams before the
shared one.  Links found merge sets into components.  A second scan compares
only entries of different components, which finds every remaining link.  Lists
of very frequent n-grams are split into blocks, and each pair of blocks is a
list of its own.

Null and empty texts have no n-grams and link with nothing; a text with fewer
words than n is one shorter n-gram.  Rows without an id get no component, and
rows that share an id count as one document with all their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm import textscan as ts
from sparkworks.operators.graph import connected_components
from sparkworks.session import scratch_path

SKETCH_BITS = 20
#: Largest set size for which enumerating subsets is considered.
MOST_LIGHT = 40
#: Lists whose estimated length exceeds 2^BLOCK_BITS are split into blocks of about that length.
BLOCK_BITS = 16
_LEVEL_SHIFT = 58
#: 64-bit words of a short parity signature; full ones have at least a bit for each element.
SIGNATURE_WORDS = 8
#: Most ids that are sent to all tasks to pick the texts to verify; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def least_overlap(a: int, b: int, percent: int) -> int:
    """Fewest shared elements with which sets of a and b elements link."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """How many of its rarest elements a set needs in the lists to meet every set it links with."""
    return n - -(-percent * n // 100) + 1


def subset_sizes(n: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set of n elements shares with sets it links with."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({least_overlap(n, b, percent) for b in partners} - {0})


def ngram_sets(part: ts.Slice, n: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each row of a slice."""
    words = ts.split_words(part.data, part.bounds, ts.NOT_BLANK)
    first, codes = ts.window_codes(words, n)
    at = np.searchsorted(first, words.bounds)
    sums = ts.prefix_sums(words.codes)
    for i in range(part.rows.num_rows):
        a, b = words.bounds[i], words.bounds[i + 1]
        if 0 < b - a < n:
            yield ts.range_codes(sums, np.array([a]), np.array([b]))
        else:
            yield np.unique(codes[at[i]:at[i + 1]])


def ngram_levels(texts: DataFrame, n: int, percent: int) -> tuple[np.ndarray, int]:
    """Frequency level of each cell of the count sketch, and the boundary size of light sets.

    A level is 0 for n-grams no more frequent than usual and else about the
    base-2 logarithm of their count.
    """
    width, chunk = 1 << SKETCH_BITS, 1 << 15

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros(width, np.int64), np.zeros(chunk, np.int64)
        for part in ts.text_slices(batches):
            words = ts.split_words(part.data, part.bounds, ts.NOT_BLANK)
            _, codes = ts.window_codes(words, n)
            counts += np.bincount(codes >> np.uint64(64 - SKETCH_BITS), minlength=width)
            lengths = np.diff(words.bounds)
            light = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
            sizes += np.bincount(light[light <= MOST_LIGHT], minlength=chunk)
        if counts.any() or sizes.any():
            rows = [*counts.reshape(-1, chunk), sizes]
            yield pa.record_batch({"chunk": pa.array(range(len(rows)), pa.int32()),
                                   "counts": pa.array(rows, pa.list_(pa.int64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                total[k] = total.get(k, 0) + row.values.to_numpy()
        if total:
            yield pa.record_batch({"chunk": pa.array(list(total), pa.int32()),
                                   "counts": pa.array(list(total.values()), pa.list_(pa.int64()))})

    schema = "chunk int, counts array<long>"
    rows = texts.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    parts = dict(zip(rows["chunk"].to_pylist(), rows["counts"].to_pylist()))
    if not parts:
        return np.zeros(width, np.uint8), 0
    sizes = np.array(parts.pop(width // chunk))
    counts = np.concatenate([np.array(parts[k]) for k in sorted(parts)]).astype(float)
    usual = np.median(counts)
    excess = counts - usual - 6 * np.sqrt(usual)
    levels = np.where(excess >= 1, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)
    # Sets put their rarest n-grams into lists, so the usual cells tell how long those are.
    rare = counts[levels == 0]
    met = max(1.0, rare.var() / max(rare.mean(), 1e-9)) if len(rare) else 1.0
    costs = [(sum(comb(s, c) for c in subset_sizes(s, percent)), prefix_length(s, percent) * (1 + met))
             for s in range(1, MOST_LIGHT + 1)]
    at = [sum(sizes[s] * costs[s - 1][s > x] for s in range(1, MOST_LIGHT + 1)) for x in range(MOST_LIGHT + 1)]
    return levels, int(np.argmin(at))


def parity_signature(codes: np.ndarray) -> np.ndarray:
    """For each hash class whether the set has an odd number of elements in it, as 64-bit words."""
    words = max(SIGNATURE_WORDS, 1 << (max(len(codes) - 1, 0) // 64).bit_length())
    odd = np.bincount((codes & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def fold(sign: np.ndarray, words: int) -> np.ndarray:
    """The signature with fewer hash classes, ``words`` being a power of two."""
    while len(sign) > words:
        sign = sign[:len(sign) // 2] ^ sign[len(sign) // 2:]
    return sign


@lru_cache(maxsize=None)
def _left_out(n: int, missing: int) -> np.ndarray:
    return np.array(list(combinations(range(n), missing)), int).reshape(comb(n, missing), missing)


def subset_keys(codes: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Keys of a light set's subsets, and minus their sizes."""
    total, keys, sizes = codes.sum(dtype=np.uint64), [], []
    for c in subset_sizes(len(codes), percent):
        sums = total - codes[_left_out(len(codes), len(codes) - c)].sum(axis=1, dtype=np.uint64)
        found = ts.mix(sums + np.uint64(c))
        keys += found.view(np.int64).tolist()
        sizes += [-c] * len(found)
    return keys, sizes


def _sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, fingerprint and join keys of each document's set."""
    levels, boundary = ngram_levels(texts, n, percent)
    shared = texts.sparkSession.sparkContext.broadcast(levels)
    listed = percent * (boundary + 1) // 100

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ts.text_slices(batches):
            sizes, marks, signs, keys, places = [], [], [], [], []
            for codes in ngram_sets(part, n):
                size = len(codes)
                own, at = subset_keys(codes, percent) if 0 < size <= boundary else ([], [])
                if size > 0 and size >= listed:
                    level = shared.value[codes >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
                    order = (level << np.uint64(_LEVEL_SHIFT)) | (codes >> np.uint64(64 - _LEVEL_SHIFT))
                    rarest = np.sort(order)[:prefix_length(size, percent)]
                    own, at = own + rarest.view(np.int64).tolist(), at + list(range(len(rarest)))
                sizes.append(size)
                marks.append((int(codes.sum(dtype=np.uint64).view(np.int64)),
                              int(ts.mix(codes).sum(dtype=np.uint64).view(np.int64))))
                signs.append(parity_signature(codes))
                keys.append(own)
                places.append(at)
            yield pa.record_batch({
                "doc_id": part.rows.column("doc_id"), "n": pa.array(sizes, pa.int32()),
                "f1": pa.array([m[0] for m in marks], pa.int64()), "f2": pa.array([m[1] for m in marks], pa.int64()),
                "full": pa.array(signs, pa.list_(pa.int64())),
                "sign": pa.array([fold(s, SIGNATURE_WORDS) for s in signs], pa.list_(pa.int64())), "keys": pa.array(keys, pa.list_(pa.int64())), "places": pa.array(places, pa.list_(pa.int32()))})

    return texts.mapInArrow(
        describe, "doc_id long, n int, f1 long, f2 long, full array<long>, "
        "sign array<long>, keys array<long>, places array<int>")


_MET = "kind string, key long, a long, b long, n int, place int"


def _met(kind: str, key, a, b, n, place) -> pa.RecordBatch:
    return pa.record_batch({"kind": pa.array([kind] * len(a), pa.string()), "key": pa.array(key, pa.int64()),
                            "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                            "n": pa.array(n, pa.int32()), "place": pa.array(place, pa.int32())})


def _possible(n1, at1, n2, at2, percent: int):
    """Whether sets that first meet at these places of their prefixes can still link."""
    apart = at1 + at2 + np.abs((n1 - at1) - (n2 - at2))
    return apart * (100 + percent) <= (n1 + n2) * (100 - percent)


def _read_lists(batches: Iterator[pa.RecordBatch], order: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """A partition's entries sorted by ``order`` (key first) and the bounds of lists with several sets."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return [], np.zeros((0, 2), int)
    table = pa.Table.from_batches(batches)
    table = table.sort_by([(c, "ascending") for c in order])
    columns = [table[c].to_numpy() for c in table.column_names]
    key = table["key"].to_numpy()
    cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    lists = np.column_stack([cuts[:-1], cuts[1:]])
    return columns, lists[np.diff(lists, axis=1)[:, 0] > 1]


def _first_scan(percent: int):
    """Entries against the most typical set of their list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, lists = _read_lists(batches, ["key", "place", "n", "set_id"])
        if not len(lists):
            return
        key, sets, n, place = columns
        sizes = lists[:, 1] - lists[:, 0]
        at = np.concatenate([np.arange(a, b) for a, b in lists])
        lead = np.repeat(lists[:, 0], sizes)
        other = sets[at] != sets[lead]
        light = place[at] < 0
        # A subset's size is minus the place; the sets that share it link by their sizes alone.
        linked = other & light & (-place[at] * (100 + percent) >= percent * (n[at] + n[lead]))
        maybe = other & ~light & _possible(n[at], place[at], n[lead], place[lead], percent)
        for kind, chosen in (("link", linked), ("pair", maybe)):
            if chosen.any():
                pairs = np.unique(np.column_stack([sets[at[chosen]], sets[lead[chosen]]]), axis=0)
                yield _met(kind, pairs[:, 0], pairs[:, 0], pairs[:, 1], np.zeros(len(pairs), int), np.zeros(len(pairs), int))
        # The rest of longer lists: entries that can still link with the second most typical one.
        second = np.minimum(lead + 1, len(sets) - 1)
        least = place[at] + place[second]
        left = ~light & (np.repeat(sizes, sizes) > 2) & (at > lead) & (
            least * (100 + percent) <= (1 + 100 / percent) * n[at] * (100 - percent))
        if left.any():
            yield _met("rest", key[at[left]], sets[at[left]], sets[at[left]], n[at[left]], place[at[left]])
        ts.give_back_memory()

    return scan


def _second_scan(percent: int):
    """Entries of a list against entries of other components."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, lists = _read_lists(batches, ["key", "place", "a"])
        for a, b in lists:
            _, sets, n, place, group, signs = (c[a:b] for c in columns)
            names, inverse, sizes = np.unique(group, return_inverse=True, return_counts=True)
            if len(names) == 1:
                continue
            signs, found = np.stack(signs).view(np.uint64), []
            for i in np.flatnonzero(inverse != np.argmax(sizes)):
                near = np.flatnonzero((group != group[i]) & _possible(n[i], place[i], n, place, percent))
                apart = np.bitwise_count(signs[near] ^ signs[i]).sum(axis=1, dtype=int)
                near = near[apart * (100 + percent) <= (n[near] + n[i]) * (100 - percent)]
                found.append(np.column_stack([np.maximum(sets[near], sets[i]), np.minimum(sets[near], sets[i])]))
            pairs = np.unique(np.concatenate(found), axis=0)
            if len(pairs):
                yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
        ts.give_back_memory()

    return scan


def _alike(pairs: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity signatures don't rule out a link."""
    both = pairs.join(signs.toDF("a", "n_a", "sign_a"), "a").join(signs.toDF("b", "n_b", "sign_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for x, y in zip(batch.column("sign_a"), batch.column("sign_b")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                size = min(len(x), len(y))
                apart.append(int(np.bitwise_count((fold(x, size) ^ fold(y, size)).view(np.uint64)).sum(dtype=int)))
            sizes = batch.column("n_a").to_numpy().astype(int) + batch.column("n_b").to_numpy()
            possible = np.array(apart, int) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    return both.select("a", "b", "n_a", "n_b", "sign_a", "sign_b").mapInArrow(compare, "a long, b long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets have the wanted similarity, from their whole texts."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = F.broadcast(ids) if pairs.count() <= BROADCAST_IDS // 2 else ids
    texts = texts.join(ids, "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left in ts.text_slices(batches, "text_a"):
            linked, others = [], []
            for right in ts.text_slices([left.rows], "text_b"):
                others.extend(ngram_sets(right, n))
            for x, y in zip(ngram_sets(left, n), others):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield left.rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Set size and component of each document: ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when 100 * |intersection| >= percent * |union| of their sets
    of word n-grams; ``component_id`` is the smallest id reachable by links.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    base = scratch_path(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    sets = stored(_sets(texts, n, percent), "sets")
    distinct = stored(sets.where("n > 0 and doc_id is not null").groupBy("f1", "f2", "n").agg(
        F.min("doc_id").alias("set_id"), F.first("sign").alias("sign"), F.first("full").alias("full"), F.first("keys").alias("keys"), F.first("places").alias("places")), "distinct")

    entries = distinct.select("set_id", "n", F.explode(F.arrays_zip("keys", "places")).alias("e")).select(
        F.col("e.keys").alias("key"), "set_id", "n", F.col("e.places").alias("place"))
    level = F.when(F.col("place") >= 0, F.shiftrightunsigned("key", _LEVEL_SHIFT)).otherwise(0).cast("int")
    blocks = F.pow(F.lit(2), F.greatest(level - BLOCK_BITS, F.lit(0))).cast("int")
    own, other = F.pmod(F.xxhash64("set_id"), "blocks"), F.col("other")
    entries = (entries.withColumn("blocks", blocks)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                   F.xxhash64("key", F.least(own, other), F.greatest(own, other))).alias("key"),
                   "set_id", "n", "place"))
    met = stored(entries.repartition("key").mapInArrow(_first_scan(percent), _MET), "met")

    signs = distinct.select("set_id", "n", "full")
    pairs = met.where("kind = 'pair'").select("a", "b").distinct()
    alike = stored(_alike(pairs, signs, percent), "alike")
    links = stored(met.where("kind = 'link'").select("a", "b").unionByName(
        _verified(alike, texts, n, percent)).distinct(), "links")
    groups = _components(links)
    rest = (met.where("kind = 'rest'").join(groups.withColumnRenamed("id", "a"), "a", "left")
            .join(distinct.select(F.col("set_id").alias("a"), "sign"), "a")
            .select("key", "a", "n", "place", F.coalesce("component", "a").alias("component"), "sign"))
    across = rest.repartition("key").mapInArrow(_second_scan(percent), "a long, b long").distinct()
    more = stored(_alike(across, signs, percent), "across")
    found = stored(_verified(more, texts, n, percent), "more")
    if not found.isEmpty():
        groups = _components(links.unionByName(found))
    named = (distinct.select("f1", "f2", "n", "set_id")
             .join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
             .select("f1", "f2", "n", F.coalesce("component", "set_id").alias("component")))
    named = stored(named, "named")
    return (sets.select("doc_id", "n", "f1", "f2").join(named, ["f1", "f2", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def _components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked set: (id, component)."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return connected_components(ids, edges)


def remove_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; all columns kept.

    Where rows repeat an id or have none, the first row as stored stays instead.
    Documents without words are no copies and stay.
    """
    ids = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    rows, key = docs, id_col
    if not ids.where(F.col(id_col).isNull() | (F.col("_n") > 1)).isEmpty():
        key = "_row"
        while key in docs.columns:
            key = f"_{key}"
        path = scratch_path(docs.sparkSession, "numbered-documents")
        numbered = docs.withColumn(key, F.monotonically_increasing_id())
        numbered.write.parquet(path)
        rows = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    copies = (near_duplicate_groups(rows, n, percent, key, text_col)
              .where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct())
    return rows.join(copies, key, "left_anti").select(*docs.columns)
