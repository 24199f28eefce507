"""Exact nearest neighbours by a block matrix join with quantised products.

Queries and candidates are packed into blocks of vectors, and every block of
queries meets every block of candidates.  A pair of blocks is first multiplied
in int8; the rounding errors give bounds on the true inner products.  Only
pairs whose upper bound reaches the k-th best lower bound are computed again
from the original vectors in double precision.  The k best of each block are
merged by heaps.

Vectors that are null, empty, zero or hold null or non-finite components take
no part.  Vectors of different lengths never meet.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, scales, lengths of the rounded vectors and lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    rounded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of the k best candidates of each query within one tile."""
    q_codes, q_scale, q_length, q_error = quantise(queries)
    codes, scale, length, error = quantise(vectors)
    # Sums of int8 products are whole numbers below 2^24 in groups of 1024 dimensions: exact in float32.
    for start in range(0, len(queries), 256):
        rows = slice(start, start + 256)
        product = sum((q_codes[rows, d:d + 1024].astype(np.float32) @ codes[:, d:d + 1024].T.astype(np.float32)).astype(float)
                      for d in range(0, queries.shape[1], 1024))
        product *= q_scale[rows, None] * scale
        slack = q_error[rows, None] * (length + error) + q_length[rows, None] * error + 1e-9 * (1 + np.abs(product))
        own = query_ids[rows, None] == ids
        low = np.where(own, -np.inf, product - slack)
        bar = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        likely = ~own & (product + slack >= bar[:, None])
        for i, chosen in enumerate(likely, start):
            chosen = np.flatnonzero(chosen)
            score = (vectors[chosen] * queries[i]).sum(axis=1)
            best = np.lexsort((ids[chosen], -score))[:k]
            yield int(query_ids[i]), ids[chosen][best], score[best]


def _unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    return ids, rows.field("v").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the largest inner product of each query, its own row left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)))

    def blocks(df: DataFrame, name: str, n: int) -> DataFrame:
        return (df.groupBy(F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name))
                .agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows")))

    queries, vectors = usable(queries), usable(vectors)
    n = max(1, -(-vectors.count() // BLOCK_ROWS))
    asked = blocks(queries, "q", max(1, -(-queries.count() // BLOCK_ROWS))).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    tiles = asked.join(blocks(vectors, "b", n), ["size", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked_rows, rows = (_unpack(batch.column(c).slice(i, 1).flatten()) for c in ("q_rows", "b_rows"))
                found = list(tile_neighbours(*asked_rows, *rows, k))
                yield pa.record_batch({"query_id": pa.array([f[0] for f in found], pa.int64()),
                                       "ids": pa.array([f[1] for f in found], pa.list_(pa.int64())),
                                       "scores": pa.array([f[2] for f in found], pa.list_(pa.float64()))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, ids, scores in zip(*(batch.column(c).to_pylist() for c in ("query_id", "ids", "scores"))):
                heap = best.setdefault(query, [])
                for entry in zip(scores, (-i for i in ids)):
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
        rows = [(q, rank, -i, s) for q, heap in best.items() for rank, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            columns = list(zip(*rows))
            yield pa.record_batch({"query_id": pa.array(columns[0], pa.int64()), "rank": pa.array(columns[1], pa.int32()),
                                   "vec_id": pa.array(columns[2], pa.int64()), "score": pa.array(columns[3], pa.float64())})

    found = tiles.select("q_rows", "b_rows").mapInArrow(search, "query_id long, ids array<long>, scores array<double>")
    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
