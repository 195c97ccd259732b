"""Nearest vectors by cosine, found through products of 8-bit integers.

Unit vectors are rounded to 8-bit integers with a scale of their own. A block of
products of such integers gives every cosine of the block up to an error whose bound
follows from what rounding took from each vector. Only pairs that can still be among a
query's k nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.tiles import best_matches, whole_vectors


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scales, and the lengths of the rounded vectors and of what rounding took away."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    back = small * scale
    return small, scale[:, 0], np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)


def _tile(k: int, step: int = 1024):
    def search(ids, vectors, query_ids, queries):
        sizes, ask_sizes = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
        small, scale, length, lost = _rounded(vectors / sizes[:, None])
        ask, ask_scale, ask_length, ask_lost = _rounded(queries / ask_sizes[:, None])
        ask = ask.astype(np.float32)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            # Sums of 8-bit products are whole numbers that 32-bit floats hold exactly for up to 1,000 components.
            near = (ask @ small[part].T.astype(np.float32)) * np.outer(ask_scale, scale[part])
            error = (np.outer(ask_lost, length[part]) + np.outer(ask_length, lost[part])
                     + np.outer(ask_lost, lost[part]) + 1e-6)
            near[query_ids[:, None] == ids[None, part]] = -np.inf
            sure = near - error
            if sure.shape[1] > k:
                sure = np.partition(sure, sure.shape[1] - k, axis=1)[:, -k:]
                least = sure.min(axis=1)
            else:
                least = np.full(len(queries), -np.inf)
            least = np.maximum(least, [h[0][0] if len(h) == k else -np.inf for h in heaps])
            q, v = np.nonzero((near + error >= least[:, None]) & (near > -np.inf))
            for i in range(0, len(q), 65536):
                a, b = q[i:i + 65536], v[i:i + 65536] + start
                cosine = (queries[a] * vectors[b]).sum(axis=1) / (ask_sizes[a] * sizes[b])
                for query, score, vec_id in zip(a.tolist(), cosine.tolist(), ids[b].tolist()):
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec_id))
                    elif (score, -vec_id) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec_id))
        found = [(query, -v, score) for query, heap in zip(query_ids.tolist(), heaps) for score, v in heap]
        return tuple(np.array([row[i] for row in found], kind) for i, kind in enumerate((np.int64, np.int64, np.float64)))

    return search


def nearest_vectors(table: DataFrame, queries, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest cosine to each query, itself left out.

    ``queries`` is a condition on ``vec_id``. The score is the cosine of the original
    vectors in double precision. Rows without an id, and vectors that are null, empty, zero
    or hold a null or non-finite component, take no part. Ties go to the smaller id; a query
    with fewer candidates has fewer rows; other columns are ignored.
    """
    vectors = whole_vectors(table, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    return best_matches(vectors, vectors.filter(queries), k, "double", _tile(k))
