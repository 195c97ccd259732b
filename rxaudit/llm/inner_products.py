"""Exact search for the largest inner products.

Within a tile the vectors are visited from the longest to the shortest. They and the
queries are rotated onto the principal directions of the tile, so that the first few
coordinates hold most of each product. By the Cauchy-Schwarz inequality the rest adds
at most the product of the remaining lengths: where the sum can't reach a query's k-th
best, the pair is skipped, and once the lengths alone can't, so is all that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.tiles import best_matches, best_rows, whole_vectors, worst_kept


def _tile(k: int, share: float = 0.8, step: int = 512):
    def search(ids, vectors, query_ids, queries):
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, spread, axes = np.linalg.svd(vectors.T @ vectors)
        head = 1 + int(np.searchsorted(np.cumsum(spread), share * spread.sum()))
        turned, asked = vectors @ axes.T, queries @ axes.T
        length, rest = np.linalg.norm(vectors, axis=1), np.linalg.norm(turned[:, head:], axis=1)
        ask_length, ask_rest = np.linalg.norm(queries, axis=1), np.linalg.norm(asked[:, head:], axis=1)
        kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            # Rounding in the rotated sums must not lose a pair that ties with the k-th best.
            least = worst_kept(kept[0], kept[2], len(queries), k) - 1e-9 * (1 + ask_length * length[0])
            open_ = np.flatnonzero(ask_length * length[start] >= least)
            if not len(open_):
                break
            bound = asked[open_, :head] @ turned[part, :head].T + np.outer(ask_rest[open_], rest[part])
            q, v = np.nonzero((bound >= least[open_, None]) & (query_ids[open_, None] != ids[None, part]))
            q, v = open_[q], v + start
            scores = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 65536]], vectors[v[i:i + 65536]])
                                     for i in range(0, max(len(q), 1), 65536)])
            kept = best_rows(*(np.concatenate(x) for x in zip(kept, (q, ids[v], scores))), k)
        return query_ids[kept[0]], kept[1], kept[2].astype(np.int64)

    return search


def largest_products(table: DataFrame, queries, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                     scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query with all other rows.

    ``queries`` is a condition on ``vec_id``. Components are turned into the integers
    floor(scale * x); products are exact up to 2**53. Rows without an id, and vectors that
    are null, empty or hold a null or non-finite component, take no part. Ties go to the
    smaller id; a query with fewer candidates has fewer rows; other columns are ignored.
    """
    vectors = whole_vectors(table, id_col, vector_col)
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return best_matches(vectors, vectors.filter(queries), k, "long", _tile(k))
