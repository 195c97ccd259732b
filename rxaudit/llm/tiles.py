"""Comparing a set of query vectors with all vectors, tile by tile.

The vectors are dealt into parts by a hash of their id, and so are the queries. Each
pair of parts is a tile, worked on by one task; a task holds no more than the two
parts, whose sizes don't grow with the table. The best rows of each tile are merged
into those of each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.session import ship_package

MATCHES = "query_id long, vec_id long, score {}"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector has components, all of them finite, and whose id isn't null."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter("vec_id is not null and vector is not null and size(vector) > 0").filter(finite))


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
                 tile: Callable[..., tuple], part_rows: int = 8192,
                 query_rows: int = 2048) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` highest scores of each query, ties to the smaller id.

    ``vectors`` and ``queries``: ``(vec_id, vector)``. ``tile`` gets the ids and the matrix
    of a tile's vectors, then those of its queries, and returns the query ids, vector ids
    and scores of the best ``k`` of the tile for each query. Vectors meet queries of their own length; rows
    that repeat a query's id are one query, and none of them is its match.
    """
    ship_package(vectors.sparkSession, "rxaudit")
    vectors, queries = stored(vectors, "vectors"), stored(queries.dropDuplicates(["vec_id"]), "queries")
    parts = max(1, math.ceil(vectors.count() / part_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    here = vectors.withColumns({"length": F.size("vector"),
                                "part": F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int"),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    asked = queries.withColumns({"length": F.size("vector"),
                                 "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"),
                                 "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})

    def work(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = tile(*(x for side in (left, right) for x in (side["vec_id"].to_numpy(), np.stack(side["vector"]))))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best)))

    keys = ("part", "block", "length")
    found = here.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(work, MATCHES.format(score_type))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The rows with the ``k`` highest scores of each query, ties to the smaller id, best first."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    first = np.searchsorted(queries, queries)
    keep = np.arange(len(queries)) - first < k
    return queries[keep], ids[keep], scores[keep]


def worst_kept(queries: np.ndarray, scores: np.ndarray, count: int, k: int) -> np.ndarray:
    """For each of ``count`` queries its k-th best score, or minus infinity while it has fewer."""
    out = np.full(count, -np.inf)
    last = np.flatnonzero(np.arange(len(queries)) - np.searchsorted(queries, queries) == k - 1)
    out[queries[last]] = scores[last]
    return out
