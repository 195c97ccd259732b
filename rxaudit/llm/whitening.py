"""Whitening vectors: turning them so that their components vary alike and independently.

Entries become whole numbers, so that equal vectors are found exactly and means have no
rounding errors. Each different vector is fitted and whitened once, however many rows
have it, and its result is joined back to them. Tasks add up the products of centred
entries in blocks; what they return is as long as a vector is wide, whatever the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.llm.tiles import whole_vectors
from rxaudit.session import ship_package

KEY = ["key_1", "key_2"]
LONGEST = np.iinfo(np.int64).max


def _by_size(batch: pa.RecordBatch):
    """The rows of vectors that had the same length at first: the length, a matrix, the weights, and where they stand."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        matrix = batch["x"].take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)
        yield size, matrix, batch["weight"].to_numpy()[at], at


def _summed(rows: DataFrame, work, kind: str) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors, the weight and the matrix that ``work`` adds up; tasks add up theirs before."""
    def task(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for size, x, weight, _ in _by_size(batch):
                total = sums.setdefault(size, [0, 0])
                total[0] += int(weight.sum())
                total[1] = total[1] + work(size, x, weight)
        for size, (weight, matrix) in sums.items():
            yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "weight": pa.array([weight], pa.int64()),
                                              "sums": [matrix.ravel()]})

    parts = rows.select("x", "weight", "size").mapInArrow(task, f"size int, weight bigint, sums array<{kind}>")
    sums = (parts.select("size", "weight", F.posexplode("sums").alias("at", "value")).groupBy("size", "at")
            .agg(F.sum("weight").alias("weight"), F.sum("value").alias("value")).toPandas().sort_values("at"))
    return {int(size): (int(part["weight"].iloc[0]), part["value"].to_numpy()) for size, part in sums.groupby("size")}


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each entry from its mean: a whole number, so exact."""
    return n * x - sums


def _components(n: int, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """What turns centred vectors into their first components, and each one's share of all variance."""
    size = int(len(products) ** 0.5)
    values, vectors = np.linalg.eigh(products.reshape(size, size) / n)
    order = [i for i in np.argsort(-values)[:most] if values[i] > 1e-12 * values[-1]]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 16, scale: int = 64,
           shift: int = 1_000_000, by_count: bool = False, hot: int = 1024) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of every vector and component.

    Entries c become x = floor(scale * c) + shift. The fit has each different x vector once
    or, if ``by_count``, as often as rows have it; ``n`` is its weight. Components up to
    ``most`` are numbered from the one that explains most; those in which the vectors
    don't differ are left out. ``deviation`` adds up (n * x - sum of x)**2 exactly, and is
    null beyond a long. ``identity_error`` is the largest difference between the
    covariance of ``whitened`` and the identity.

    Vectors that are null, empty, or hold an entry that is null, not finite or 2**40 or
    more in size have no rows; neither have rows without an id. Repeated rows have theirs
    each; vectors of different lengths are fitted apart; other columns are ignored. Vectors
    that one in ``hot`` rows has are few, and sent to all tasks.
    """
    spark = table.sparkSession
    ship_package(spark, "rxaudit")
    rows = whole_vectors(table, id_col, vector_col).filter(F.forall("vector", lambda c: F.abs(c) < 2.0 ** 40))
    rows = rows.select("vec_id", F.transform("vector", lambda c: F.floor(scale * c) + shift).alias("x"))
    rows = rows.withColumns({KEY[0]: F.xxhash64("x"), KEY[1]: F.xxhash64(F.lit(1), "x")})
    different = stored(rows.groupBy(*KEY).agg(F.first("x").alias("x"), F.count("*").alias("rows")), "vectors")
    different = different.withColumns({"weight": F.col("rows") if by_count else F.lit(1).cast("bigint"), "size": F.size("x")})

    sums = _summed(different, lambda size, x, weight: weight @ x, "bigint")
    means = {size: (n, total.astype(np.int64)) for size, (n, total) in sums.items()}

    def products(size, x, weight):
        centred = _centred(x, *means[size]) / means[size][0]
        return (centred * weight[:, None]).T @ centred

    fits = {size: _components(n, total, most) for size, (n, total) in _summed(different, products, "double").items()}

    def apply(batches):
        for batch in batches:
            deviations, whitened = [None] * len(batch), [None] * len(batch)
            for size, x, _, at in _by_size(batch):
                centred = _centred(x, *means[size])
                fits_long = (centred.astype(float) ** 2).sum(1) < LONGEST * 0.999
                for i, deviation, small, turned in zip(at, (centred * centred).sum(1).tolist(), fits_long,
                                                       centred / means[size][0] @ fits[size][0]):
                    deviations[i], whitened[i] = deviation if small else None, turned
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in (*KEY, "rows", "weight", "size")} | {
                "deviation": pa.array(deviations, pa.int64()), "x": pa.array(whitened, pa.list_(pa.float64()))})

    done = stored(different.mapInArrow(apply, "key_1 bigint, key_2 bigint, rows bigint, weight bigint, size int, "
                                              "deviation bigint, x array<double>"), "whitened")
    errors = {}
    for size, (n, total) in _summed(done.filter(F.size("x") > 0), lambda size, x, weight: (x * weight[:, None]).T @ x, "double").items():
        width = len(fits[size][1])
        errors[size] = float(np.abs(total.reshape(width, width) / n - np.eye(width)).max())
    fitted = [(size, means[size][0], fits[size][1].tolist(), error) for size, error in errors.items()]
    fitted = F.broadcast(spark.createDataFrame(fitted, "size int, n bigint, share array<double>, identity_error double"))

    all_rows = done.agg(F.sum("rows")).first()[0] or 0
    hot = done.filter(F.col("rows") >= all_rows / hot)
    ids = rows.select("vec_id", *KEY)
    joined = ids.join(F.broadcast(hot), KEY).unionByName(ids.join(F.broadcast(hot.select(*KEY)), KEY, "left_anti").join(done, KEY))
    return (joined.join(fitted, "size").select("vec_id", "n", "deviation", "identity_error", "share", F.posexplode("x").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get("share", "at").alias("explained"), "identity_error"))
