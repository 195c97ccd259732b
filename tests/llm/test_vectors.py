"""Vector searches against brute force, with odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxaudit.llm.inner_products import largest_products
from rxaudit.llm.nearest_vectors import nearest_vectors
from rxaudit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[10][1]) for i in range(400, 520)]
    rows += [(600, None), (650, [1.0, None] + [0.0] * 6), (700, [float("nan")] * 8), (750, [float("inf")] * 8),
             (800, [0.0] * 8), (None, rows[0][1]), (850, [])]
    return [(*r, "clash") for r in rows]


def brute(rows, score):
    good = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    out = []
    for query, q in (x for x in good if x[0] % 50 == 0):
        best = sorted((-s, i) for i, v in good if i != query and (s := score(q, v)) is not None)[:5]
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


def test_largest_products(spark, vectors):
    got = largest_products(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == brute(vectors, lambda a, b: int(np.floor(256 * a) @ np.floor(256 * b)))


def test_nearest_vectors(spark, vectors):
    def cosine(a, b):
        size = np.sqrt((a * a).sum() * (b * b).sum())
        return round(float((a * b).sum() / size), 9) if size else None

    got = nearest_vectors(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert [(*r[:3], round(r[3], 9)) for r in sorted(map(tuple, got))] == brute(vectors, cosine)


def test_empty_and_single(spark):
    for rows in ([], [(0, [1.0, 2.0], "")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert largest_products(table, F.lit(True)).count() == nearest_vectors(table, F.lit(True)).count() == 0


@pytest.mark.parametrize("by_count, hot", [(False, 1024), (True, 2)])
def test_whitened_vectors(spark, vectors, by_count, hot):
    good = {}
    for i, v, _ in vectors + [(10, vectors[10][1], "clash")]:
        if i is not None and v and None not in v and np.isfinite(v).all():
            good.setdefault(i, []).append([int(np.floor(64 * c)) + 1000000 for c in v])
    x = np.array([v for rows in good.values() for v in rows], object)
    x = x if by_count else np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(x), x.sum(0)
    centred = ((n * x - sums) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    table = spark.createDataFrame(vectors + [(10, vectors[10][1], "clash")], SCHEMA)
    got = whiten(table, most=5, by_count=by_count, hot=hot).toPandas()
    assert len(got) == 5 * sum(map(len, good.values())) and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    for component, part in got.groupby("component"):
        value, axis = values[-component], axes[:, -component]
        assert np.allclose(part["explained"], value / values.sum())
        expected = np.array([float(((n * np.array(good[i][0], object) - sums) / n) @ axis) for i in part["vec_id"]]) / np.sqrt(value)
        assert np.allclose(part["whitened"], expected) or np.allclose(part["whitened"], -expected)
        assert part["deviation"].tolist() == [((n * np.array(good[i][0], object) - sums) ** 2).sum() for i in part["vec_id"]]


def test_whitening_without_variance(spark):
    for rows in ([], [(0, [1.0, 2.0], "")], [(0, [1.0, 2.0], ""), (1, [1.0, 2.0], "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = [(i, [float(i), 2.0 * i], "") for i in range(9)] + [(20, [float("nan"), 1.0], ""), (21, [1.0, 2.0, 3.0], "")]
    assert {tuple(r) for r in whiten(spark.createDataFrame(line, SCHEMA)).select("component", "explained", "n").collect()} == {(1, 1.0, 9)}
