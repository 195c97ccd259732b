"""Text quality learned from trusted good texts and unlabelled web text.

Only good examples are trusted. Unlabelled text is a mix of good and bad, and the
share of good text in it (the class prior) is estimated from the labelled rows. A
small network minimises the non-negative unbiased risk: what unlabelled text costs as
bad, less the part that good text has in it; where that difference falls below zero,
the step goes back, so the network can't fit single unlabelled texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.llm.training_rows import drawn_labels
from rxaudit.session import ship_package


@dataclass(frozen=True)
class QualityModel:
    """Means and deviations of the text measures, and the weights of a network with one hidden layer."""

    mean: np.ndarray
    deviation: np.ndarray
    layers: tuple[np.ndarray, ...]

    def scores(self, measures: np.ndarray) -> np.ndarray:
        x = np.clip((measures - self.mean) / self.deviation, -8, 8)
        w1, b1, w2, b2 = self.layers
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)))


_SYMBOLS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\", np.uint8)


def measures(text: str | None) -> np.ndarray:
    """Numbers that describe the form of a whole text, for any language: its length,
    the shares of kinds of characters, the lengths of words, and how often words repeat."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    words = data.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    often = Counter(words).most_common(1)[0][1] if words else 0
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    few = np.array([
        np.log1p(len(data)), np.log1p(len(words)), letters / size, counts[65:91].sum() / max(letters, 1),
        counts[48:58].sum() / size, counts[10] / n, counts[_SYMBOLS].sum() / size, lengths.mean(), lengths.std(),
        np.log1p(lengths.max()), len(set(words)) / n, len(set(words)) / np.sqrt(n), often / n, repeats / n])
    return np.concatenate([few, np.sqrt(counts[_SYMBOLS] / n)])


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", prior: float | None = None, max_good: int = 20_000,
                max_unlabelled: int = 20_000, steps: int = 600, hidden: int = 24, seed: int = 7) -> QualityModel:
    """Fit on at most ``max_good`` documents labelled 1 and ``max_unlabelled`` of all documents, drawn by hash.

    ``prior`` is the share of good text among the unlabelled; by default it is that
    among the labelled rows. Without good or unlabelled documents every score is ``prior``.
    """
    ship_package(documents.sparkSession, "rxaudit")
    if prior is None:
        prior = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
        prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    good = stored(drawn_labels(labels.filter(F.col(label_col) == 1), id_col, label_col, max_good), "good")
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    others = stored(docs.select("id").filter("id is not null")
                    .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_unlabelled)
                    .select("id", F.lit(0).alias("label")).distinct(), "others")
    rows = (docs.join(F.broadcast(good.union(others)), "id")
            .select("label", F.arrow_udf(_measured, "array<double>")("text").alias("x")).toPandas())
    label = rows["label"].to_numpy()
    if not (label == 1).any() or not (label == 0).any():
        width = len(measures(""))
        zero = np.zeros((width, 1))
        return QualityModel(np.zeros(width), np.ones(width), (zero, np.zeros(1), np.zeros(1), np.log(prior / (1 - prior))))
    x = np.stack(rows["x"].to_list())
    return _fit_network(x[label == 1], x[label == 0], prior, steps, hidden, seed)


def _measured(texts: pa.Array) -> pa.Array:
    return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))


def _fit_network(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int, hidden: int, seed: int) -> QualityModel:
    """Minimise prior * cost(good as good) + max(0, cost(mixed as bad) - prior * cost(good as bad)) with Adam."""
    rng = np.random.default_rng(seed)
    mean, deviation = mixed.mean(0), mixed.std(0) + 1e-6
    x = np.clip((np.concatenate([good, mixed]) - mean) / deviation, -8, 8)
    n = len(good)
    is_good = np.arange(len(x)) < n
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden),
              np.array(np.log(prior / (1 - prior)))]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        odds = np.clip(inner @ layers[2] + layers[3], -30, 30)
        p = 1 / (1 + np.exp(-odds))
        as_bad = np.logaddexp(0, odds)
        excess = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        slope_bad = np.where(is_good, -prior * p / n, p / (len(x) - n))
        slope = np.where(is_good, prior * (p - 1) / n, 0.0) + slope_bad if excess >= 0 else -slope_bad
        back = np.outer(slope, layers[2]) * (1 - inner ** 2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ slope + 1e-4 * layers[2], slope.sum()]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, deviation, tuple(layers))


def quality(model: QualityModel, text: Column | str) -> Column:
    """The chance, from 0 to 1, that the whole text is good; null and empty texts have a score too."""

    def judge(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.scores(np.stack([measures(t.as_py()) for t in texts])), pa.float64())

    return F.arrow_udf(judge, "double")(text)
