"""Toxic passages: word runs whose log-odds add up to more than chance allows.

A word's weight is the log-odds of seeing it in toxic against clean documents. The
counts are smoothed by a Dirichlet prior that follows the word's share of the whole
corpus, and words without a clear preference weigh nothing. A fixed cost for every word
makes ordinary text lose, so that each maximal run with a positive sum is a passage
that stands out. The best run of a clean text of n words follows an extreme-value
distribution, which turns a run's sum into the chance to meet it in clean text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.llm.training_rows import drawn_labels
from rxaudit.session import ship_package

WORD = re.compile(r"\w+")
PASSAGES = "array<struct<start:int,end:int,weight:double,chance:double>>"
RESULT = f"struct<score:double,passages:{PASSAGES}>"
_ARROW = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64()), ("chance", pa.float64())])))])


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the cost of a word, the extreme-value fit of clean texts, and the final logistic curve."""

    weights: dict[str, float]
    cost: float
    location: float = 0.0
    scale: float = 1.0
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)


def maximal_runs(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(start, end, sum)`` of a sequence, in linear time.

    No run can be extended or cut to gain weight, and none overlap. Only the positive
    weights are visited; sums over the gaps between them come from the running total.
    """
    total = np.concatenate([[0.0], np.cumsum(weights)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last run with less before
    for i in np.flatnonzero(weights > 0).tolist():
        start, end, before, after = i, i + 1, float(total[i]), float(total[i + 1])
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= after:
                runs.append((start, end, before, after, j))
                break
            start, before = runs[j][0], runs[j][2]
            del runs[j:]
    return [(start, end, after - before) for start, end, before, after, _ in runs]


def _runs_of(model: ToxicityModel, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
    words = WORD.findall(text.lower()) if text else []
    get = model.weights.get
    weights = np.fromiter((get(w, 0.0) for w in words), np.float64, len(words)) - model.cost
    return len(words), maximal_runs(weights)


def _count_words(batches):
    """For each word, the toxic, clean and all documents that hold it."""
    counts = {1: Counter(), 0: Counter(), None: Counter()}

    def rows():
        names = list(set().union(*counts.values()))
        yes, no, rest = ([counts[k][w] for w in names] for k in (1, 0, None))
        for c in counts.values():
            c.clear()
        return pa.record_batch({"word": pa.array(names, pa.string()), "toxic": pa.array(yes, pa.int64()),
                                "clean": pa.array(no, pa.int64()), "other": pa.array(rest, pa.int64())})

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            if text := text.as_py():
                counts[label].update(set(WORD.findall(text.lower())))
        if sum(map(len, counts.values())) > 1_000_000:
            yield rows()
    yield rows()


def _features(n: int, best: float, total: float, model: ToxicityModel) -> tuple[float, float]:
    """The extreme-value surprise of the best run, and the weight of all runs."""
    return (-math.log(_chance(best, n, model)), math.log1p(total)) if best > 0 else (0.0, 0.0)


def _chance(weight: float, n: int, model: ToxicityModel) -> float:
    """How likely a clean text of ``n`` words has a run at least this heavy."""
    z = (weight - model.scale * math.log(max(n, 1)) - model.location) / model.scale
    return max(-math.expm1(-math.exp(min(-z, 700.0))), 1e-12)


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with an intercept and a slight pull to zero, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labels: int = 100_000, max_words: int = 50_000, prior: float = 100.0,
                 clear: float = 2.6, cost: float = 0.5) -> ToxicityModel:
    """Learn from the documents that have a label (1 toxic, 0 clean).

    At most ``max_labels`` labelled rows take part, and the ``max_words`` words with the
    clearest preference (``clear`` standard errors or more) are kept, so the model has a
    fixed size. The prior of each word is counted over all documents and weighs as much
    as ``prior`` of them. Without toxic or without clean labels every score is 0.
    """
    ship_package(documents.sparkSession, "rxaudit")
    drawn = F.broadcast(stored(drawn_labels(labels, id_col, label_col, max_labels), "labels"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(drawn, "id", "left")
    counts = (texts.select("text", "label").mapInArrow(_count_words, "word string, toxic long, clean long, other long")
              .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "other"))))
    sizes = texts.groupBy("label").count().collect()
    n = {row["label"]: row["count"] for row in sizes}
    if not n.get(1) or not n.get(0):
        return ToxicityModel({}, cost, curve=(-math.inf, 0.0, 0.0))
    pull = prior * (F.col("toxic") + F.col("clean") + F.col("other")) / sum(n.values())
    toxic, clean = F.col("toxic") + pull, F.col("clean") + pull

    def odds(held, total):
        return F.log(held / F.greatest(F.lit(total + prior) - held, F.lit(0.5)))

    weight = odds(toxic, n[1]) - odds(clean, n[0])
    words = (counts.filter("toxic + clean > 0").select("word", weight.alias("weight"), (weight / F.sqrt(1 / toxic + 1 / clean)).alias("z"))
             .filter(F.abs("z") >= clear).orderBy(F.abs("z").desc(), "word").limit(max_words).collect())
    model = ToxicityModel({row["word"]: row["weight"] for row in words}, cost)

    known = texts.filter("label is not null").select("text", "label").mapInArrow(
        _best_runs(model), "label int, words long, best double, total double").toPandas()
    best, size = known["best"].to_numpy(), np.log(known["words"].clip(lower=1).to_numpy())
    label = known["label"].to_numpy()
    usual = (label == 0) & (best > 0)
    scale = max(0.2, float(np.std(best[usual])) * math.sqrt(6) / math.pi) if usual.any() else 1.0
    location = -scale * math.log(float(np.mean(np.exp(-(best - scale * size)[label == 0] / scale))))
    model = replace(model, location=location, scale=scale)
    features = np.array([_features(int(w), b, t, model) for w, b, t in known[["words", "best", "total"]].to_numpy()])
    return replace(model, curve=_logistic(features, label))


def _best_runs(model: ToxicityModel):
    def runs(batches):
        for batch in batches:
            found = [_runs_of(model, t.as_py()) for t in batch.column("text")]
            yield pa.record_batch({
                "label": batch.column("label"), "words": pa.array([n for n, _ in found], pa.int64()),
                "best": pa.array([max((r[2] for r in runs), default=0.0) for _, runs in found], pa.float64()),
                "total": pa.array([sum(r[2] for r in runs) for _, runs in found], pa.float64())})

    return runs


def toxicity(model: ToxicityModel, text: Column | str, chance: float = 0.01) -> Column:
    """A struct: ``score`` from 0 to 1, and the toxic ``passages`` of the whole text.

    A passage has the character positions where it starts and ends, its weight, and the
    chance to meet so heavy a run in a clean text as long; only those below ``chance``
    are listed. A null or empty text has no passage and the score of a text without runs.
    """

    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            n, runs = _runs_of(model, value)
            features = _features(n, max((r[2] for r in runs), default=0.0), sum(r[2] for r in runs), model)
            odds = sum(b * x for b, x in zip(model.curve, (1.0, *features)))
            runs = [(*r, _chance(r[2], n, model)) for r in runs]
            runs = [r for r in runs if r[3] < chance]
            if runs:
                spans = [m.span() for m in WORD.finditer(value)]
                runs = [(spans[a][0], spans[b - 1][1], w, p) for a, b, w, p in runs]
            out.append({"score": 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0,
                        "passages": [dict(zip(("start", "end", "weight", "chance"), r)) for r in runs]})
        return pa.array(out, _ARROW)

    return F.arrow_udf(judge, RESULT)(text)
