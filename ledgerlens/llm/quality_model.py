"""A text quality classifier: support vectors over naive Bayes features.

Features say which n-grams occur in a text: byte trigrams, and runs of four word
shapes (a shape notes capitals, symbols and a repeat of the word before).  Each
is scaled by the logarithm of how much more often good texts hold it than bad
ones, and a linear hinge-loss model over them is fitted by dual coordinate
descent.  A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
SHAPE_RUN = 4
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>!=~^@_{}[]\\/+"))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)


class Model(NamedTuple):
    """The log-count ratio and weight of each feature, and the logistic curve over the margin."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def _shapes(run: tx.Run) -> tuple[np.ndarray, np.ndarray]:
    """Text and shape of each word: 1 for all capitals, 2 for a symbol inside, 4 for a repeat."""
    found = tx.words(run)
    if not len(found.start):
        return found.text, found.text
    keys = tx.span_keys(run.data, found)
    # A word's bytes are those from its start to the next one's; the space between adds nothing.
    capitals, smalls, symbols = (np.add.reduceat(kind[run.data], found.start, dtype=np.int32) for kind in (_CAPITAL, _SMALL, _SYMBOL))
    repeats = np.zeros(len(keys), bool)
    repeats[1:] = (keys[1:] == keys[:-1]) & (found.text[1:] == found.text[:-1])
    return found.text, ((capitals > 1) & (smalls == 0)) + 2 * (symbols > 0) + 4 * repeats


def _features(run: tx.Run) -> tuple[np.ndarray, np.ndarray]:
    """Texts and distinct features of a run: hashed trigrams in the lower half, runs of shapes in the upper."""
    text, grams = tx.byte_ngrams(run.data, run.offsets, 3)
    grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - FEATURE_BITS)
    owner, shapes = _shapes(run)
    size = max(0, len(shapes) - SHAPE_RUN + 1)
    joined = np.full(size, FEATURES // 2)
    for k in range(SHAPE_RUN):
        joined += shapes[k : k + size] << (3 * k)
    inside = owner[:size] == owner[len(owner) - size :]
    found = np.unique(np.concatenate([text.astype(np.int64) << FEATURE_BITS | grams.astype(np.int64), owner[:size][inside] << FEATURE_BITS | joined[inside]]))
    return found >> FEATURE_BITS, found & (FEATURES - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, passes: int) -> np.ndarray:
    """Weights of the hinge-loss model: one dual variable a time is moved to its best value, within 0 and its cost."""
    weights, duals = np.zeros(FEATURES), np.zeros(len(rows))
    order = np.random.default_rng(3)
    squares = [max(float(v @ v), 1e-9) for v in values]
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i]) - 1
            moved = min(max(duals[i] - slack / squares[i], 0.0), costs[i])
            if moved != duals[i]:
                weights[rows[i]] += (moved - duals[i]) * signs[i] * values[i]
                duals[i] = moved
    return weights


def _curve(margins: np.ndarray, good: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that fits the margins best, with good texts weighing ``share``."""
    slope, intercept = 1.0, 0.0
    weights = np.where(good, share / max(good.sum(), 1), (1 - share) / max((~good).sum(), 1))
    for _ in range(50):
        p = _sigmoid(slope * margins + intercept)
        error, bend = weights * (p - good), weights * np.maximum(p * (1 - p), 1e-6)
        matrix = np.array([[bend @ margins**2 + 1e-4, bend @ margins], [bend @ margins, bend.sum() + 1e-6]])
        slope, intercept = np.array([slope, intercept]) - np.linalg.solve(matrix, [error @ margins + 1e-4 * slope, error.sum()])
    return float(max(slope, 0.0)), float(intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2500, passes: int = 12) -> Model:
    """Fit the model on up to ``per_class`` texts of either label.

    ``docs`` has doc_id and text, ``labels`` doc_id and the 0/1 label; rows with nulls are left out.  The rows are
    those with the lowest hashes of doc_id, so a rerun takes the same ones.  Only their feature numbers reach the
    driver.  With one label only, or none, every score is that label's share (or a half).
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    sample = [known.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1)]

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        ends, found = [np.zeros(1, np.int64)], []
        for run in tx.runs(texts):
            text, feature = _features(run)
            ends.append(np.cumsum(np.bincount(text, minlength=run.last - run.first)) + ends[-1][-1])
            found.append(feature)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate([*found, []]).astype(np.int32)))

    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
    table = chosen.select("doc_id", "label", features(F.col("text")).alias("features")).toArrow().sort_by("doc_id")
    good = table["label"].to_numpy() == 1
    rows = [row.values.to_numpy() for row in table["features"]]
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1) if sizes else 0.5
    if not 0 < good.sum() < len(good):
        return Model(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == kind]), minlength=FEATURES) for kind in (True, False)]
    ratios = np.log((counts[0] / (good.sum() + 2)) / (counts[1] / ((~good).sum() + 2)))
    values = [ratios[r] for r in rows]
    values = [v / max(np.linalg.norm(v), 1e-9) for v in values]
    weights = _descend(rows, values, np.where(good, 1.0, -1.0), np.full(len(rows), 1.0), passes)
    margins = np.array([weights[r] @ v for r, v in zip(rows, values, strict=True)])
    return Model(ratios.astype(np.float32), (weights * ratios).astype(np.float32), *_curve(margins, good, share))


def quality_of(text: Column, model: Model, spark) -> Column:
    """Probability from 0 to 1 that a text is good.  A null text counts as an empty one, whose margin is 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ratios, weights, slope, intercept = shared.value
        squares = ratios.astype(float) ** 2
        margins = np.zeros(len(texts))
        for run in tx.runs(texts):
            row, feature = _features(run)
            count = run.last - run.first
            length = np.sqrt(np.bincount(row, squares[feature], count))
            margins[run.first : run.last] = np.bincount(row, weights[feature], count) / np.maximum(length, 1e-9)
        return pa.array(_sigmoid(slope * margins + intercept))

    return score.asNondeterministic()(text)
