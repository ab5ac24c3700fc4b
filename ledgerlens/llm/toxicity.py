"""Toxicity from confirmed toxic texts and unlabelled ones.

Few corpora have texts that someone has confirmed as harmless.  Non-negative
positive-unlabelled learning does without: with the share of toxic texts known,
the loss over harmless texts is that over unlabelled texts less what toxic ones
add to it, and an estimate below zero, a sign of overfitting, is pushed back up.

Texts are judged by whole words, which catch insults made of harmless pieces, and by
n-grams inside words, which catch other forms of an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.session import materialize

WIDTH = 5
#: Marks the keys of whole words, which lie above those of all n-grams.
WORD = np.uint64(1 << tx.KEY_BITS - 1)


class Model(NamedTuple):
    """Words and byte n-grams that tell toxic texts from others, in order, their weights, and the weight of any text."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(run: tx.Run) -> tuple[np.ndarray, np.ndarray]:
    """Texts and keys of all words, and of the n-grams that lie in one word, or in one and the space beside it."""
    text, values = tx.byte_ngrams(tx.PLAIN[run.data], run.offsets, WIDTH)
    inner = np.ones(len(values), bool)
    for place in range(1, WIDTH - 1):
        inner &= (values >> np.uint64(8 * place)).astype(np.uint8) != 32
    words, keys = tx.plain_words(run)
    keys = keys >> np.uint64(64 - tx.KEY_BITS + 1) | WORD
    return np.concatenate([text[inner], words.text]), np.concatenate([values[inner], keys])


def _found(run: tx.Run, grams: tx.Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Texts and distinct places in ``grams`` of the n-grams that occur."""
    text, values = _grams(run)
    there, place = grams.find(values)
    both = np.unique(text[there].astype(np.int64) * len(grams.keys) + place)
    return both // len(grams.keys), both % len(grams.keys)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_non_negative(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, decay: float = 1e-5) -> np.ndarray:
    """Weights of the linear model with the least non-negative risk.

    ``text`` and ``feature`` pair each text with the features that it has, and ``toxic`` tells for each text whether it
    is a confirmed one.  A text without any feature has the probability ``prior``.  With the logistic loss the risk is
    convex, so weak signs that only tell together find their weights too.  Steps are Adam's over all texts.
    """
    weights, intercept = np.zeros(int(feature.max()) + 1), np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    confirmed, others = toxic.sum(), (~toxic).sum()
    share = np.bincount(feature, toxic[text], len(weights)) / confirmed
    for step in range(1, steps + 1):
        margin = np.bincount(text, weights[feature], len(toxic)) + intercept
        q, loss = _sigmoid(margin), np.logaddexp(0, margin)
        rise_p = np.bincount(feature, (q * toxic)[text], len(weights)) / confirmed
        rise_u = np.bincount(feature, (q * ~toxic)[text], len(weights)) / others
        harmless, rest = loss[~toxic].mean() - prior * loss[toxic].mean(), rise_u - prior * rise_p
        move = rest + prior * (rise_p - share) if harmless >= 0 else -rest
        move += decay * weights
        first, second = 0.9 * first + 0.1 * move, 0.999 * second + 0.001 * move**2
        # Each feature was chosen because it speaks for toxicity, so none may speak against it.
        weights = np.maximum(0, weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8))
    return weights


def fit_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, texts: int = 4000, evidence: float = 5.0) -> Model:
    """Fit the model on up to ``texts`` confirmed toxic texts and twice as many others from ``docs``.

    ``docs`` has doc_id and text, ``toxic`` the doc_id of confirmed texts; ``prior`` is the share of toxic texts in
    ``docs``.  The texts are those with the lowest hashes of doc_id.  Features are words and five-byte n-grams of
    which, by ``prior``, over 60% of the texts are toxic, and that are so much more frequent in toxic texts than in
    others that chance has odds of under about 1 to exp(``evidence``).  Each is judged by itself, so an insult counts
    however rare it is beside others.  Without toxic texts every score is near ``prior``.
    """
    prior = float(np.clip(prior, 1e-4, 0.9))
    ids = lambda rows, most: rows.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = ids(toxic, texts).withColumn("toxic", F.lit(True)).union(ids(docs.where("text is not null"), 2 * texts).withColumn("toxic", F.lit(False)))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(16), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    empty = Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return empty

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_numpy(zero_copy_only=False)
            for run in tx.runs(batch.column(0)):
                text, values = _grams(run)
                both = np.unique(text.astype(np.uint64) << np.uint64(tx.KEY_BITS) | values)
                kind = kinds[run.first : run.last][(both >> np.uint64(tx.KEY_BITS)).astype(np.int64)]
                grams, place = np.unique(both & np.uint64((1 << tx.KEY_BITS) - 1), return_inverse=True)
                yield pa.RecordBatch.from_pydict({"gram": grams.astype(np.int64), "toxic": np.bincount(place, kind, len(grams)).astype(np.int64), "other": np.bincount(place, ~kind, len(grams)).astype(np.int64)})

    found, others = F.sum("toxic"), F.sum("other")
    # What toxic texts would hold if they were like the others, and how unlikely more than that is.
    usual = (others + 0.5) * (sizes[True] / sizes[False])
    surprise = found * F.log(found / usual) - found + usual
    telling = (found > usual) & (prior * found / sizes[True] > 0.6 * others / sizes[False]) & (surprise > evidence)
    grams = sample.select("text", "toxic").mapInArrow(count, "gram long, toxic long, other long").groupBy("gram").agg(telling.alias("telling"))
    grams = np.sort(grams.where("telling").select("gram").toPandas()["gram"].to_numpy(np.uint64))
    if not len(grams):
        return empty
    rows = sample.select("toxic", _feature_lists(F.col("text"), grams).alias("found")).toArrow()
    lists = rows["found"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    weights = fit_non_negative(text, lists.flatten().to_numpy(), rows["toxic"].to_numpy(), prior)
    return empty._replace(grams=grams[: len(weights)], weights=weights)


def _feature_lists(text: Column, grams: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        known, ends, places = tx.Lookup(grams), [np.zeros(1, np.int64)], []
        for run in tx.runs(texts):
            row, place = _found(run, known)
            ends.append(np.cumsum(np.bincount(row, minlength=run.last - run.first)) + ends[-1][-1])
            places.append(place)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate([*places, []]).astype(np.int32)))

    return features(text)


def toxicity_of(text: Column, model: Model, spark) -> Column:
    """Probability from 0 to 1 that a text is toxic; null texts count as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        grams, weights, intercept = shared.value
        known, margins = tx.Lookup(grams), np.zeros(len(texts))
        for run in tx.runs(texts):
            row, place = _found(run, known)
            margins[run.first : run.last] = np.bincount(row, weights[place], run.last - run.first)
        return pa.array(_sigmoid(margins + intercept))

    return score.asNondeterministic()(text)
