"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram is the product
(binding) of its letters' vectors, each shifted by its place; a text is the sum
(bundle) of its n-grams, and a language the bundle of all its texts.  A text gets
the language whose bundle has the highest cosine with its own.

A dot product spreads over a sum, so each n-gram's dot products with the few
language bundles are computed once, as a table.  A text's own length uses that
vectors of different n-grams are nearly orthogonal: it is that of its counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

SYMBOLS = 64
WIDTH = 3
GRAMS = SYMBOLS**WIDTH
UNKNOWN = "und"


class Profiles(NamedTuple):
    """Languages, and each n-gram's share in the cosine with each of them (n-grams x languages)."""

    languages: list[str]
    shares: np.ndarray


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point: 1 to 26 for a to z, higher ones shared by other letters, 0 for the rest."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            table[code] = small - 96 if 97 <= small <= 122 else 27 + small % (SYMBOLS - 27)
    return table


def _gram_counts(run: tx.Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram and count of each n-gram in a run; anything between words is one gap, as is either end of a text."""
    codes = np.frombuffer(run.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])[run.offsets]
    symbols = _symbols()[codes]
    text = np.repeat(np.arange(len(heads) - 1, dtype=np.int64), np.diff(heads))
    keep = symbols > 0
    keep[1:] |= keep[:-1] & (text[1:] == text[:-1])
    symbols, text = symbols[keep].astype(np.int64), text[keep]
    # With a gap at both ends, a single letter makes an n-gram.
    first, last = np.append(True, text[1:] != text[:-1])[: len(text)], np.append(text[1:] != text[:-1], True)[: len(text)]
    gaps = np.concatenate([np.flatnonzero(first), np.flatnonzero(last & (symbols > 0)) + 1])
    owners = np.concatenate([text[first], text[last & (symbols > 0)]])
    symbols, text = np.insert(symbols, gaps, 0), np.insert(text, gaps, owners)
    size = max(0, len(symbols) - WIDTH + 1)
    grams = text[:size] * GRAMS
    for place in range(WIDTH):
        grams += symbols[place : place + size] * SYMBOLS ** (WIDTH - 1 - place)
    found, counts = np.unique(grams[text[:size] == text[len(text) - size :]], return_counts=True)
    return found // GRAMS, found % GRAMS, counts


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang", dimensions: int = 2048) -> Profiles:
    """Bundle the n-grams of all rows with a text and a language.

    Tasks sum n-gram counts before the shuffle; the driver gets one row for each language and n-gram that occur
    together, at most 262,144 a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            for run in tx.runs(batch.column(0)):
                row, gram, n = _gram_counts(run)
                kinds = names.indices.to_numpy()[run.first : run.last][row]
                for kind in np.unique(kinds):
                    total = totals.setdefault(names.dictionary[int(kind)].as_py(), np.zeros(GRAMS, np.int64))
                    total += np.bincount(gram[kinds == kind], n[kinds == kind], GRAMS).astype(np.int64)
        for name, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": total[grams]})

    known = docs.select(F.col(text).alias("t"), F.col(language).alias("l")).where("t is not null and l is not null")
    counts = known.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))
    shifted = [np.roll(letters, WIDTH - 1 - place, axis=1) for place in range(WIDTH)]
    vectors = shifted[0][:, None, None] * shifted[1][None, :, None]
    bundles = np.zeros((len(languages), dimensions), np.float32)
    shares = np.zeros((GRAMS, len(languages)), np.float32)
    weights = np.zeros((len(languages), GRAMS), np.float32)
    weights[np.searchsorted(languages, counts["language"].to_numpy(str)) if languages else [], counts["gram"].to_numpy(int)] = counts["n"]
    block = SYMBOLS ** (WIDTH - 1)
    for first in range(SYMBOLS):
        bundles += weights[:, first * block : (first + 1) * block] @ (vectors[first] * shifted[2][None]).reshape(block, dimensions)
    bundles /= np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9) * np.sqrt(dimensions)
    for first in range(SYMBOLS):
        shares[first * block : (first + 1) * block] = (vectors[first] * shifted[2][None]).reshape(block, dimensions) @ bundles.T
    return Profiles(languages, shares)


def language_of(text: Column, profiles: Profiles, spark) -> Column:
    """Struct of the likeliest language and its cosine, cut to 0 to 1.

    A text that is null, empty or without letters has the language ``und`` and score 0; so has every text if no
    language was learned.  Ties go to the first language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("language string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        languages, shares = shared.value
        best, scores = np.full(len(texts), len(languages)), np.zeros(len(texts))
        for run in tx.runs(texts) if languages else ():
            row, gram, n = _gram_counts(run)
            count = run.last - run.first
            dots = np.stack([np.bincount(row, n * shares[gram, k], count) for k in range(len(languages))])
            length = np.sqrt(np.bincount(row, n.astype(float) ** 2, count))
            there = length > 0
            best[run.first : run.last][there] = dots.argmax(0)[there]
            scores[run.first : run.last][there] = (dots.max(0)[there] / length[there]).clip(0, 1)
        names = pa.array([*languages, UNKNOWN]).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(scores)], ["language", "score"])

    return detect.asNondeterministic()(text)
