"""Finding benchmark passages in documents, word for word or rephrased.

Benchmark items become TF-IDF vectors, with document frequencies from the whole
corpus, and a randomised singular value decomposition gives the latent directions
they span.  Every document is read in overlapping windows; a window whose latent
vector has a high cosine with an item's is a candidate.  Candidates are confirmed
by the longest common subsequence of words, with a lower bar if the window also
holds the item's answer.

Items with hardly any word that is rare in the corpus are told apart by pairs of adjacent
words.  They have indexes of their own, so rare words of other items near a copy
cannot outweigh it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

STEP = 16
WINDOW_STEPS = 4
#: Items that one index holds; tasks keep an index in memory.  Larger benchmarks take an index for each so many.
INDEX_ITEMS = 20_000
#: Items with fewer different words that are rare in the corpus are found by their word pairs.
LEAST_RARE = 3
#: Numbers in the largest array of one comparison.
CELLS = 1 << 21


class Index(NamedTuple):
    """Items as word numbers in ``words``, the number of words in each one's answer, and latent vectors of items and terms.

    Terms are runs of ``width`` words; ``terms`` holds their keys in order.  Windows have ``steps`` steps or more.
    """

    ids: np.ndarray
    items: list[np.ndarray]
    answers: np.ndarray
    words: np.ndarray
    steps: int
    width: int
    terms: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray


def _items(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's word keys, and how many words its last sentence has."""
    found, answers = [], []
    for text in texts:
        (run,) = tx.runs(pa.array([text], pa.string()))
        found.append(tx.plain_words(run)[1])
        tail = text.rstrip(" \n.!?").replace("\n", ". ").rpartition(". ")[2]
        (run,) = tx.runs(pa.array([tail], pa.string()))
        answers.append(len(tx.plain_words(run)[1]))
    return found, np.array(answers, int)


def _terms(text: np.ndarray, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every run of ``width`` words inside a text."""
    return (np.arange(len(keys)), keys) if width == 1 else tx.windows(text, keys, width)


def _document_counts(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = tx.Lookup(words), np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for run in tx.runs(batch.column(0)):
                found, keys = tx.plain_words(run)
                there, word = known.find(keys)
                both = np.unique(found.text[there] * len(words) + word)
                totals += np.bincount(both % max(len(words), 1), minlength=len(totals))
                totals[-1] += run.last - run.first
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(totals)), "n": totals})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(words) + 1, np.int64)
    totals[counts["word"]] = counts["n"]
    return totals[:-1], int(totals[-1])


def randomised_directions(rows: DataFrame, words: int, rank: int, passes: int = 2) -> np.ndarray:
    """The ``rank`` leading right singular vectors (words x rank) of a sparse matrix.

    ``rows`` has arrays ``word`` and ``value``, one row a vector.  Random directions are multiplied by the matrix and
    its transpose ``passes`` times.  Tasks do this for their rows; the driver only sums and orthogonalises the thin
    product, whose size is bounded by the words of one index.
    """
    found = np.linalg.qr(np.random.default_rng(5).standard_normal((words, rank)))[0]

    def product(basis: np.ndarray) -> np.ndarray:
        shared = rows.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)
            for batch in batches:
                for word, value in zip(batch.column(0), batch.column(1), strict=True):
                    word, value = word.values.to_numpy(), value.values.to_numpy()
                    total[word] += np.outer(value, value @ shared.value[word])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_pydict({"word": used, "row": list(total[used])}, pa.schema([("word", pa.int64()), ("row", pa.list_(pa.float64()))]))

        parts = rows.select("word", "value").mapInArrow(multiply, "word long, row array<double>")
        parts = parts.groupBy("word").agg(*(F.sum(F.col("row")[k]).alias(f"v{k}") for k in range(rank))).toPandas()
        total = np.zeros(basis.shape)
        total[parts["word"]] = parts.drop(columns="word").to_numpy()
        return total

    for _ in range(passes):
        found = np.linalg.qr(product(found))[0]
    return found.astype(np.float32)


def _latent(spark: SparkSession, numbered: list[np.ndarray], weights: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Latent vectors of the terms that ``weights`` are for, and of items given as term numbers."""
    vectors = []
    for item in numbered:
        term, n = np.unique(item, return_counts=True)
        value = n * weights[term]
        vectors.append((term.tolist(), (value / np.linalg.norm(value)).tolist()))
    table = spark.createDataFrame(vectors, "word array<long>, value array<double>").repartition(max(1, len(vectors) // 2000))
    directions = randomised_directions(table, len(weights), min(rank, len(weights), len(numbered))) * weights[:, None].astype(np.float32)
    latent = np.stack([directions[item].sum(axis=0) for item in numbered])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return directions, latent


def _numbered(terms: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct terms in order, and each item's terms as places there."""
    distinct, places = np.unique(np.concatenate(terms), return_inverse=True)
    return distinct, np.split(places, np.cumsum([len(item) for item in terms])[:-1])


def fit_index(docs: DataFrame, items: DataFrame, rank: int = 32, common: float = 0.02) -> list[Index]:
    """Indexes over all rows of ``items`` (item_id, text) that have a word.

    Words in more than the share ``common`` of documents tell little about a passage and get no weight.  Items with
    fewer than ``LEAST_RARE`` other words go to an index of word pairs (or of words, if they are single words), weighted by how few of these items
    have them.  The benchmark comes to the driver, ``INDEX_ITEMS`` rows at a time.
    """
    spark, indexes = docs.sparkSession, []
    usable = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    blocks = -(-usable.count() // INDEX_ITEMS)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        keys, answers = _items(list(rows["text"]))
        filled = [i for i, words in enumerate(keys) if len(words)]
        if not filled:
            continue
        words, numbered = _numbered([keys[i] for i in filled])
        counts, size = _document_counts(docs, words)
        rare = counts <= max(common * size, 3)
        telling = np.array([len(np.unique(item[rare[item]])) for item in numbered])
        ids = rows["item_id"].to_numpy()
        plain, single = telling < LEAST_RARE, np.array([len(item) == 1 for item in numbered])
        for width, by_corpus, chosen in ((1, True, ~plain), (2, False, plain & ~single), (1, False, plain & single)):
            places = np.array(filled)[chosen]
            if not len(places):
                continue
            own = [keys[i] for i in places]
            known, items_words = _numbered(own)
            terms, numbers = _numbered([_terms(np.zeros(len(item), int), item, width)[1] for item in own])
            if by_corpus:
                at = np.searchsorted(words, terms)
                weights = np.where(rare[at], np.log((size + 1) / (counts[at] + 0.5)).clip(0.01), 0.0)
            else:
                holders = np.bincount(np.concatenate([np.unique(item) for item in numbers]), minlength=len(terms))
                weights = np.log1p(len(own) / holders)
            steps = WINDOW_STEPS if by_corpus else 1
            indexes.append(Index(ids[places], items_words, answers[places], known, steps, width, terms, *_latent(spark, numbers, weights, rank)))
    return indexes


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence of two lists of words."""
    best = np.zeros(len(other) + 1, np.int32)
    for word in one:
        best[1:] = np.maximum(best[1:], best[:-1] + (other == word))
        np.maximum.accumulate(best, out=best)
    return int(best[-1])


def _candidates(index: Index, totals: np.ndarray, low: np.ndarray, high: np.ndarray, spots: np.ndarray, span: int, cosine: float, share: float) -> Iterator[tuple[int, int, float]]:
    """Window, item and cosine where both are alike and a ``share`` of the item's words lies near the window.

    Near is from ``low`` to before ``high``, and as far beyond as the item is long.  ``spots`` has every known word's
    number times ``span`` plus its place, in order.
    """
    lengths = np.array([len(item) for item in index.items])
    begins, flat = np.cumsum(lengths) - lengths, np.concatenate(index.items)
    block = max(1, CELLS // len(lengths))
    for start in range(0, len(totals), block):
        part = totals[start : start + block]
        cosines = (part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)) @ index.vectors.T
        rows, items = np.nonzero(cosines >= cosine)
        pairs = max(1, CELLS // int(lengths.max()))
        for first in range(0, len(rows), pairs):
            row, item = rows[first : first + pairs], items[first : first + pairs]
            size = lengths[item]
            ends = np.cumsum(size)
            word = flat[np.arange(ends[-1]) + np.repeat(begins[item] - ends + size, size)] * span
            window = start + row
            after = word + np.repeat(np.maximum(low[window] - size, 0), size)
            before = word + np.repeat(np.minimum(high[window] + size, span), size)
            there = spots[np.searchsorted(spots, after)] < before
            near = np.add.reduceat(there.astype(np.int64), ends - size) / size >= share
            yield from zip(window[near].tolist(), item[near].tolist(), cosines[row[near], item[near]].tolist(), strict=True)


def _search(run: tx.Run, index: Index, words: tx.Lookup, terms: tx.Lookup, cosine: float, overlap: float, with_answer: float) -> Iterator[tuple[int, int, float, float, bool]]:
    """Text, item, cosine, share of the item's words in order, and whether its answer is there, for each leak."""
    found, keys = tx.plain_words(run)
    there, word = words.find(keys)
    at, kind = there, word
    if index.width > 1:
        first, runs = _terms(found.text, keys, index.width)
        at, kind = terms.find(runs)
        at = first[at]
    weighty = index.directions.any(axis=1)[kind]
    at, kind = at[weighty], kind[weighty]
    if not len(at):
        return
    counts = np.bincount(found.text, minlength=run.last - run.first)
    steps = -(-counts // STEP)
    starts, first_step = np.cumsum(counts) - counts, np.cumsum(steps) - steps
    owner = found.text[at]
    step = first_step[owner] + (at - starts[owner]) // STEP
    used, place = np.unique(step, return_index=True)
    sums = np.add.reduceat(index.directions[kind], place)
    texts = owner[place]
    totals = [sums]
    for back in range(1, WINDOW_STEPS):
        where = np.searchsorted(used, used + back).clip(0, len(used) - 1)
        near = (used[where] == used + back) & (texts[where] == texts)
        total = totals[-1].copy()
        total[near] += sums[where[near]]
        totals.append(total)
    numbers = np.full(len(keys), -1)
    numbers[there] = word
    span = len(keys) + 1
    spots = np.append(np.sort(word * span + there), np.iinfo(np.int64).max)
    middle = starts[texts] + (used - first_step[texts]) * STEP
    best: dict[tuple[int, int], tuple[float, float, bool]] = {}
    for total in totals[index.steps - 1 :]:
        for row, item, likeness in _candidates(index, total, middle, middle + WINDOW_STEPS * STEP, spots, span, cosine, with_answer):
            text, wanted = int(texts[row]), index.items[item]
            if best.get((text, item), (0, 0.0, False))[1] == 1:
                continue
            low = max(starts[text], middle[row] - len(wanted))
            part = numbers[low : min(starts[text] + counts[text], middle[row] + WINDOW_STEPS * STEP + len(wanted))]
            share = common_words(wanted, part) / len(wanted)
            answer = wanted[len(wanted) - index.answers[item] :]
            whole = common_words(answer, part) == len(answer)
            if share >= overlap or (share >= with_answer and whole):
                best[text, item] = max(best.get((text, item), (0, 0.0, False)), (likeness, share, whole), key=lambda leak: leak[1])
    for (text, item), leak in best.items():
        yield text, item, *leak


def leaks_in(text: Column, index: Index, spark, cosine: float = 0.5, overlap: float = 0.75, with_answer: float = 0.6) -> Column:
    """Array of the index's items that a text holds: item_id, cosine, overlap and answer_found.

    An item is held if a share ``overlap`` of its words occurs in order around one window, or a share ``with_answer``
    and all of its last sentence.  Null and empty texts hold none.
    """
    shared = spark.sparkContext.broadcast(index)
    kinds = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64()), ("answer_found", pa.bool_())])

    @F.arrow_udf("array<struct<item_id long, cosine double, overlap double, answer_found boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        index = shared.value
        words = tx.Lookup(index.words)
        terms = tx.Lookup(index.terms) if index.width > 1 else words
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for run in tx.runs(texts):
            for row, item, *leak in _search(run, index, words, terms, cosine, overlap, with_answer):
                found[run.first + row].append(dict(zip(kinds.names, [int(index.ids[item]), *leak], strict=True)))
        return pa.array(found, pa.list_(kinds))

    return find.asNondeterministic()(text)


def leaks_of(docs: DataFrame, items: DataFrame) -> Column:
    """Array of the benchmark items found in each text of ``docs``, from indexes over all ``items``."""
    found = [leaks_in(F.col("text"), index, docs.sparkSession) for index in fit_index(docs, items)]
    none = F.expr("cast(array() as array<struct<item_id:bigint,cosine:double,overlap:double,answer_found:boolean>>)")
    return F.concat(*found) if len(found) > 1 else found[0] if found else none
