"""Spelling variants: rare words one letter away from a far more frequent one.

Words one edit apart have letter counts at a squared distance of at most two, so NumPy products of blocks of letter
counts (Gram matrices) find them without comparing letters.  Such words have equal or adjacent lengths, and an edit
changes only one third of a word: blocks hold words of adjacent lengths that agree in all but one third.  What is near
enough by its letter counts is verified letter by letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

THIRDS = 3
#: Rows that one task compares, and the most rows of one block; a larger block is compared in pairs of pieces.
TASK_ROWS, BLOCK_ROWS = 200_000, 20_000
#: Rows of a Gram matrix, and the letters that are verified at once.
TILE, VERIFIED = 256, 1 << 22
#: Columns of the letter counts; scripts with more letters share them, which keeps near words near.
LETTERS = 128

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters (A to Z and U+00C0 to U+00FF) of a text, with A to Z made small; null has none."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(small, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_words(words: Column, table: DataFrame, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` letters in an array column, if they occur ``rarest`` times."""
    found = table.select(F.explode(words).alias("word")).where(F.char_length("word") >= shortest)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _thirds(word: Column) -> Column:
    """What is left of a word without each of its thirds, as (third, shorter, key).

    ``shorter`` is the length of the shorter word of a pair: a word meets words as long as itself, one letter longer,
    and one letter shorter.
    """
    kept = []
    for less in (0, 1):
        shorter = F.char_length(word) - less
        for third in range(THIRDS):
            start, end = F.floor(shorter * third / THIRDS), F.floor(shorter * (third + 1) / THIRDS)
            first, last = F.substring(word, F.lit(1), start.cast("int")), F.right(word, (shorter - end).cast("int"))
            key = F.xxhash64(F.lit(third), shorter, first, last)
            kept.append(F.struct(F.lit(third).alias("third"), shorter.alias("shorter"), key.alias("key")))
    return F.array(*kept)


def _candidates(words: list[str], key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal keys whose letter counts are at a squared distance of at most two; ``key`` ascends."""
    lengths = np.array([len(word) for word in words])
    _, letter = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    width = min(LETTERS, int(letter.max(initial=0)) + 1)
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * width + letter % width, minlength=len(words) * width)
    # Products have to be exact whole numbers.
    exact = np.float32 if lengths.max(initial=0) < 1 << 12 else np.float64
    counts = counts.reshape(len(words), width).astype(exact)
    squares, ends = (counts**2).sum(axis=1), np.searchsorted(key, key, "right")
    left, right = [], []
    for a in range(0, len(words), TILE):
        b = min(a + TILE, len(words))
        for c in range(a, int(ends[b - 1]), BLOCK_ROWS):
            d = min(c + BLOCK_ROWS, int(ends[b - 1]))
            distance = counts[a:b] @ counts[c:d].T
            distance *= -2
            distance += squares[a:b, None]
            distance += squares[None, c:d]
            one, other = np.nonzero(distance <= 2)
            one, other = one + a, other + c
            good = (one < other) & (key[one] == key[other])
            left.append(one[good])
            right.append(other[good])
    return np.concatenate(left), np.concatenate(right)


def _first_difference(words: list[str], lengths: np.ndarray, short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where the words of each pair first differ if they are one edit apart, else -1; ``short`` has the shorter ones."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    result = np.full(len(short), -1)
    order = np.argsort(lengths[long], kind="stable")
    done = 0
    while done < len(order):
        # Pairs ascend by length, so the last one of a stretch sets its width.
        width = int(lengths[long[order[done]]])
        stop = done + max(1, VERIFIED // (2 * width))
        now = order[done:stop]
        now = now[lengths[long[now]] <= 2 * width]
        places = np.arange(int(lengths[long[now[-1]]]))

        def spelled(rows: np.ndarray, shift: int = 0) -> np.ndarray:
            there = places + shift < lengths[rows, None]
            return np.where(there, letters[np.where(there, starts[rows, None] + places + shift, 0)], 0)

        one, other = spelled(short[now]), spelled(long[now])
        differ = one != other
        first = differ.argmax(axis=1)
        replaced = (lengths[short[now]] == lengths[long[now]]) & (differ.sum(axis=1) == 1)
        rest = (one != spelled(long[now], 1)) & (places >= first[:, None])
        added = (lengths[short[now]] + 1 == lengths[long[now]]) & ~rest.any(axis=1)
        result[now] = np.where(replaced | added, first, -1)
        done += len(now)
    return result


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of some blocks: how many near words are found here, and the most frequent of them."""
    rows = rows.sort_values("key", kind="stable").reset_index(drop=True)
    words, n = rows["word"].tolist(), rows["n"].to_numpy()
    third, shorter, piece = (rows[name].to_numpy() for name in ("third", "shorter", "piece"))
    one, other = _candidates(words, rows["key"].to_numpy())
    lengths = np.array([len(word) for word in words])
    across = rows["x"].iloc[0] != rows["y"].iloc[0]
    swap = lengths[one] > lengths[other]
    short, long = np.where(swap, other, one), np.where(swap, one, other)
    good = (third[short] == third[long]) & (shorter[short] == lengths[short]) & (shorter[long] == lengths[short])
    good &= (piece[short] != piece[long]) == across
    short, long = short[good], long[good]
    first = _first_difference(words, lengths, short, long)
    # A pair may agree outside of two thirds; it counts in the first that reaches its first difference.
    ends = np.stack([lengths[short] * (k + 1) // THIRDS for k in range(THIRDS)])
    same = lengths[short] == lengths[long]
    home = np.where(same, (ends <= first).sum(axis=0), (ends < first).sum(axis=0))
    good = (first >= 0) & (home == third[short])
    short, long = short[good], long[good]
    pairs = pd.DataFrame({"at": np.concatenate([short, long]), "near": np.concatenate([long, short])})
    pairs["word"], pairs["form"] = rows["word"].to_numpy()[pairs["at"]], rows["word"].to_numpy()[pairs["near"]]
    pairs["form_n"] = n[pairs["near"]]
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    found = pairs.groupby("word", sort=False).agg(n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first"))
    return found.reset_index()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for each of the given distinct words that has a near one.

    ``words`` has word and n.  Near words differ by one inserted, deleted or replaced letter; ``form`` is the one with
    the largest n, and of equals the first in the order of code points.
    """
    parts = F.inline(_thirds(F.col("word")))
    rows = words.select("word", "n", parts)
    sizes = rows.groupBy("key").count()
    large = sizes.where(F.col("count") > BLOCK_ROWS).select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("pieces"))
    tasks = max(1, -(-2 * THIRDS * words.count() // TASK_ROWS))
    dealt = rows.join(large, "key", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    task = F.when(F.col("pieces") == 1, F.pmod("key", F.lit(tasks))).otherwise(F.col("key"))
    dealt = dealt.select("word", "n", "third", "shorter", "key", "piece", task.alias("task"), F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"))
    found = dealt.groupBy("task", "x", "y").applyInPandas(_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of a table of distinct words and their counts.

    ``form`` is the near word with the largest count, if that is at least ``factor`` times the word's own, else null.
    ``root`` is where the forms lead to: counts grow at each step, so the way is short.  A null word is left out.
    """
    words = materialize(words.select("word", "n").where("word is not null"), "words")
    near = words.join(near_words(words), "word", "left")
    formed = F.col("form_n") >= factor * F.col("n")
    found = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("form")).alias("form"), F.when(formed, F.col("form_n")).alias("form_n"))
    found = materialize(found, "forms")

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each step doubles the way that a word has gone.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
