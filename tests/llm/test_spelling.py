"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import count_words, letter_runs, near_words, spelling_variants


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [20_000, 7])
def test_near_words_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block)
    draw = random.Random(5)
    # Few letters, so that many words are near each other and keys are shared.
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(500)}
    words |= {"", "a" * 5000, "a" * 5001, "a" * 4999 + "b", "日本語の単語", "日本語の単語集", "𝒳yz", "xyz"}
    counts = {word: draw.randint(1, 6) for word in words}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = {}
    for word in words:
        others = [other for other in words if near(word, other)]
        if others:
            form = min(others, key=lambda other: (-counts[other], other))
            expected[word] = (len(others), form, counts[form])
    assert {row.word: (row.n_near, row.form, row.form_n) for row in found} == expected


def test_forms_lead_to_the_root(spark):
    counts = {"hundred": 5000, "hundreds": 300, "hundrads": 20, "hundrad": 1, "thousand": 9, "thousend": 1, None: 4}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit(1))
    found = {row.word: (row.form, row.root, row.n_near, row.form_n) for row in spelling_variants(table).collect()}
    assert found == {
        "hundred": (None, "hundred", 2, None),
        "hundreds": ("hundred", "hundred", 2, 5000),
        "hundrads": ("hundreds", "hundred", 2, 300),
        "hundrad": ("hundred", "hundred", 2, 5000),
        "thousand": (None, "thousand", 1, None),
        "thousend": (None, "thousend", 1, None),
    }
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "ÀÉ-Über O'Neill x1y", "ÄÖ" * 40_000, "repeated Repeated REPEATED, repeated"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    runs = [row[0] for row in docs.select(letter_runs(F.col("text"))).collect()]
    assert runs == [[], [], ["ÀÉ", "Über", "o", "neill", "x", "y"], ["ÄÖ" * 40_000], ["repeated"] * 4]
    assert Counter({row.word: row.n for row in count_words(letter_runs(F.col("text")), docs).collect()}) == {"repeated": 4}
