"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np

from ledgerlens.llm.graphs import components
from ledgerlens.llm.near_duplicates import near_duplicates, signatures

WORD = re.compile("[^\x20\x09-\x0d]+")
SMALL = {code: code + 32 for code in range(65, 91)}


def _all_pairs(docs, width, percent):
    sets = {}
    for key, text in docs:
        words = WORD.findall((text or "").translate(SMALL))
        sets[key] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def _texts():
    """Made-up texts: chains of copies that drift apart, exact copies, shared passages, and odd rows."""
    rng = random.Random(1)
    words = [f"w{k}" for k in range(3000)]
    docs = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([6, 40, 150]))
        for _ in range(12):
            docs.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 3])):
                text[rng.randrange(len(text))] = rng.choice(words)
    passage = " ".join(rng.choices(words, k=60))
    docs += [f"{passage} {' '.join(rng.choices(words, k=60))}" for _ in range(40)]
    docs += [None, "", " \n", "One", "one", "ONE two", "É", "é", "a b a b a b a b"]
    return list(enumerate(docs))


def test_groups_match_all_pairs(spark):
    docs = _texts()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for width, percent in ((3, 85), (5, 80)):
        found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(table, width, percent).collect()}
        assert found == _all_pairs(docs, width, percent)


def test_repeated_and_null_ids(spark):
    text = "the same five words and more of them"
    table = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text)], "doc_id long, text string")
    found = near_duplicates(table).collect()
    assert sorted((row.doc_id or 0, row.component_id, row.kept) for row in found if row.doc_id) == [(2, 2, True), (3, 2, False), (3, 2, False)]
    assert [row.component_id for row in found if row.doc_id is None] == [None]
    assert near_duplicates(table.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 52, 300, dtype=np.uint64)
    for low, high in ((0, 200), (0, 3), (100, 300)):
        both = [pool[:200], pool[low:high]]
        text = np.repeat([0, 1], [len(keys) for keys in both])
        found = signatures(text, np.concatenate(both), 2, 128)
        wanted = len(np.intersect1d(*both)) / len(np.union1d(*both))
        assert abs((found[0] == found[1]).mean() - wanted) < 0.12


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 100), (5, 5)]
    found = {row.node: row.component for row in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, 101: 100}
