"""Proofs of every row against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest
from ledgerlens.llm.manifest import folded, leaf_of, proof_text, with_proofs

SCHEMA = "doc_id long, lang string, text string, siblings int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, run):
    """The root above some leaves, and each leaf's siblings from the bottom up."""
    proofs, below, nodes = [""] * len(leaves), [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        groups = [range(k, min(k + run, len(nodes))) for k in range(0, len(nodes), run)]
        for group in groups:
            for node in group:
                for leaf in below[node]:
                    proofs[leaf] += "".join(nodes[k] for k in group if k != node)
        below = [[leaf for node in group for leaf in below[node]] for group in groups]
        nodes = [digest("".join(nodes[k] for k in group)) for group in groups]
    return nodes[0], proofs


@pytest.mark.parametrize("run, levels", [(2, 8), (2, 2), (3, 1)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, run, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(k, ["de", "en", "en", None][k % 4], f"é {k}" if k % 5 else None, k) for k in range(57)]
    rows += [(100, "fr", "", None), (3, None, "again", 1), (3, None, "again", 1), (None, "en", "no id", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "lang", leaf_of(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = with_proofs(leaves, "leaf", "lang", ["doc_id"], run)
    checked = found.select("lang", "doc_id", "leaf", "subroot", "root", proof_text(F.col("siblings")), folded(F.col("leaf"), F.col("siblings")).alias("again"))

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(field(doc_id) + field(text)), doc_id))
    names = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = [tree([row[2] for row in sorted(groups[lang])], run) for lang in names]
    root, upper = tree([top for top, _ in trees], run)
    expected = [
        (lang, row[3], row[2], top, root, proof + more, root)
        for lang, (top, proofs), more in zip(names, trees, upper)
        for row, proof in zip(sorted(groups[lang]), proofs)
    ]
    assert sorted(map(repr, map(tuple, checked.collect()))) == sorted(map(repr, expected))


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(k, "en", "x" * 50_000, k) for k in range(9)], SCHEMA)
    now, later = leaf_of(F.col("doc_id"), F.col("text")), leaf_of(F.col("doc_id"), F.concat("text", F.when(F.col("doc_id") == 4, "y").otherwise("")))
    found = with_proofs(docs.select("doc_id", "lang", now.alias("leaf"), later.alias("later")), "leaf", "lang", ["doc_id"])
    changed = found.where(folded(F.col("later"), F.col("siblings")) != F.col("root"))
    assert [row.doc_id for row in changed.collect()] == [4]


def test_one_row_is_its_own_root_and_no_row_has_none(spark):
    leaves = spark.createDataFrame([(1, None, "a", 1)], SCHEMA).select("doc_id", "lang", leaf_of(F.col("text")).alias("leaf"))
    row = with_proofs(leaves, "leaf", "lang", ["doc_id"]).first()
    assert row.leaf == row.subroot == row.root == digest("1:a") and row.siblings == []
    assert with_proofs(leaves.limit(0), "leaf", "lang", ["doc_id"]).count() == 0
