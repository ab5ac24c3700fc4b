"""Licences of files: notices compared with templates, and inheritance down the folder tree.

A line is a licence notice if the TF-IDF vector of its words has a high cosine
with that of a template.  A file without a notice takes the licence of the
nearest folder above it whose licence file has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.session import materialize

#: Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
LICENCE_FILES = "(?i)^(licen[cs]e|copying|notice)([.].*)?$"


def _template_words(templates: list[tuple[str, str]]) -> list[np.ndarray]:
    return [tx.plain_words(next(tx.runs(pa.array([text]))))[1] for _, text in templates]


def _line_counts(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many lines each word occurs, and the number of lines, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = tx.Lookup(words), np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for run in tx.runs(batch.column(0)):
                found, keys = tx.plain_words(run)
                lines = tx.spans(run.data != 10, run.offsets)
                there, word = known.find(keys)
                line = np.searchsorted(lines.start, found.start[there], "right")
                totals += np.bincount(np.unique(line * len(words) + word) % len(words), minlength=len(totals))
                totals[-1] += len(lines.start)
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(totals)), "n": totals})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(words) + 1, np.int64)
    totals[counts["word"]] = counts["n"]
    return totals[:-1], int(totals[-1])


def notice_in(docs: DataFrame, text: Column, templates: list[tuple[str, str]], cosine: float = 0.75) -> Column:
    """Struct of the licence and cosine of the line most like a template; nulls if no line reaches ``cosine``.

    Word weights come from all lines of ``docs``.  Words outside the templates weigh as if they occurred in one line.
    Equal cosines go to the template that comes first.
    """
    wanted = _template_words(templates)
    words = np.unique(np.concatenate(wanted))
    counts, lines = _line_counts(docs, words)
    weights = np.log((lines + 2) / (counts + 1))
    other = float(np.log(lines + 2)) ** 2
    matrix = np.zeros((len(words), len(wanted)))
    for k, keys in enumerate(wanted):
        np.add.at(matrix[:, k], np.searchsorted(words, keys), 1)
    vectors = matrix * weights[:, None]
    vectors /= np.linalg.norm(vectors, axis=0)
    names = [name for name, _ in templates]

    @F.arrow_udf("license string, cosine double")
    def find(texts: pa.Array) -> pa.Array:
        known = tx.Lookup(words)
        best, scores = np.full(len(texts), len(names)), np.zeros(len(texts))
        for run in tx.runs(texts):
            found, keys = tx.plain_words(run)
            there, word = known.find(keys)
            lines = tx.spans(run.data != 10, run.offsets)
            line = np.searchsorted(lines.start, found.start[there], "right") - 1
            used, place = np.unique(line, return_inverse=True)
            if not len(used):
                continue
            # Only lines with at least half of their words in the templates can come near one.
            sizes = np.searchsorted(found.start, lines.end[used]) - np.searchsorted(found.start, lines.start[used])
            hits = np.bincount(place)
            able = 2 * hits >= sizes
            renumbered = np.cumsum(able) - 1
            keep = able[place]
            table = np.zeros((int(able.sum()), len(words)))
            np.add.at(table, (renumbered[place[keep]], word[keep]), 1)
            table *= weights
            length = np.sqrt((table**2).sum(axis=1) + other * (sizes - hits)[able])
            cosines = (table @ vectors) / np.maximum(length, 1e-9)[:, None]
            owner = lines.text[used[able]] + run.first
            for row in np.flatnonzero(cosines.max(axis=1, initial=0) >= cosine):
                top = int(cosines[row].argmax())
                if cosines[row, top] > scores[owner[row]]:
                    best[owner[row]], scores[owner[row]] = top, cosines[row, top]
        known_at = best < len(names)
        return pa.StructArray.from_arrays([pa.array([*names, None], pa.string()).take(pa.array(best)), pa.array(scores, mask=~known_at)], ["license", "cosine"])

    return find.asNondeterministic()(text)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, path, license, cosine and ``licensed_by`` for every row of ``docs`` (doc_id, path, text).

    ``licensed_by`` is the file's own path, or that of the licence file it inherits from; it and the licence are null if
    there is neither.  Of several licence files with a notice in one folder, the first path counts.  A null path
    inherits nothing; a null or empty text has no notice.
    """
    folder, name = F.regexp_extract("path", "^(.*)/[^/]*$", 1), F.regexp_extract("path", "([^/]*)$", 1)
    own = docs.select("doc_id", "path", notice_in(docs, F.col("text"), templates).alias("own"))
    own = materialize(own.select("doc_id", "path", folder.alias("folder"), name.rlike(LICENCE_FILES).alias("rules"), "own.*"), "notices")
    rules = own.where("rules and license is not null").groupBy("folder").agg(F.min_by(F.struct("license", "cosine", "path"), "path").alias("rule"))

    # Folders, not files, look for their ancestors: each is joined with every path above it, and the longest wins.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = own.where("folder is not null").select("folder").distinct().select("folder", F.explode(above).alias("ancestor"))
    nearest = folders.join(rules.withColumnRenamed("folder", "ancestor"), "ancestor").groupBy("folder").agg(F.max_by("rule", F.length("ancestor")).alias("rule"))
    joined = own.join(nearest, "folder", "left")
    has_own = F.col("license").isNotNull()
    pick = lambda mine, theirs: F.when(has_own, F.col(mine)).otherwise(F.col(f"rule.{theirs}"))
    return joined.select("doc_id", "path", pick("license", "license").alias("license"), pick("cosine", "cosine").alias("cosine"), pick("path", "path").alias("licensed_by"))
