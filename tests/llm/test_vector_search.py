"""Exact searches against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search
from ledgerlens.llm.vector_search import top_products


def all_products(rows, k, every):
    rows = [row for row in rows if row[0] is not None and row[1] is not None and None not in row[1]]
    width = max(len(vector) for _, vector in rows)
    table = [[*vector, *[0] * (width - len(vector))] for _, vector in rows]
    found = []
    for one, (query, _) in enumerate(rows):
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(table[one], other)), rows[place][0]) for place, other in enumerate(table) if place != one]
            found += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("lengths", ["equal", "spread", "huge"])
def test_results_equal_all_products(spark, monkeypatch, lengths):
    # Small spans and buckets, so that a few hundred vectors fill many.
    for name, size in {"SPAN_ROWS": 60, "BLOCK_QUERIES": 20, "BUCKET_ROWS": 16}.items():
        monkeypatch.setattr(vector_search, name, size)
    random = np.random.default_rng(3)
    # Vectors around a few directions have near neighbours, which raises the thresholds.
    centres = random.normal(size=(12, 8))
    vectors = centres[random.integers(0, 12, 400)] + 0.15 * random.normal(size=(400, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    scale = {"equal": 256, "spread": np.exp(random.normal(5, 1.5, (400, 1))), "huge": 2.0**29}[lengths]
    rows = [(k, [int(x) for x in vector]) for k, vector in enumerate(np.floor(vectors * scale))]
    # One very common vector, zeros, shorter ones, a repeated id, and rows that take no part.
    rows += [(k, rows[0][1]) for k in range(400, 480)] + [(480, [0] * 8), (481, []), (485, [5, -3]), (10, [1] * 8)]
    odd = [(None, [1] * 8), (500, None), (505, [1, None, 1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("score", F.lit("x"))
    found = top_products(table, F.col("vec_id") % 5 == 0, 5)
    assert sorted(map(tuple, found.collect())) == all_products(rows, 5, 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [-3, 0]), (2, [0, 1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_products(table, F.col("vec_id") == 0, 5).collect())) == [(0, 1, 2, 2), (0, 2, 1, -3)]
    assert top_products(table, F.lit(False), 5).count() == 0
    assert top_products(table.limit(0), F.lit(True), 5).count() == 0
