"""Exact search for the largest inner products between vectors.

Vectors are grouped by length: classes of lengths within a ninth of each other, cut into spans of bounded size.  All
queries first meet the longest span.  The scores found there are floors, and a query then visits only those other spans
whose length could still reach its floor.  Inside a span, buckets are visited from the longest vectors to the
shortest, and each query has a cosine threshold of its own in each bucket: what its floor asks of a vector as long as
the bucket's longest.  Above 1, the bucket is skipped.  A high threshold prunes by coordinates, as a vector at a small
angle must be near the query in each of them; a low one prunes by length only.  Products of what is left are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Length classes for each doubling of length.
CLASSES = 6
#: Vectors in a span, queries that one task compares with a span, and vectors in a bucket.
SPAN_ROWS, BLOCK_QUERIES, BUCKET_ROWS = 16_000, 2_000, 2_000
#: Local cosine threshold from which coordinates prune better than length, and how many of them are looked at.
STEEP, FOCUS = 0.6, 4
#: Room for rounding in lengths and cosines; products themselves are exact.
SLACK = 1e-9


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


class _Best:
    """The highest scores of each query so far, and the floor that a new one has to reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors.copy(), k
        self.found = np.empty((0, 4), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, row: np.ndarray) -> None:
        found = np.concatenate([self.found, np.column_stack([query, score, vec_id, row])])
        found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        rank = np.arange(len(found)) - first
        self.found = found[rank < self.k]
        last = found[rank == self.k - 1]
        self.floors[last[:, 0]] = np.maximum(self.floors[last[:, 0]], last[:, 1])


def _near_in_coordinates(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``unit`` that are near a unit vector in its largest coordinates, as an angle of that cosine asks."""
    rows, angle = np.arange(len(unit)), math.acos(cosine)
    for k in np.argsort(-np.abs(query))[:FOCUS]:
        own = math.acos(max(-1.0, min(1.0, query[k])))
        low, high = math.cos(min(own + angle, math.pi)) - SLACK, math.cos(max(own - angle, 0.0)) + SLACK
        there = unit[rows, k]
        rows = rows[(there >= low) & (there <= high)]
    return rows


def _search(k: int):
    """A function over queries and a span of vectors that returns each query's best ``k`` of the span."""

    def search(queries: pd.DataFrame, span: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(span):
            return pd.DataFrame({name: pd.Series(dtype="int64") for name in ("query_row", "query_id", "row", "vec_id", "score")})
        span = span.sort_values("length", ascending=False, kind="stable")
        width = max(queries["query"].map(len).max(), span["vector"].map(len).max())
        asked, given = _matrix(queries["query"], width), _matrix(span["vector"], width)
        if queries["far"].max() * span["length"].max() < 2**53:
            # Every partial sum is a whole number that a double holds exactly.
            asked, given = asked.astype(np.float64), given.astype(np.float64)
        far, long = queries["far"].to_numpy(), span["length"].to_numpy()
        own, rows, ids = queries["query_row"].to_numpy(), span["row"].to_numpy(), span["vec_id"].to_numpy()
        best = _Best(queries["floor"].to_numpy(np.float64, na_value=-np.inf), k)

        def offer(query: np.ndarray, place: np.ndarray, score: np.ndarray) -> None:
            good = (score >= best.floors[query]) & (rows[place] != own[query])
            best.add(query[good], score[good].astype(np.int64), ids[place[good]], rows[place[good]])

        for start in range(0, len(span), BUCKET_ROWS):
            lengths = long[start : start + BUCKET_ROWS]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.where(best.floors > 0, best.floors / (far * lengths[0]), -np.inf) - SLACK
            steep = np.flatnonzero((cosine >= STEEP) & (cosine <= 1))
            flat = np.flatnonzero(cosine < STEEP)
            for few in np.array_split(flat, -(-len(flat) // 256) or 1):
                if len(few):
                    # Lengths fall, so those that can reach the lowest threshold are the first ones.
                    reach = int(np.searchsorted(-lengths, -lengths[0] * cosine[few].min() * (1 - SLACK), "right"))
                    scores = asked[few] @ given[start : start + reach].T
                    if reach > k:
                        # One more than k, since a query may meet itself.
                        least = np.partition(scores, reach - k - 1, axis=1)[:, reach - k - 1]
                        query, place = np.nonzero(scores >= least[:, None])
                    else:
                        query, place = np.nonzero(np.ones_like(scores, bool))
                    offer(few[query], start + place, scores[query, place])
            if len(steep):
                with np.errstate(invalid="ignore"):
                    unit = given[start : start + len(lengths)] / lengths[:, None]
                found = [_near_in_coordinates(unit, asked[one] / far[one], cosine[one]) for one in steep]
                query, place = np.repeat(steep, [len(x) for x in found]), start + np.concatenate(found)
                offer(query, place, np.concatenate([given[start + x] @ asked[one] for one, x in zip(steep, found)]))
        query, score, vec_id, row = best.found.T
        return pd.DataFrame({"query_row": own[query], "query_id": queries["query_id"].to_numpy()[query], "row": row, "vec_id": vec_id, "score": score})

    return search


def _spans(classes: list[tuple[int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Class, first span, spans and longest length for each class of lengths, given its rows and longest length.

    Small neighbouring classes share a span, and large ones get several.  The number of classes follows from the range
    of lengths that numbers can have, not from the number of vectors.
    """
    plan, span, room, top = [], -1, 0, 0.0
    for number, rows, longest in sorted(classes, reverse=True):
        if rows > room:
            count = -(-rows // SPAN_ROWS)
            span, room, top = span + 1, SPAN_ROWS if count == 1 else 0, longest
            plan.append((number, span, count, top))
            span += count - 1
        else:
            plan.append((number, span, 1, top))
        room = max(0, room - rows)
    return plan


def top_products(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner products for every row for which ``asks`` is true.

    ``vectors`` has vec_id and vector, an array of whole numbers.  Returns query_id, rank from 1, vec_id and score; of
    equal scores the smaller vec_id comes first.  All rows but the query's own are searched, and fewer than ``k`` are
    returned only if there are no more.  Rows without an id or vector, or with a null in it, take no part.  A shorter
    vector counts as one that ends in zeros.  Rows that repeat an id are vectors, and queries, of their own.  Scores
    must fit 64 bits.
    """
    usable = F.col("vec_id").isNotNull() & F.coalesce(~F.exists("vector", lambda x: x.isNull()), F.lit(False))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).where(usable)
    rows = rows.withColumn("length", length).withColumn("class", F.floor(F.log2(F.greatest("length", F.lit(0.5))) * CLASSES).cast("int"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")

    classes = _spans([tuple(found) for found in rows.groupBy("class").agg(F.count("*"), F.max("length")).collect()])
    asking = rows.where("asks")
    blocks = max(1, -(-asking.count() // BLOCK_QUERIES))
    plan = rows.sparkSession.createDataFrame(classes, "class int, first int, spans int, longest double")
    spread = F.pmod(F.xxhash64("row"), F.col("spans")).cast("int")
    everyone = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    given = rows.join(F.broadcast(plan), "class").select("row", "vec_id", "vector", "length", (F.col("first") + spread).alias("span"), everyone)
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block")
    asked = asking.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("far"), block)

    columns = "query_row long, query_id long, row long, vec_id long, score long"
    meet = lambda queries, spans: queries.groupBy("span", "block").cogroup(spans.groupBy("span", "block")).applyInPandas(_search(k), columns)
    first = materialize(meet(asked.withColumn("floor", F.lit(None).cast("double")).withColumn("span", F.lit(0)), given.where("span = 0")), "first-span")
    floors = first.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    could = [
        F.when(F.coalesce(F.col("floor") <= F.greatest(F.col("far") * longest * (1 + SLACK), F.lit(0.0)), F.lit(True)), F.sequence(F.lit(span), F.lit(span + spans - 1)))
        for span, (spans, longest) in {span: (spans, longest) for _, span, spans, longest in reversed(classes)}.items()
    ]
    visits = F.flatten(F.filter(F.array(F.array().cast("array<int>"), *could), lambda spans: spans.isNotNull()))
    later = asked.join(floors, "query_row", "left").withColumn("span", F.explode(visits)).where("span > 0")
    found = first.union(meet(later, given.where("span > 0")))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
