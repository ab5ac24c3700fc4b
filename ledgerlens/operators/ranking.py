"""Top-k listings, overall and per group.

Per-group top-k is written as ``row_number() <= k`` over a window, which
Spark plans as a ``WindowGroupLimit``: each map task keeps only its local
top k per group before the shuffle, so even a group holding a third of all
rows sends at most k rows per task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The k first rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` becomes a ``TakeOrderedAndProject``: every task
    keeps its own k best rows and only those meet in one place.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows that already sit in one partition.
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """Up to k rows per group by ``order``, each with its 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first n rows in the given order, as a quick look at a table."""
    return df.orderBy(*order_by).limit(n)


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add each row's place in the order of the whole table, gapless from 0.

    Rows are written in ranges of the order, numbered within their range and
    shifted by the sizes of the ranges before it, so no task sorts the whole
    table.  ``order`` has to tell all rows apart.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range.
    sizes = sorted((row["_range"], row["count"]) for row in ranges.groupBy("_range").count().collect())
    starts = [(number, sum(size for _, size in sizes[:k])) for k, (number, _) in enumerate(sizes)]
    offsets = df.sparkSession.createDataFrame(starts, "_range int, _start long")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    placed = ranges.withColumn(name, within).join(F.broadcast(offsets), "_range")
    return placed.withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")


def band_by_rank(df: DataFrame, measures: dict[str, Column], key: str, bands: int = 5) -> DataFrame:
    """Add, for each measure, a whole number from 1 to ``bands``: 1 plus the full ``bands``-ths of rows with a smaller value.

    Equal values are in one band.  A row is above a band if its value exceeds that of the row at the band's end in the
    order of the measure, so a few values decide all bands.  ``key`` tells rows apart.  Measures must not be null.
    """
    rows = df.count()
    ends = [-(-band * rows // bands) - 1 for band in range(1, bands)] if rows else []
    scored = {}
    for name, measure in measures.items():
        placed = number_in_order(df.select(measure.alias("value"), key), [F.col("value"), F.col(key)])
        found = {row["position"]: row["value"] for row in placed.where(F.col("position").isin(ends)).collect()} if ends else {}
        scored[name] = sum(((measure > found[end]).cast("int") for end in ends), F.lit(1)).cast("int")
    return df.withColumns(scored)
