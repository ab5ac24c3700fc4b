"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Rows of a group that one task numbers, on average.
PART_ROWS = 20_000


def number_within(rows: DataFrame, group: str, keys: DataFrame, key: Column, number: str, order: list[Column]) -> DataFrame:
    """Add ``number``, gapless from 0 within each value of ``group``, in a random but repeatable order.

    Each group is dealt into parts by a hash of ``key``; a part's numbers start where the part before ends, so no
    task holds a whole group.  ``keys`` holds the group and the columns of ``key`` for the same rows, and is only
    counted: give it the columns that are cheap to read.  ``order`` settles the order inside a part; rows equal in
    all of it may swap numbers.
    """
    parts = max(1, -(-keys.count() // PART_ROWS))
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    sizes = keys.groupBy(group, part.alias("_part")).count()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(F.xxhash64(key), *order)) - 1
    placed = rows.withColumn("_part", part).withColumn("_place", place)
    joined = placed.join(starts, placed[group].eqNullSafe(starts["_group"]) & (placed["_part"] == starts["_of"]), "left")
    return joined.withColumn(number, (F.col("_start") + F.col("_place")).cast("long")).drop("_part", "_place", "_group", "_of", "_start")


def number_in_order(rows: DataFrame, group: str, groups: int, place: str, number: str) -> DataFrame:
    """Add ``number``, gapless from 0 within each value of ``group`` in the order of ``place``, and order the rows so.

    ``place`` is a whole number from 0 that no two rows share, and the about ``groups`` groups are spread evenly over
    it.  Each stretch of places is numbered by itself, so no task holds a whole group.
    """
    parted = rows.withColumn("_part", F.floor(F.col(place) / (PART_ROWS * groups)))
    sizes = parted.groupBy(group, "_part").count()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # The window needs no other exchange than this one, and a broadcast join keeps the order.
    dealt = parted.repartitionByRange(group, "_part")
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_part").orderBy(place)) - 1)
    joined = placed.join(F.broadcast(starts), placed[group].eqNullSafe(starts["_group"]) & (placed["_part"] == starts["_of"]), "left")
    return joined.withColumn(number, (F.col("_start") + F.col("_place")).cast("long")).drop("_part", "_place", "_group", "_of", "_start")


def number_by_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, gapless from 0 within each value of ``group`` in the given order, and ``total``, the group's rows.

    ``group`` must not be null.  Rows are dealt into ranges of group and order, and the numbers of a range start where
    the one before ends, so no task holds a whole group.  Rows equal in all of ``order`` may swap numbers.
    """
    parts = max(1, -(-rows.count() // PART_ROWS))
    dealt = materialize(rows.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy(group, "_part").count()
    whole = Window.partitionBy(group)
    before = F.sum("count").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(group, "_part", F.coalesce(before, F.lit(0)).alias("_start"), F.sum("count").over(whole).alias("total"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    joined = dealt.withColumn("_inside", inside).join(starts, [group, "_part"])
    return joined.withColumn("place", F.col("_start") + F.col("_inside")).drop("_part", "_inside", "_start")
