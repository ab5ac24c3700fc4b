"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree.  At each node every child draws an exponential
time from a hash of the child's name and the document's id, divided by the
child's weight, and the earliest wins.  So children get documents in proportion
to their weights, and changed weights move documents only to or from the
subtrees that they belong to.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import number_in_order, number_within


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """Shards from 0 in regions of ``racks`` racks with ``per_rack`` shards each; the last ones may be partly filled."""
    return [Shard(shard // (racks * per_rack), shard // per_rack, shard) for shard in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region and rack of its own.

    No other subtree's weight changes, so documents move only into the new shard.
    """
    return [*tree, Shard(*(max((shard[k] for shard in tree), default=-1) + 1 for k in range(3)), weight)]


def _branches(shards: list[Shard], level: int = 0) -> Column:
    """The children at a level as an array of structs: name, weight and, above the last level, the children below."""
    children: dict[int, list[Shard]] = {}
    for shard in shards:
        children.setdefault(shard[level], []).append(shard)
    nodes = []
    for child, rest in sorted(children.items()):
        below = [_branches(rest, level + 1).alias("below")] if level < 2 else []
        nodes.append(F.struct(F.lit(child).alias("child"), F.lit(float(sum(s.weight for s in rest))).alias("weight"), *below))
    return F.array(*nodes)


def _earliest(key: Column, level: int, children: Column) -> Column:
    """The child with the earliest draw; equal draws go to the smaller number."""

    def draw(node: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(F.lit(level), node["child"], key), 11) + F.lit(0.5)) / float(1 << 53)
        return F.struct((-F.log(even) / node["weight"]).alias("time"), node["child"].alias("child"), node.alias("node"))

    return F.array_min(F.transform(children, draw))["node"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key descends to.  Null keys all go to one shard.  Shards of weight 0 get nothing."""
    tree = [shard for shard in tree if shard.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight above 0")
    region = _earliest(key, 0, _branches(tree))
    rack = _earliest(key, 1, region["below"])
    return _earliest(key, 2, rack["below"])["child"]


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``docs`` with ``shard``, drawn from each row's doc_id, and ``slot``, its place there, gapless from 0.

    Columns of ``docs`` with these names are replaced.  Rows that repeat a doc_id share a shard.
    """
    rest = docs.drop("shard", "slot")
    placed = lambda rows: rows.withColumn("shard", shard_of(F.col("doc_id"), tree))
    rows = placed(rest.select("doc_id", F.expr("struct(*)").alias("row")))
    return number_within(rows, "shard", placed(docs.select("doc_id")), F.col("doc_id"), "slot", [F.col("doc_id")]).select("row.*", "shard", "slot")


def shard_in_order(docs: DataFrame, tree: list[Shard], place: str) -> DataFrame:
    """Like ``shard_documents``, but slots follow the column ``place``, a whole number from 0 of each row's own.

    Rows come out in the order of shards and slots.
    """
    rows = docs.select(F.col(place).alias("_at"), shard_of(F.col("doc_id"), tree).alias("shard"), F.struct(*(docs[name] for name in docs.columns if name not in ("shard", "slot", place))).alias("row"))
    return number_in_order(rows, "shard", len(tree), "_at", "slot").select("row.*", "shard", "slot")
