"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows become leaves, and every run of a few neighbouring nodes becomes the hash of their digests, until one node is
left for each group, and then one for all groups.  Levels are not tables of nodes: an aligned block of nodes keeps each
of its levels as one string of hex digests.  Digests have a fixed width, so parents are hashes of substrings, and the
substrings beside a node in its run are its siblings.  The roots of the blocks are the nodes of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import number_by_order
from ledgerlens.session import materialize

#: Characters of a digest: SHA-256 in hex.
DIGEST = 64
#: Levels that a block covers; with runs of two, a block holds up to 256 nodes.
BLOCK_LEVELS = 8


def leaf_of(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, and ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """All digests of a proof in one string, from the leaf's level to the root, left to right."""
    return F.array_join(F.transform(siblings, lambda run: F.concat(run["left"], run["right"])), "")


def _cut(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level from number ``first`` on; fewer or none at its end."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), (count * DIGEST).cast("int"))


def _parents(level: Column, run: int) -> Column:
    runs = F.ceil(F.octet_length(level) / (run * DIGEST))
    hashes = F.transform(F.sequence(F.lit(0), runs - 1), lambda k: F.sha2(_cut(level, k * run, F.lit(run)), 256))
    # As bytes, since a cut from a string counts characters from its start.
    return F.array_join(hashes, "").cast("binary")


def _siblings(levels: Column, place: Column, run: int) -> Column:
    """What stands beside node ``place`` and beside each of its ancestors below the last level."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(run), height))
        inner = node % run
        left, right = _cut(level, node - inner, inner), _cut(level, node + 1, run - 1 - inner)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _climb(nodes: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
    """Give every node its siblings up to its family's root; return the nodes' rows, and the roots.

    ``nodes`` has family, place (from 0 in the family), total (nodes in the family), digest and row.
    """
    width = run**BLOCK_LEVELS
    blocks = nodes.groupBy("family", F.floor(F.col("place") / width).alias("block")).agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")
    )

    def higher(levels: Column, _: Column) -> Column:
        # A family's only block ends with its root; where there are more, all climb equally far.
        last = F.element_at(levels, -1)
        done = (F.col("total") <= width) & (F.octet_length(last) == DIGEST)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(last, run))))

    leaves = F.array(F.array_join("nodes.digest", "").cast("binary"))
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), leaves, higher)
    blocks = materialize(blocks.withColumn("levels", levels), "manifest-blocks")

    end = F.element_at("levels", -1).cast("string")
    proofs = F.transform("nodes", lambda node, k: F.struct(node["row"].alias("row"), _siblings(F.col("levels"), k, run).alias("siblings")))
    placed = blocks.select("family", "block", F.inline(proofs))
    roots = blocks.where(F.col("total") <= width).select("family", end.alias("top"))
    upper = blocks.where(F.col("total") > width)
    if upper.isEmpty():
        return placed.drop("block"), roots
    totals = F.ceil(F.col("total") / width).alias("total")
    above, tops = _climb(upper.select("family", F.col("block").alias("place"), totals, end.alias("digest"), F.col("block").alias("row")), run)
    above = above.select("family", F.col("row").alias("block"), F.col("siblings").alias("more"))
    whole = F.concat("siblings", F.coalesce("more", F.array().cast(placed.schema["siblings"].dataType)))
    return placed.join(above, ["family", "block"], "left").select("family", "row", whole.alias("siblings")), roots.union(tops)


def with_proofs(rows: DataFrame, leaf: str, group: str, order: list[str], run: int = 2) -> DataFrame:
    """Add ``siblings``, ``subroot`` and ``root`` to rows that hold their digest in column ``leaf``.

    The rows of each ``group`` ascend by ``order``, nulls first, and every ``run`` consecutive nodes become one, the
    last ones of a level even if they are fewer.  What is left is the group's ``subroot``; the subroots, ordered by
    group, lead to ``root`` in the same way.  ``siblings`` lists, from the leaf up, what stands left and right of the
    row's node in its run; see ``folded``.  A null group is a group, rows equal in ``order`` are ordered by digest, and
    repeated rows are leaves of their own.  Without rows there is no root.  All columns of ``rows`` travel along, so
    leave out texts.
    """
    family = F.struct(F.col(group).alias("group"))
    leaves = materialize(rows.select(family.alias("family"), F.col(leaf).alias("digest"), F.struct(*order).alias("sort"), F.struct(*rows.columns).alias("row")), "leaves")
    placed, roots = _climb(number_by_order(leaves, "family", ["sort", "digest"]), run)

    roots = materialize(roots, "subroots")
    tops = roots.select(F.struct(F.lit(0)).alias("family"), F.col("family").alias("sort"), F.col("top").alias("digest"), F.struct("family", "top").alias("row"))
    above, root = _climb(number_by_order(tops, "family", ["sort"]), run)
    last = above.crossJoin(F.broadcast(root.select(F.col("top").alias("root"))))
    last = last.select(F.col("row.family").alias("family"), F.col("row.top").alias("subroot"), F.col("siblings").alias("more"), "root")
    found = placed.join(last, "family")
    return found.select("row.*", F.concat("siblings", "more").alias("siblings"), "subroot", "root")
