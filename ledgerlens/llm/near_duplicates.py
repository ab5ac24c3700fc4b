"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and groups.

Two documents are linked if their sets of word shingles are similar enough.  Equal
sets are one node from the start.  SuperMinHash signatures cut into bands find the
pairs to look at; every link is confirmed on full sets.  Within a band's bucket
each document is first compared with the bucket's smallest one only.  Where that
leaves a bucket in several pieces, its documents are compared with each other in
blocks, which hand on one link for each two pieces that touch.  So a group of
copies costs links in proportion to its size, and no link between pieces is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.llm.graphs import components
from ledgerlens.session import materialize

ROWS = 4
#: Shingles in a block of documents that one task compares with another block.
BLOCK_SHINGLES = 500_000


def sets(run: tx.Run, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts and distinct shingles of a run: runs of ``width`` words, capitals A to Z made small."""
    found = tx.words(run)
    return tx.distinct(*tx.shingles(found.text, tx.span_keys(tx.LOWER[run.data], found), run.last - run.first, width))


def signatures(text: np.ndarray, keys: np.ndarray, count: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (texts x size) of sets of distinct keys.

    Each key visits the slots in a random order of its own and offers, at step j, a random number from j to j + 1;
    a slot keeps the least offer.  A text is done once all its slots hold offers below the next step, after one or
    two steps for all but short texts.
    """
    low = np.uint64(48)
    slots = np.full(count * size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for step in range(size):
        draw = tx.step(keys, step)
        pick = step + (((draw >> low) * np.uint64(size - step)) >> np.uint64(16)).astype(np.int64)
        offer = (draw & np.uint64((1 << 48) - 1)) | (np.uint64(step) << low)
        if step:
            rows = np.arange(len(keys))
            pick_slot = order[rows, pick]
            order[rows, pick] = order[:, step]
        else:
            pick_slot = pick
        np.minimum.at(slots, text * size + pick_slot, offer)
        open_texts = slots.reshape(count, size).max(axis=1) >= (np.uint64(step + 1) << low)
        stay = open_texts[text]
        if not stay.any():
            break
        if step:
            order = order[stay]
        else:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(stay.sum()), 1))
            order[np.arange(len(order)), pick[stay]] = 0
        text, keys = text[stay], keys[stay]
    return slots.reshape(count, size)


def _described(text: Column, width: int, bands: int) -> Column:
    """Struct of a text's set size, two sums that stand for the whole set, and a key for each band."""
    size = ROWS * bands
    steps = tx.step(np.arange(size, dtype=np.uint64), 0) | np.uint64(1)

    @F.arrow_udf("n int, first long, second long, bands array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        n, sums, keys = np.zeros(len(texts), np.int32), np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), bands), np.uint64)
        for run in tx.runs(texts):
            row, shingle = sets(run, width)
            here, count = slice(run.first, run.last), run.last - run.first
            n[here] = np.bincount(row, minlength=count)
            ends = np.concatenate([[0], np.cumsum(n[here])])
            for k in range(2):
                total = np.zeros(len(shingle) + 1, np.uint64)
                np.cumsum(tx.step(shingle, size + k), out=total[1:])
                sums[k, here] = total[ends[1:]] - total[ends[:-1]]
            marks = signatures(row, shingle, count, size) * steps
            keys[here] = tx.mix(marks.reshape(count, bands, ROWS).sum(axis=2) + np.arange(bands, dtype=np.uint64))
        return pa.StructArray.from_arrays(
            [pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))],
            ["n", "first", "second", "bands"],
        )

    return describe.asNondeterministic()(text)


def _shingle_lists(text: Column, width: int) -> Column:
    @F.arrow_udf("array<long>")
    def lists(texts: pa.Array) -> pa.Array:
        ends, found = [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
        for run in tx.runs(texts):
            row, shingle = sets(run, width)
            ends.append(np.cumsum(np.bincount(row, minlength=run.last - run.first)) + ends[-1][-1])
            found.append(shingle.astype(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found)))

    return lists(text)


def _links_between(percent: int):
    """A function over one or two blocks of a group that returns a link for each two pieces that touch."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        lists = [np.asarray(x, np.int64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in lists])
        _, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(lists)), sizes)
        # A set can only be in a link if enough of its shingles occur in other sets too.
        common = counts[place] > 1
        able = 100 * np.bincount(owner[common], minlength=len(lists)) >= percent * sizes
        keep = common & able[owner]
        owner, place = owner[keep], place[keep]
        pieces, ids = group["component"].to_numpy().copy(), group["id"].to_numpy()
        names, numbers = np.unique(pieces[able], return_counts=True)
        links = []
        if len(names) > 1:
            rest = np.flatnonzero(able & (pieces != names[numbers.argmax()]))
            ends = np.searchsorted(owner, np.arange(len(lists) + 1))
            for one in rest:
                mark = np.zeros(len(counts), bool)
                mark[place[ends[one] : ends[one + 1]]] = True
                shared = np.bincount(owner[mark[place]], minlength=len(lists))
                near = (100 * shared >= percent * (sizes + sizes[one] - shared)) & able
                for piece in np.unique(pieces[near & (pieces != pieces[one])]):
                    links.append((ids[one], ids[near & (pieces == piece)][0]))
                    pieces[pieces == piece] = pieces[one]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if 100 times the shingles they share is at least ``percent`` times those of either.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that document.  A text with fewer
    than ``width`` words is one shingle; one without words, or null, has none and is linked with nothing.  A null
    doc_id is linked with nothing either.  Of rows that repeat a doc_id, each is described by its own text.
    """
    described = docs.select("doc_id", _described(F.col("text"), width, bands).alias("d")).select("doc_id", "d.*")
    described = materialize(described, "signatures")
    whole = described.where("n > 0 and doc_id is not null")
    same = whole.groupBy("first", "second", "n").agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands"))
    same = materialize(same, "distinct-sets")

    marks = same.select("id", "n", F.explode("bands").alias("band"))
    least = marks.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    spokes = materialize(marks.join(least, "band").where("id <> hub").select("id", "n", "hub").distinct(), "spokes")
    nodes = spokes.select("id").union(spokes.select("hub")).distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(nodes.hint("shuffle_hash"), "id", "left_semi")
    full = materialize(texts.select("id", _shingle_lists(F.col("text"), width).alias("shingles")), "shingles")

    hubs = full.select(F.col("id").alias("hub"), F.col("shingles").alias("others"))
    likely = F.expr(f"100 * least(size(shingles), size(others)) >= {percent} * greatest(size(shingles), size(others))")
    shared = F.size(F.array_intersect("shingles", "others"))
    close = 100 * shared >= percent * (F.size("shingles") + F.size("others") - shared)
    found = materialize(spokes.join(full, "id").join(hubs, "hub").where(likely).where(close).select("id", "hub"), "links")
    pieces = components(found)

    # Buckets with one hub are one group: whatever shares a bucket shares its hub.
    placed = same.select("id", "n").join(pieces.withColumnRenamed("node", "id"), "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))
    members = spokes.select("id", "hub").union(spokes.select(F.col("hub").alias("id"), "hub").distinct()).join(placed, "id")
    groups = members.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("total"))
    groups = groups.where("low <> high").select("hub", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(groups, "hub").select("hub", "id", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("hub", "id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    more = materialize(dealt.join(full, "id").groupBy("hub", "x", "y").applyInPandas(_links_between(percent), "a long, b long"), "more-links")
    joined = components(found.select(F.col("id").alias("a"), F.col("hub").alias("b")).union(more))

    group = same.join(joined.withColumnRenamed("node", "id"), "id", "left").select("first", "second", "n", F.coalesce("component", "id").alias("component_id"))
    linked = described.drop("bands").join(group, ["first", "second", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
