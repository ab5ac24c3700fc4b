"""Mixing sources to target weights with proportionate-fair scheduling.

Documents of each source lie in blocks.  Block k of a source with weight w may
not start before slot k/w of the mixture and must be placed by (k+1)/w.  Placing
whichever released block has the earliest deadline keeps every source within one
block of its share at every point, so a model that stops anywhere in the mixture
has seen the intended weights.  The schedule holds one entry for each block, and
blocks grow with the data, so its length is bounded; every document finds its
slot by a join.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import number_within

#: Weights are whole numbers of this fraction of their total, so that no rounding adds up over a schedule.
WEIGHT_STEPS = 1 << 60


class Placed(NamedTuple):
    """A block of a source, which has to lie from slot ``release`` to before ``deadline``, and its slot."""

    source: str | None
    block: int
    release: int
    deadline: int
    slot: int


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float]) -> list[Placed]:
    """The slot of every block: of those released, the one with the earliest deadline comes first.

    ``blocks`` says how many each source has.  Where a source has ended, slots that no other source may use yet stay
    empty.  Sources without a weight above 0 follow after everything else, one after the other.
    """
    names = sorted(blocks, key=lambda source: (source is not None, source))
    total = sum(weights[name] for name in names if weights.get(name, 0) > 0)
    steps = {name: max(1, int(WEIGHT_STEPS * (weights[name] / total))) for name in names if weights.get(name, 0) > 0}
    whole = sum(steps.values())

    def window(name: str | None, block: int) -> tuple[int, int]:
        return block * whole // steps[name], -(-(block + 1) * whole // steps[name])

    waiting = [(0, rank, 0) for rank, name in enumerate(names) if name in steps]
    released: list[tuple[int, int, int, int]] = []
    plan, slot = [], 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, rank, block = heapq.heappop(waiting)
            heapq.heappush(released, (window(names[rank], block)[1], rank, block, release))
        deadline, rank, block, release = heapq.heappop(released)
        plan.append(Placed(names[rank], block, release, deadline, slot))
        if block + 1 < blocks[names[rank]]:
            heapq.heappush(waiting, (window(names[rank], block + 1)[0], rank, block + 1))
        slot += 1
    for name in names:
        if name not in steps:
            plan += [Placed(name, block, slot, slot + blocks[name], slot + block) for block in range(blocks[name])]
            slot += blocks[name]
    return plan


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temper: float = 0.5, block_rows: int = 64, most_blocks: int = 200_000) -> DataFrame:
    """``docs`` with ``position``, its place in the mixture, and the block, slot, release and deadline behind it.

    ``docs`` has doc_id and source.  Without ``weights`` a source weighs as its number of rows to the power
    ``temper``.  Rows of a source come in random but repeatable order; a null source is one of its own, and rows that
    repeat a doc_id, or lack one, each get a place.  All rows are placed: where a source ends, its later slots stay
    empty and the others keep their proportions.  Sources that ``weights`` leaves out, or gives 0, come after everything else.
    Columns of ``docs`` with the names of new ones are replaced.

    A block has ``block_rows`` rows, or more where that would make over ``most_blocks`` blocks.  The driver holds one
    entry for each block, so ``most_blocks`` and one for each source at most.
    """
    counted = {row["source"]: row["count"] for row in docs.groupBy("source").count().collect()}
    given = weights if weights is not None else {source: count**temper for source, count in counted.items()}
    size = max(block_rows, -(-sum(counted.values()) // most_blocks))
    plan = schedule({source: -(-count // size) for source, count in counted.items()}, given)
    columns = zip(*plan, strict=True) if plan else [[]] * len(Placed._fields)
    types = [pa.string(), *[pa.int64()] * 4]
    planned = pa.table([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names=[f"_{name}" for name in Placed._fields])
    table = docs.sparkSession.createDataFrame(planned)

    rows = docs.drop(*Placed._fields[1:], "position").select("source", "doc_id", F.expr("struct(*)").alias("row"))
    numbered = number_within(rows, "source", docs.select("source", "doc_id"), F.col("doc_id"), "_number", [F.col("doc_id")])
    block = F.floor(F.col("_number") / size)
    joined = numbered.join(table, F.col("source").eqNullSafe(F.col("_source")) & (block == F.col("_block")))
    position = F.col("_slot") * size + F.pmod("_number", F.lit(size))
    return joined.select("row.*", *(F.col(f"_{name}").alias(name) for name in Placed._fields[1:]), position.alias("position"))
