"""CSV records from files of any size, each with the header of its own file.

Spark deals out a file in blocks of lines, but a quoted field may hold line breaks, so a record can take several lines
and even cross blocks.  A line starts a record exactly if the quote characters before it in the file are even in
number.  So the quotes of every block are counted first; each task then puts the records of its blocks together as it
reads them.  Only records that cross blocks move between tasks.  The text of the records is parsed by Spark's own CSV
parser.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# With multiLine, the parser leaves line breaks inside quotes as they are.
PARSER = {"escape": '"', "multiLine": "true"}
BLOCK = ["file", "block"]


class Records(NamedTuple):
    """CSV files as tables of text.

    ``files`` has a row for each file with a header: file, header (an array of names) and the names of the folders it
    lies in (``year=2011``) as columns.  ``rows`` has a row for each record below a header: the same columns and cells.
    """

    files: DataFrame
    rows: DataFrame


def cells(record: Column, width: int) -> Column:
    """A record as an array of ``width`` texts; missing and empty fields are null."""
    parsed = F.from_csv(record, ", ".join(f"f{k} string" for k in range(width)), PARSER)
    return F.array(*[F.nullif(parsed[f"f{k}"], F.lit("")) for k in range(width)])


def cell(row: Column, header: Column, name: str) -> Column:
    """The cell below a name of the header, or null if the header lacks it."""
    place = F.array_position(header, name)
    return F.when(place > 0, F.get(row, (place - 1).cast("int")))


def lacking(header: Column, names: Sequence[str]) -> Column:
    """Those of ``names`` that a header lacks, in their order."""
    return F.filter(F.array(*map(F.lit, names)), lambda name: ~F.array_contains(header, name))


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records in each block of lines.

    Lines have the block's number, whether it begins within a record, and whether their quotes are odd in number.
    ``line`` is where a record starts in its block, from 1, or 0 for the rest of one from an earlier block.  ``ends``
    tells whether it ends here, and ``first`` marks the records among which the block's first with text is.
    """
    names = ["number", "line", "ends", "first", "text"]
    current, within, passed, start, parts, headed = None, False, 0, 0, [], False

    def loose(number: int, line: int, ends: bool, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([line], pa.int64()), pa.array([ends]), pa.array([True]), pa.array(["\n".join(texts)])], names)

    for batch in batches:
        numbers = batch["number"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            lines = batch.slice(low, high - low)
            if numbers[low] != current:
                if parts:
                    yield loose(current, start, False, parts)
                current, within, passed, start, parts, headed = int(numbers[low]), lines["within"][0].as_py(), 0, 0, [], False
            after = (np.cumsum(lines["odd"].to_numpy(zero_copy_only=False)) + within) % 2 == 1
            before = np.concatenate([[within], after[:-1]])
            alone = ~before & ~after
            place, text = passed + 1 + np.arange(len(alone)), lines["value"]
            for k in np.flatnonzero(~alone).tolist():
                if not before[k]:
                    start = int(place[k])
                parts.append(text[k].as_py())
                if not after[k]:
                    yield loose(current, start, True, parts)
                    parts = []
            first = np.zeros(len(alone), bool)
            if not headed:
                found = next((k for k in np.flatnonzero(alone).tolist() if text[k].as_py().rstrip("\r\ufeff")), None)
                headed = found is not None
                first[[found] if headed else []] = True
            whole = pa.RecordBatch.from_arrays([lines["number"], pa.array(place), pa.array(alone), pa.array(first), text], names)
            yield whole if alone.all() else whole.filter(pa.array(alone))
            within, passed = bool(after[-1]), passed + len(alone)
    if parts:
        yield loose(current, start, False, parts)


def _crossing(edges: DataFrame) -> DataFrame:
    """The records that take several blocks, each with the place where it starts."""
    place = F.struct("block", "line")
    begun = F.count(F.when(F.col("line") > 0, True)).over(Window.partitionBy("file").orderBy("block", "line"))
    pieces = edges.where("line = 0 or not ends").withColumn("record", begun).groupBy("file", "record")
    texts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))["text"]
    found = pieces.agg(F.min(F.struct(place.alias("place"), "number")).alias("start"), F.array_join(texts, "\n").alias("text"))
    return found.select("start.number", "start.place.line", "text")


def read_records(spark: SparkSession, path: str) -> Records:
    """Read CSV files with headers; any number of tasks read one file.

    Quoted fields may hold line breaks, separators and doubled quotes.  Files may order their columns differently, and
    lines may end in LF or CRLF.  Blank lines are skipped, and a file without a header has no row.  The files are read
    again whenever the rows are; only headers and records that cross blocks are written to the shared folder.
    """
    found = spark.read.text(path, lineSep="\n")
    folders = [name for name in found.columns if name != "value"]
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = found.select(*folders, *place, "value")

    counted = lines.groupBy(*folders, *BLOCK).agg(F.count_if(quotes % 2 == 1).alias("odd"))
    until = F.sum("odd").over(Window.partitionBy("file").orderBy("block"))
    blocks = counted.select(*folders, *BLOCK, ((until - F.col("odd")) % 2 == 1).alias("within"), (until % 2 == 1).alias("open"), (F.col("odd") > 0).alias("mixed"))
    blocks = materialize(blocks.withColumn("number", F.monotonically_increasing_id()), "csv-blocks")

    def assembled(some: DataFrame, how: str) -> DataFrame:
        # Broadcast, so that the lines stay in their order.
        numbered = lines.select(*BLOCK, "value").join(F.broadcast(some.select(*BLOCK, "number", "within", "mixed")), BLOCK, how)
        known = F.coalesce("number", F.raise_error(F.lit("files changed while they were read")).cast("long")).alias("number")
        # Quotes are counted again only where a block has lines with an odd number of them.
        odd = F.when(F.col("mixed"), quotes % 2 == 1).otherwise(False).alias("odd")
        return numbered.select(known, "within", odd, "value").mapInArrow(_assembled, "number long, line long, ends boolean, first boolean, text string")

    # Headers, and what lies at the edges of blocks.
    edges = assembled(blocks.where("block = 0 or within or open"), "inner").where("first or line = 0 or not ends")
    edges = materialize(edges.join(F.broadcast(blocks.select("number", *BLOCK)), "number"), "csv-edges")
    crossing = _crossing(edges)
    clean = F.when(F.endswith("text", F.lit("\r")), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text")).alias("text")
    starts = edges.where("line > 0 and ends").select("number", "line", "text").union(crossing).select("number", "line", clean).where("text <> ''")
    first = F.min(F.struct("line", "text")).alias("first")
    heads = materialize(starts.join(blocks.where("block = 0"), "number").groupBy(*folders, "file").agg(first), "csv-headers")
    text = F.regexp_replace("first.text", "^\uFEFF", "")
    width = heads.agg(F.max(F.size(F.split(text, ",")))).first()[0] or 1
    names = F.transform(cells(text, width), lambda name: F.coalesce(name, F.lit("")))
    files = heads.select(*folders, "file", names.alias("header"), F.col("first.line").alias("top"))

    records = assembled(blocks, "left").where("line > 0 and ends").select("number", "line", "text").union(crossing)
    headed = blocks.select("number", *BLOCK).join(files, "file")
    below = records.select("number", "line", clean).where("text <> ''").join(F.broadcast(headed), "number").where("block > 0 or line > top")
    return Records(files.drop("top"), below.select(*folders, "file", "header", cells(F.col("text"), width).alias("cells")))
