"""Quality rules whose limits follow each language and source.

A fixed cutoff that suits one source throws out half of another.  Here each
language and source has quantile sketches of its documents' measures, and a
document fails where a measure lies far beyond what is usual there.  Sketches
merge, so small sources borrow the limits of their language, and small
languages those of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx
from ledgerlens.session import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
#: Shares that get limits, each with the least excess over the median that counts as unusual.  The excess only decides
#: where nine of ten documents have the same share, such as no symbols at all.
SHARES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.02),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "dup_line_share": ("n_dup_lines / greatest(n_words, 1)", 0.02),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", 0.02),
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _measured(run: tx.Run) -> list[np.ndarray]:
    data, offsets, count = run.data, run.offsets, run.last - run.first
    solid = ~tx.SPACE[data]
    found = tx.spans(solid, offsets)
    keys = tx.span_keys(data, found)

    lines = tx.spans(data != 10, offsets)
    sums = np.concatenate([[0], np.cumsum(solid)])
    filled = tx.Spans(*(part[sums[lines.end] > sums[lines.start]] for part in lines))
    owners, _ = tx.distinct(filled.text, tx.span_keys(data, filled))
    repeated_lines = np.bincount(filled.text, minlength=count) - np.bincount(owners, minlength=count)

    first, window = tx.windows(found.text, keys, 3)
    window = (found.text[first].astype(np.uint64) << np.uint64(tx.KEY_BITS)) | (window >> np.uint64(64 - tx.KEY_BITS))
    ordered = np.sort(window)
    there, _ = tx.Lookup(ordered[1:][ordered[1:] == ordered[:-1]]).find(window)
    repeated = np.zeros(len(keys), bool)
    for k in range(3):
        repeated[first[there] + k] = True
    return [
        np.bincount(found.text, minlength=count),
        tx.per_text(solid & ((data & 0xC0) != 0x80), offsets),
        tx.per_text(_SYMBOLS[data], offsets),
        repeated_lines,
        np.bincount(found.text[repeated], minlength=count),
        tx.per_text(_CAPITALS[data], offsets),
    ]


def measures_of(text: Column) -> Column:
    """Struct of counts over a text: words, characters in words, symbols, repeated lines, words in repeated
    three-word runs, and capitals A to Z.  All are 0 for a null or empty text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measured(run) for run in tx.runs(texts)] or [[np.empty(0, np.int64)] * len(MEASURES)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts, strict=True)], MEASURES)

    return measure.asNondeterministic()(text)


def adaptive_limits(shares: DataFrame, groups: list[str], least: int = 200, reach: float = 16.0) -> DataFrame:
    """A row for each combination of ``groups`` with an upper limit for each share.

    The limit is the median plus ``reach`` times its distance to the ninth decile, and at least the excess in
    ``SHARES``.  Up to a tenth of a group may be junk without moving its limits.  A combination with under ``least`` rows takes its limits from the merged sketches of the next wider
    one (without the last group), and so on up to all rows.
    """
    names = list(SHARES)
    sketches = materialize(shares.groupBy(*groups).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in names)), "sketches")
    table = sketches.select(*groups)
    for depth in range(len(groups), -1, -1):
        known = groups[:depth]
        merged = sketches.groupBy(*known).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in names))
        limits = []
        for name in names:
            middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(at)) for at in (0.5, 0.9))
            limits.append((middle + F.greatest(reach * (upper - middle), F.lit(SHARES[name][1]))).alias(name))
        level = merged.where(F.col("n") >= (least if depth else 0)).select(*(F.col(g).alias(f"_{g}") for g in known), F.struct(*limits).alias(f"limits{depth}"))
        match = F.lit(True)
        for group in known:
            match &= F.col(group).eqNullSafe(F.col(f"_{group}"))
        table = table.join(F.broadcast(level) if not depth else level, match, "left").drop(*(f"_{g}" for g in known))
    chosen = F.coalesce(*(F.col(f"limits{depth}") for depth in range(len(groups), -1, -1)))
    return table.select(*groups, chosen.alias("limits"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, ``base_failed``, ``kept`` and the names of the limits exceeded, for every row.

    ``docs`` has doc_id, text, lang and source.  A text fails outright with under 50 words or with more than half of
    its words in repeated three-word runs; null and empty texts do so.  Other texts set the limits and are kept if
    they exceed none.  Rows without a language or source form groups of their own.
    """
    measured = materialize(docs.select("doc_id", "lang", "source", measures_of(F.col("text")).alias("m")).select("doc_id", "lang", "source", "m.*"), "measures")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = measured.withColumn("base_failed", failed).withColumns({name: F.expr(f"double({how})") for name, (how, _) in SHARES.items()})
    limits = adaptive_limits(judged.where("not base_failed"), ["lang", "source"]).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    joined = judged.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    beyond = F.array_compact(F.array(*(F.when(F.col(name) > F.col(f"limits.{name}"), F.lit(name)) for name in SHARES)))
    kept = ~F.col("base_failed") & (F.size(beyond) == 0)
    return joined.select("doc_id", *MEASURES[:5], "base_failed", kept.alias("kept"), beyond.alias("exceeded"), "n_capitals")
