"""Table profiles: numeric summaries, column profiles, value counts and correlations.

Each profile is one aggregate pass (or one grouped aggregate) whose small
result is reshaped into rows; no column is collected to the driver.  Exact
quartiles use a distributed selection whose tasks each hold a bounded
number of distinct values; the approximate variant is a single sketch pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_COLUMNS = ("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, v, n): how often each value occurs in each column, from one pass."""
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    values = df.select(F.inline(named)).where("v is not null")
    return values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, probs: Sequence[float], bucket_values: int = 1_000_000) -> list:
    """Exact quantiles, interpolating linearly at position p * (count - 1).

    ``counts`` has each distinct value ``v`` and how often it occurs, ``n``.
    Distributed selection, with no task ever holding more than about
    ``bucket_values`` distinct values:

    1. approximate quantile edges over the distinct values cut them into
       order-preserving buckets of about ``bucket_values`` values each;
    2. a running count inside each bucket plus the bucket's offset (from the
       per-bucket totals, one row per bucket) gives every distinct value its
       range of ranks;
    3. only the values covering the wanted ranks come back to the driver.
    """
    stats = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = stats["total"], stats["distinct"]
    if not total:
        return [None for _ in probs]
    buckets = max(2, math.ceil(distinct / bucket_values))
    fractions = [i / buckets for i in range(1, buckets)]
    edges = counts.agg(F.percentile_approx("v", fractions, max(10000, 20 * buckets))).first()[0]
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    counts = Bucketizer(splits=splits, inputCol="v", outputCol="bucket").transform(counts.select("v", "n"))
    within = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("n").over(within))
    totals = sorted((r["bucket"], r["bn"]) for r in counts.groupBy("bucket").agg(F.sum("n").alias("bn")).collect())
    offsets, running = [], 0
    for b, bn in totals:
        offsets.append((b, int(running)))
        running += bn
    offset_df = counts.sparkSession.createDataFrame(offsets, "bucket double, offset long")
    # One row per bucket: bounded by distinct / bucket_values.
    placed = ranked.join(F.broadcast(offset_df), "bucket").select(
        "v", (F.col("offset") + F.col("upto") - F.col("n")).alias("first_rank"), (F.col("offset") + F.col("upto")).alias("end_rank")
    )
    wanted = set()
    for p in probs:
        pos = p * (total - 1)
        wanted.update({math.floor(pos), min(math.floor(pos) + 1, total - 1)})
    hit = F.lit(False)
    for r in wanted:
        hit = hit | ((F.col("first_rank") <= r) & (F.lit(r) < F.col("end_rank")))
    found = [(row["first_rank"], row["end_rank"], row["v"]) for row in placed.where(hit).collect()]

    def at(rank: int) -> float:
        return next(val for lo, hi, val in found if lo <= rank < hi)

    out = []
    for p in probs:
        pos = p * (total - 1)
        k = math.floor(pos)
        lo_v, hi_v = at(k), at(min(k + 1, total - 1))
        out.append(lo_v + (hi_v - lo_v) * (pos - k))
    return out


def numeric_summary(df: DataFrame, cols: Sequence[str], bucket_values: int = 1_000_000) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    ``df`` is read twice: for the distinct values of all columns, which are
    written for :func:`exact_quantiles`, and for everything else.
    """
    counts = materialize(distinct_counts(df, cols), "distinct_values")
    quartiles = {c: exact_quantiles(counts.where(F.col("column_name") == c), QUARTILES, bucket_values) for c in cols}
    aggs, rows = [], []
    for c in cols:
        v = F.col(c).cast("double")
        moments = {"count": F.count(v), "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
        found = [F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ("p25", "p50", "p75"))]
        aggs.append(F.struct(F.lit(c).alias("column_name"), *[m.alias(name) for name, m in moments.items()], *found).alias(c))
        rows.append(F.col(c))
    return df.agg(*aggs).select(F.inline(F.array(*rows))).select(*SUMMARY_COLUMNS)


def approx_numeric_summary(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary` with sketch-based quartiles (rank error about 1/accuracy of the count).

    Everything is one aggregate pass over the table.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"),
        ]
    wide = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").cast("long").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__std").alias("std"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__q").getItem(0).alias("p25"),
                    F.col(f"{c}__q").getItem(1).alias("p50"),
                    F.col(f"{c}__q").getItem(2).alias("p75"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(rows)


def column_profile(df: DataFrame, stages: dict[str, Column | None] | None = None) -> DataFrame:
    """Per stage and column: Spark type name, non-null count and stage row count, in one pass.

    ``stages`` maps a stage name to a row condition (None for all rows).
    """
    stages = stages or {"all": None}
    aggs = []
    for s, cond in stages.items():
        keep = F.lit(True) if cond is None else cond
        aggs.append(F.count_if(keep).alias(f"{s}__rows"))
        for c in df.columns:
            aggs.append(F.count(F.when(keep, F.col(c))).alias(f"{s}__{c}"))
    wide = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("stage"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"{s}__{c}").cast("long").alias("non_null"),
                    F.col(f"{s}__rows").cast("long").alias("rows"),
                )
                for s in stages
                for c in df.columns
            ]
        )
    )
    return wide.select(rows)


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.col(count_col).desc(), F.col(col).asc())
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each over the rows where both are non-null.

    Null with fewer than two such rows or zero variance on either side.
    One aggregate pass computes every pair's co-moments; absent columns are skipped.
    """
    cols = [c for c in cols if c in df.columns]
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            sxy, sxx, syy, n = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_count(y, x)
            corr = F.when(
                (n >= 2) & (sxx > 0) & (syy > 0),
                F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy),
            )
            aggs.append(corr.alias(f"{i}__{cols.index(b)}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}__{max(i, j)}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(key).alias("corr")))
    return wide.select(F.inline(F.array(*pairs)))
