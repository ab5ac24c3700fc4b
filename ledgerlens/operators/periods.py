"""Time slices of clean lines: calibration, holdout and the trailing window.

The two global times the features hang on (the latest calibration sale and
the latest sale overall) are one-row aggregates.  They are attached to rows
as scalar subqueries, which Spark computes once and broadcasts as a value,
so no join multiplies rows and no window runs without a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import to_double_money, ts_literal

DEFAULT_CUTOFF = "2011-06-01"
DEFAULT_RECENT_DAYS = 30


def time_anchors(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One row: ``snapshot_ts`` (latest sale before the cutoff) and ``max_ts`` (latest sale).

    Lines without a sale time are ignored; both are null without lines.
    """
    ts = F.col("ts")
    return lines.agg(
        F.max(F.when(ts < ts_literal(cutoff), ts)).alias("snapshot_ts"),
        F.max(ts).alias("max_ts"),
    )


def max_ts_value(lines: DataFrame) -> Column:
    """The latest sale time as a scalar expression."""
    return lines.agg(F.max("ts")).scalar()


def window_start(anchor: Column, days: int = DEFAULT_RECENT_DAYS) -> Column:
    """``anchor - days``: the inclusive start of a trailing window."""
    return anchor - F.make_dt_interval(F.lit(days))


def split_by_cutoff(clean: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each dated clean line labelled 'calibration' (before the cutoff) or 'holdout'.

    Midnight on the cutoff is holdout; lines without a sale time are in
    neither period and are left out.
    """
    ts = F.col("ts")
    return clean.where(ts.isNotNull()).select(
        "invoice_no",
        "customer_id",
        "ts",
        "line_total",
        F.when(ts < ts_literal(cutoff), F.lit("calibration")).otherwise(F.lit("holdout")).alias("period"),
    )


def trailing_window(clean: DataFrame, days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Clean lines at most ``days`` before the latest sale time, edge included."""
    start = window_start(max_ts_value(clean), days)
    return clean.where(F.col("ts") >= start).select("invoice_no", "customer_id", "ts", "line_total")


def period_summary(compact: DataFrame, cutoff: str = DEFAULT_CUTOFF, days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Lines, invoices, customers and spend of calibration, holdout and the trailing window.

    Reads compacted (customer, invoice, time) rows with their line counts and
    exact spends.  Each row is tagged with the periods it belongs to (holdout
    and recent overlap) and one grouped aggregate counts them; the distinct
    counts are planned by Spark as a distributed distinct aggregation.  An
    empty period still gets a row with zeros.
    """
    ts = F.col("ts")
    c = ts_literal(cutoff)
    start = window_start(max_ts_value(compact), days)
    tagged = compact.where(ts.isNotNull()).select(
        "invoice_no",
        "customer_id",
        "n_lines",
        "spend",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(ts < c, F.lit("calibration")),
                    F.when(ts >= c, F.lit("holdout")),
                    F.when(ts >= start, F.lit("recent")),
                )
            )
        ).alias("period"),
    )
    counted = tagged.groupBy("period").agg(
        F.sum("n_lines").alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("spend").alias("spend"),
    )
    periods = compact.sparkSession.createDataFrame([("calibration",), ("holdout",), ("recent",)], "period string")
    # At most three rows on each side.
    return periods.join(F.broadcast(counted), "period", "left").select(
        "period",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce(to_double_money(F.col("spend")), F.lit(0.0)).alias("spend"),
    )
