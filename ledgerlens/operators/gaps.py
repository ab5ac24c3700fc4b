"""Per-customer sequences: ordered timelines and the whole-day gaps between purchases.

Gaps are counted in complete 24-hour periods.  Two events on the same
calendar day are therefore always 0 days apart, and only the first event of
each active day can carry a non-zero gap: the whole days since the previous
active day's last event.  All jobs here lean on that fact so that no window
has to order a customer's full history (see ``features.day_steps``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import day_steps, mean_gap
from ledgerlens.session import materialize

#: Lines of a timeline that are sorted in one task, on average.
RANGE_LINES = 250_000


def customer_timeline(clean: DataFrame) -> DataFrame:
    """Dated clean lines ordered by customer, then sale time.

    Range partitioning on (customer, time) gives a total order across
    partitions, and a hot customer's lines are cut by time into several
    ranges instead of landing in one task.  There are more ranges for more
    lines, so the memory of a task does not grow with the table.  Invoices part
    the lines of a busy minute.
    """
    dated = clean.where(F.col("ts").isNotNull()).select("customer_id", "ts", "invoice_no", "line_total")
    order = "customer_id", "ts", "invoice_no"
    return dated.repartitionByRange(max(1, -(-clean.count() // RANGE_LINES)), *order).sortWithinPartitions(*order)


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 1024) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 disappear).

    Two nested explodes of at most ``chunk`` and ``count / chunk`` elements
    keep every generated array small, however large a count is.  Between them
    the blocks are dealt out anew, so many large counts in one partition do not
    make one task write all the copies.  The number of partitions is given,
    because adaptive execution would merge them by the size before the copying.
    """
    n = F.col(count_col)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = df.where(n > 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    blocks = blocks.repartition(partitions, *blocks.columns)
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_block") * chunk)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_block", "_copy")


def purchase_gaps(compact: DataFrame) -> DataFrame:
    """(customer_id, ts, gap_days) for every dated clean line.

    gap_days is null on the customer's first line, the whole days since the
    previous active day's last line on the first line of each later day, and
    0 on every other line (lines sharing a time included).  Which of several
    tied lines carries the day's gap is arbitrary.

    Only counts per (customer, time) are shuffled; the per-line rows are
    generated afterwards from those counts, so no step orders or moves the
    lines of a customer, a day or a minute together.  The counts are written
    once to the shared folder because both sides of the day join read them.
    """
    per_time = materialize(compact.groupBy("customer_id", "ts").agg(F.sum("n_lines").alias("n")), "line_times")
    steps = day_steps(per_time, weight="n").select("customer_id", "day", "first_ts", "day_gap")
    marked = per_time.withColumn("day", F.to_date("ts")).join(steps, ["customer_id", "day"])
    opens_day = F.col("ts") == F.col("first_ts")
    zeros = marked.select("customer_id", "ts", (F.col("n") - F.when(opens_day, 1).otherwise(0)).alias("copies"))
    firsts = marked.where(opens_day).select("customer_id", "ts", F.col("day_gap").cast("long").alias("gap_days"))
    repeated = repeat_rows(zeros, "copies").select("customer_id", "ts", F.lit(0).cast("long").alias("gap_days"))
    return firsts.unionByName(repeated)


def distinct_invoices(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, invoice_no) with its earliest dated sale time."""
    return (
        clean.where(F.col("ts").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("ts").alias("ts"))
    )


def invoice_gaps(clean: DataFrame) -> DataFrame:
    """(customer_id, invoice_no, ts, gap_days) per distinct invoice.

    Invoices are ordered by time, then invoice number; gap_days is null for
    the customer's first invoice.  The distinct invoices are written once to
    the shared folder, since three steps read them.
    """
    invoices = materialize(distinct_invoices(clean), "distinct_invoices")
    firsts = invoices.groupBy("customer_id", F.to_date("ts").alias("day")).agg(
        F.min(F.struct("ts", "invoice_no")).alias("first_invoice")
    )
    steps = day_steps(invoices).select("customer_id", "day", "day_gap")
    marked = firsts.join(steps, ["customer_id", "day"]).select(
        "customer_id",
        F.col("first_invoice.invoice_no").alias("invoice_no"),
        F.col("day_gap"),
        F.lit(True).alias("opens_day"),
    )
    out = invoices.join(marked, ["customer_id", "invoice_no"], "left")
    return out.select(
        "customer_id",
        "invoice_no",
        "ts",
        F.when(F.col("opens_day"), F.col("day_gap")).otherwise(F.lit(0)).cast("long").alias("gap_days"),
    )


def mean_invoice_gap(clean: DataFrame) -> DataFrame:
    """Per customer: mean whole-day gap between consecutive distinct invoices, null with one invoice."""
    totals = day_steps(distinct_invoices(clean)).groupBy("customer_id").agg(
        F.sum("day_gap").alias("gap_days"), F.sum("n").alias("n_invoices")
    )
    return totals.select(
        "customer_id",
        mean_gap(F.col("gap_days"), F.col("n_invoices")).alias("avg_days_between_invoices"),
    )
