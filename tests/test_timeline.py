"""Ordered timelines over many ranges."""

from pyspark.sql import functions as F

from ledgerlens.operators import gaps


def test_more_lines_are_sorted_in_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(gaps, "RANGE_LINES", 100)
    # One customer has nearly all lines, half of them in one minute.
    ts = F.timestamp_seconds(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") * 60)).cast("timestamp_ntz")
    clean = spark.range(4000).select(F.when(F.col("id") < 10, 1).otherwise(2).alias("customer_id"), ts.alias("ts"), F.col("id").cast("string").alias("invoice_no"), F.lit(1.0).alias("line_total"))
    found = gaps.customer_timeline(clean)
    sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    rows = [(row.customer_id, row.ts) for row in found.collect()]
    assert len(rows) == 4000 and rows == sorted(rows)
    assert len(sizes) > 20 and max(sizes) < 1000
