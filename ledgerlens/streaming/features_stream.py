"""Keep the customer feature table current while invoice lines land as files.

Each micro-batch of raw lines is compacted to (customer, invoice, sale time)
rows with line counts and exact spends, and written under its batch id.  Then
the histories of the customers in the batch, and of no others, are worked out
anew from all their compacted rows and written beside the older ones.  Features
also depend on times and rates of all customers; these are applied when the
table is read, with the functions that the batch job uses.

The state lies in a fixed number of buckets by a hash of the customer, and a
batch reads only those of its customers.  ``merge_state`` folds all batches into
one, so that a batch does not have to look into every earlier one either.

Exactly once: Spark's checkpoint records which files make up each batch; a
batch replayed after a failure writes a second attempt of the same batch,
and readers keep one attempt per batch, so no line is counted twice or
lost.  Late lines (sold long before they arrive) are just more rows:
nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.features import base_from_history, compact_raw_lines, customer_history, derive_features
from ledgerlens.operators.periods import DEFAULT_CUTOFF, DEFAULT_RECENT_DAYS
from ledgerlens.schema import INVOICE_LINES_SCHEMA
from ledgerlens.session import materialize
from ledgerlens.streaming.attempts import finished_batches, read_batches, write_batch


#: Folders that customers are spread over.  It must stay as it is for as long as a state is in use.
BUCKETS = 64


def _in_buckets(rows: DataFrame) -> DataFrame:
    """Rows with their customer's bucket, each bucket in one task, which then writes one file for it."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")).repartition("bucket")


def _compacted(spark: SparkSession, work_dir: str, batches: DataFrame | None = None) -> DataFrame:
    """Compacted rows of all batches so far, or of ``batches``, with their buckets."""
    empty = compact_raw_lines(spark.createDataFrame([], INVOICE_LINES_SCHEMA)).withColumn("bucket", F.lit(0))
    return read_batches(spark, f"{work_dir}/state", empty.schema, batches)


def _histories(spark: SparkSession, work_dir: str, compact: DataFrame) -> DataFrame:
    """The newest history of each customer; ``compact`` is only needed for its columns."""
    schema = _with_batch(customer_history(compact), 0).schema
    histories = read_batches(spark, f"{work_dir}/customers", schema)
    newest = histories.groupBy("customer_id").agg(F.max_by(F.struct(*histories.columns), "updated_by").alias("newest"))
    return newest.select("newest.*")


def _with_batch(history: DataFrame, batch_id: int) -> DataFrame:
    return history.withColumn("updated_by", F.lit(batch_id).cast("long"))


def current_feature_table(
    spark: SparkSession, work_dir: str, recent_days: int = DEFAULT_RECENT_DAYS, **feature_args
) -> DataFrame:
    """The feature table over every line read so far; no rows before the first batch.

    Each customer's newest history counts.  ``feature_args`` go to ``derive_features``.
    """
    compact = _compacted(spark, work_dir).drop("bucket")
    return derive_features(base_from_history(_histories(spark, work_dir, compact), compact, recent_days), **feature_args)


def refresh_batch(batch: DataFrame, batch_id: int, work_dir: str, cutoff: str = DEFAULT_CUTOFF) -> None:
    """Add one micro-batch of raw lines to the state and update the histories of its customers."""
    spark = batch.sparkSession
    write_batch(_in_buckets(compact_raw_lines(batch)), f"{work_dir}/state", batch_id, ["bucket"])
    own = finished_batches(spark, f"{work_dir}/state").where(F.col("batch_id") == batch_id)
    customers = _compacted(spark, work_dir, own).select("customer_id", "bucket").distinct()
    rows = materialize(_rows_of(spark, work_dir, customers), "batch_customers")
    write_batch(_with_batch(customer_history(rows, cutoff), batch_id), f"{work_dir}/customers", batch_id)


def _rows_of(spark: SparkSession, work_dir: str, customers: DataFrame) -> DataFrame:
    """All compacted rows of some customers, given with their buckets; other buckets are not read."""
    buckets = [row.bucket for row in customers.select("bucket").distinct().collect()]
    found = _compacted(spark, work_dir).where(F.col("bucket").isin(buckets))
    return found.join(customers, ["customer_id", "bucket"], "left_semi").drop("bucket")


def merge_state(spark: SparkSession, work_dir: str) -> None:
    """Fold the state of all batches so far into one; run it while the stream is stopped.

    Rows of one sale are added up, and of each customer's histories only the newest stays.  The stream goes on from
    there, and a replayed batch that was merged already is not counted again.
    """
    last = finished_batches(spark, f"{work_dir}/customers").agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    state = _compacted(spark, work_dir, finished_batches(spark, f"{work_dir}/state").where(F.col("batch_id") <= last)).drop("bucket")
    sums = [F.sum(name).cast(state.schema[name].dataType).alias(name) for name in ("n_lines", "spend")]
    histories = materialize(_histories(spark, work_dir, state), "newest-histories")
    write_batch(_in_buckets(state.groupBy("customer_id", "invoice_no", "ts").agg(*sums)), f"{work_dir}/state", last, ["bucket"], merged=True)
    write_batch(histories, f"{work_dir}/customers", last, merged=True)


def start_feature_refresh(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    cutoff: str = DEFAULT_CUTOFF,
) -> StreamingQuery:
    """Start the refresh over parquet files landing in ``landing_dir``.

    ``work_dir`` holds the checkpoint, the compacted state and the customers'
    histories; restarting with the same ``work_dir`` and ``cutoff`` resumes where
    it stopped.
    """
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir)
    writer = lines.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, work_dir, cutoff)).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
