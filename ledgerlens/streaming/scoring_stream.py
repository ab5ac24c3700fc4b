"""Score uploads and what-if entries continuously as they arrive.

The model is fitted once, before the stream starts, and passed in.  Every
micro-batch writes its outputs into a new attempt folder under its batch
id; readers keep one attempt per batch, so a batch replayed after a failure
is counted once (see ``attempts``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import scoring, uploads
from ledgerlens.schema import FEATURE_UPLOADS_SCHEMA, WHAT_IF_SCHEMA
from ledgerlens.session import materialize
from ledgerlens.streaming.attempts import finished_batches, read_batches, write_batch

UPLOAD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("predicted_clv", T.DoubleType()),
    ]
)
WHAT_IF_SCORES_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType()), T.StructField("predicted_clv", T.DoubleType())]
)


def _unhandled(batch: DataFrame, key: str, out_dir: str, batch_id: int) -> DataFrame:
    """One row of ``batch`` for each ``key`` that no earlier batch has handled.

    Handled keys are a table of their own, so a batch does not read the scores written so far.  Only earlier batches
    count: one that runs again must not see its own keys.
    """
    spark, path = batch.sparkSession, f"{out_dir}/handled"
    earlier = finished_batches(spark, path).where(F.col("batch_id") < batch_id)
    return batch.dropDuplicates([key]).join(read_batches(spark, path, batch.select(key).schema, earlier), key, "left_anti")


# -- uploads ----------------------------------------------------------------------


def score_upload_batch(model: PipelineModel, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Score one micro-batch of uploads; rejected uploads go to ``rejected`` with their missing names."""
    fresh = materialize(_unhandled(batch, "upload_id", out_dir, batch_id), "fresh_uploads")
    width = uploads.max_header_width(fresh)
    verdicts = uploads.validate_uploads(fresh, width=width)
    write_batch(verdicts.where(~F.col("accepted")), f"{out_dir}/rejected", batch_id)
    scored = scoring.score_customers(model, uploads.parse_uploads(fresh, width=width))
    write_batch(scored.select(*UPLOAD_SCORES_SCHEMA.fieldNames()), f"{out_dir}/scores", batch_id)
    write_batch(fresh.select("upload_id"), f"{out_dir}/handled", batch_id)


def start_upload_scoring(
    spark: SparkSession, model: PipelineModel, landing_dir: str, work_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(FEATURE_UPLOADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.parquet(landing_dir)
    return (
        files.writeStream.foreachBatch(lambda df, bid: score_upload_batch(model, df, bid, f"{work_dir}/out"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def upload_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every score written so far by the upload stream."""
    return read_batches(spark, f"{work_dir}/out/scores", UPLOAD_SCORES_SCHEMA)


# -- what-if entries ----------------------------------------------------------------


def score_what_if_batch(model: PipelineModel, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Score one micro-batch of entries, skipping entries an earlier batch already handled."""
    fresh = materialize(_unhandled(batch, "entry_id", out_dir, batch_id), "fresh_entries")
    resolved = scoring.resolve_what_if(fresh)
    reason = scoring.rejection_reason(fresh)
    write_batch(fresh.select("entry_id", reason.alias("reason")).where("reason is not null"), f"{out_dir}/rejected", batch_id)
    write_batch(scoring.score_scenarios(model, resolved), f"{out_dir}/scores", batch_id)
    write_batch(fresh.select("entry_id"), f"{out_dir}/handled", batch_id)


def start_what_if_scoring(
    spark: SparkSession, model: PipelineModel, landing_dir: str, work_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(WHAT_IF_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entries = reader.parquet(landing_dir)
    return (
        entries.writeStream.foreachBatch(lambda df, bid: score_what_if_batch(model, df, bid, f"{work_dir}/out"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def what_if_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every score written so far by the what-if stream."""
    return read_batches(spark, f"{work_dir}/out/scores", WHAT_IF_SCORES_SCHEMA)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
