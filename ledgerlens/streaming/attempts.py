"""Idempotent micro-batch outputs without deleting anything.

Each run of a micro-batch writes into its own new folder
``<root>/batch_id=<id>/attempt=<token>``, and once all of it is there, a row
in the record ``<root>-finished``.  A batch that Spark replays after a failure
adds a second attempt instead of replacing the first.  Readers take only
recorded attempts, and one for each batch, so neither a run that died half
way nor a replay changes what they see.

A merged attempt stands for its batch and all before it, so that reading does
not slow down with the number of batches.  Folders it has replaced stay where
they are; nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINISHED_SCHEMA = "batch_id long, attempt string, merged boolean"


def write_batch(df: DataFrame, root: str, batch_id: int, folders: Sequence[str] = (), merged: bool = False) -> None:
    """Write one run of batch ``batch_id`` and record that it is complete.

    Rows lie in a folder for each value of the ``folders`` columns.
    ``merged`` tells that ``df`` holds the rows of all batches up to this one.
    """
    attempt = f"a{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(batch_id, attempt, merged)], FINISHED_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}-finished")


def finished_batches(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id`` and the one ``attempt`` to read, for every complete batch; no rows before the first."""
    try:
        record = spark.read.schema(FINISHED_SCHEMA).parquet(f"{root}-finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINISHED_SCHEMA).drop("merged")
    merged = record.where("merged").agg(F.max("batch_id")).first()[0]
    if merged is not None:
        record = record.where((F.col("batch_id") > merged) | (F.col("merged") & (F.col("batch_id") == merged)))
    return record.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, batches: DataFrame | None = None) -> DataFrame:
    """Rows of the complete batches under ``root``, or of those in ``batches``, a part of ``finished_batches``.

    ``schema`` may name columns that are folders; a filter on them leaves out whole folders.
    """
    batches = finished_batches(spark, root) if batches is None else batches
    if batches.isEmpty():
        return spark.createDataFrame([], schema)
    whole = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
    return spark.read.schema(whole).parquet(root).join(batches, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())
