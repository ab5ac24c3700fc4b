"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    app_name: str = "ledgerlens", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library assumes.

    Zone-less timestamps are compared as wall-clock values, so the session
    zone is pinned to UTC; adaptive execution re-plans joins and coalesces
    small shuffle partitions at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh scratch
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and continue from the written copy.

    Used where one expensive intermediate feeds several consumers (Spark
    would otherwise recompute it for each, since column pruning makes the
    copies differ).  The copy cuts the lineage: losing an executor
    afterwards does not send the job back to the raw input, and readers of
    the copy get column pruning and file statistics.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/ledgerlens/{purpose}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
