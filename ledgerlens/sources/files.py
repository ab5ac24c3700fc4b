"""CSV exports and imports: the feature table, prediction files and per-export files.

Files are written by the executors straight into the target folder (one part
file per task); nothing is collected on the driver.  Readers cast columns
by name, so a file's column order does not matter and extra columns pass
through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import FEATURE_TABLE_SCHEMA, MODEL_INPUTS

CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}
#: How numbers are written; casts alone would take more, such as ``2.5f``.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _plain_columns(df: DataFrame) -> DataFrame:
    """Drop vector columns (model internals), which CSV cannot hold."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)]
    return df.select(*keep)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a UTF-8 CSV folder with a header row and no index column.

    The folder must not exist yet: nothing already there is replaced.
    """
    writer = _plain_columns(df).write.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_features(feat: DataFrame, path: str) -> None:
    """Export the feature table as CSV with a header."""
    write_csv(feat, path)


def write_predictions(scored: DataFrame, path: str) -> None:
    """Export scored rows (inputs plus prediction) as UTF-8 CSV with a header."""
    write_csv(scored, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, optional: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header.

    With a schema, declared columns are cast by name and any other column in
    the file is kept as text.  A column in ``optional`` may be missing.  All
    files have the same columns and no line breaks inside fields; for others
    see ``records.read_records``.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    return raw if schema is None else cast_columns(raw, schema, optional)


def cast_columns(raw: DataFrame, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Text columns cast by name to ``schema``, then any extra columns unchanged.

    Text that cannot be read as the declared type fails the job.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns and f.name not in optional]
    if missing:
        raise ValueError(f"file lacks columns: {missing}")
    found = [f for f in schema.fields if f.name in raw.columns]
    names = {f.name for f in found}
    return raw.select(
        *[_cast_text(F.col(f.name), f.dataType).alias(f.name) for f in found],
        *[c for c in raw.columns if c not in names],
    )


def _cast_text(c: Column, dtype: T.DataType) -> Column:
    """Text as another type; only empty text is null, and what cannot be read fails the job."""
    kind = dtype.simpleString()
    if kind == "string":
        return c
    read = c.try_cast(kind)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Whole numbers may be written with a trailing ".0".
        number = c.try_cast("decimal(38,6)")
        read = F.coalesce(read, F.when(number == F.floor(number), number.try_cast(kind)))
    if isinstance(dtype, T.NumericType):
        read = F.when(c.rlike(NUMBER), read)
    failure = F.raise_error(F.concat(F.lit(f"not a value of type {kind}: "), c)).cast(kind)
    return F.when(c != "", F.coalesce(read, failure))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported or uploaded feature CSV; columns in any order, extras kept.

    Only the model's inputs have to be there.
    """
    optional = [name for name in FEATURE_TABLE_SCHEMA.fieldNames() if name not in MODEL_INPUTS]
    return read_csv(spark, path, FEATURE_TABLE_SCHEMA, optional)
