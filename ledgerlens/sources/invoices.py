"""Scans of the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import (
    FEATURE_UPLOADS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    SCORE_EXPORTS_SCHEMA,
    WHAT_IF_SCHEMA,
)
from ledgerlens.sources.files import cast_columns, read_csv
from ledgerlens.sources.records import lacking, read_records

#: Headers of the shop system's invoice export.
SHOP_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types, then any extra columns unchanged.

    A missing declared column is an error that names it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    declared = {f.name for f in schema.fields}
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        *[c for c in df.columns if c not in declared],
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` and conform it to ``schema``.

    Parquet is read with its own footer types and cast by name, so columns
    may come in any order; CSV is read as text with a header and cast by
    name too.
    """
    if fmt == "parquet":
        return _conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        return _conform(cast_columns(read_csv(spark, path), schema), schema)
    raise ValueError(f"unsupported format: {fmt}")


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines: one row per line, invoice date still text.

    CSV files may have the shop system's own headers, in any order, and lack the arrival time; other columns are left
    out.  Fields may hold line breaks; empty ones are null.  A file that lacks a column is an error that names it.
    """
    if fmt != "csv":
        return read_table(spark, path, INVOICE_LINES_SCHEMA, fmt)
    shop = F.create_map(*[F.lit(text) for pair in SHOP_HEADERS.items() for text in pair])
    renamed = F.transform("header", lambda name: F.coalesce(F.try_element_at(shop, name), name))
    files, rows = read_records(spark, path)
    files = files.select("file", renamed.alias("header"))
    short = files.select("file", lacking(F.col("header"), list(SHOP_HEADERS.values())).alias("names")).where(F.size("names") > 0).first()
    if short:
        raise ValueError(f"{short.file} lacks columns: {short.names}")
    names = INVOICE_LINES_SCHEMA.fieldNames()
    # Names are looked up once per file.
    places = files.select("file", *[(F.array_position("header", name) - 1).cast("int").alias(name) for name in names])
    text = rows.select("file", "cells").join(F.broadcast(places), "file").select(*[F.when(F.col(name) >= 0, F.get("cells", name)).alias(name) for name in names])
    return cast_columns(text, INVOICE_LINES_SCHEMA)


def read_feature_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded feature files, one row per file with its whole text."""
    return read_table(spark, path, FEATURE_UPLOADS_SCHEMA)


def read_what_if_entries(spark: SparkSession, path: str) -> DataFrame:
    """Submissions of the manual what-if form."""
    return read_table(spark, path, WHAT_IF_SCHEMA)


def read_score_exports(spark: SparkSession, path: str) -> DataFrame:
    """Rows of downloaded prediction files."""
    return read_table(spark, path, SCORE_EXPORTS_SCHEMA)
