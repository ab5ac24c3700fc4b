"""Report and profiling jobs: prediction exports and the exploration profiles.

Export reports read ``score_exports`` (one row per line of a downloaded
predictions file); profiles read raw invoice lines or the feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import profiling, reports
from ledgerlens.operators.features import holdout_training_set
from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.plans.features import feature_table, invoice_totals, raw_lines
from ledgerlens.schema import CORRELATION_COLUMNS, FEATURE_COLUMNS, MODEL_INPUTS, SCORE_EXPORTS_SCHEMA
from ledgerlens.session import run_dir, table_path
from ledgerlens.sources.files import read_csv, write_csv
from ledgerlens.sources.invoices import read_score_exports

RAW_NUMERIC = ("quantity", "unit_price", "customer_id")
EXPORT_FILE_COLUMNS = ("row_no", "customer_id", *MODEL_INPUTS, "predicted_clv")


def exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_score_exports(spark, table_path(tables_dir, "score_exports"))


# -- prediction exports -------------------------------------------------------


def top_predicted_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per export, the k rows with the highest prediction (ties: lower customer id, then row)."""
    rows = exports(spark, tables_dir).where(F.col("customer_id").isNotNull())
    order = [F.col("predicted_clv").desc(), F.col("customer_id").asc(), F.col("row_no").asc()]
    return top_k_per_group(rows, ["export_id"], order, k).select("export_id", "rank", "customer_id", "predicted_clv")


def format_predicted_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported prediction with its display label."""
    labelled = reports.value_labels(exports(spark, tables_dir))
    return labelled.select("export_id", "row_no", "predicted_clv", "label")


def predicted_value_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of predicted value per export, empty bins included."""
    return reports.equal_width_histogram(exports(spark, tables_dir), "predicted_clv", ["export_id"], bins)


def predicted_value_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of predicted value per export, scaled to overlay the thirty-bin histogram."""
    return reports.density_curve(exports(spark, tables_dir), "predicted_clv", ["export_id"], points)


def value_vs_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported row: recency, prediction, frequency and spend (all rows)."""
    return exports(spark, tables_dir).select(
        "export_id", "row_no", "customer_id", "recency_days", "predicted_clv", "frequency", "monetary"
    )


def export_prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: model, rows, customers, mean, deviation, extremes and share of negative predictions."""
    return reports.prediction_summary(exports(spark, tables_dir)).select(
        "export_id", "model_name", "rows", "customers", "mean", "std", "min", "max", "negative_share"
    )


def write_export_files(df: DataFrame, out_dir: str) -> None:
    """One UTF-8 CSV file with a header per export, rows in row order.

    Repartitioning on the export puts each export in one task, so each
    export folder gets exactly one file; exports are bounded in size.
    """
    ordered = (
        df.select("export_id", *EXPORT_FILE_COLUMNS)
        .repartition("export_id")
        .sortWithinPartitions("export_id", "row_no")
    )
    write_csv(ordered, out_dir, partition_by=["export_id"])


def read_export_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The export files read back with their declared types."""
    schema_cols = {f.name: f for f in SCORE_EXPORTS_SCHEMA.fields}
    file_schema = T.StructType([schema_cols[c] for c in EXPORT_FILE_COLUMNS])
    if spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(out_dir).drop("content").isEmpty():
        return spark.createDataFrame([], T.StructType([schema_cols["export_id"], *file_schema.fields]))
    back = read_csv(spark, out_dir, file_schema)
    return back.select(F.col("export_id").cast("long").alias("export_id"), *EXPORT_FILE_COLUMNS)


def export_predictions_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each export back out as its own CSV file and return the rows as read from the files."""
    out_dir = out_dir or run_dir(spark, "prediction_exports")
    write_export_files(exports(spark, tables_dir).dropDuplicates(["export_id", "row_no"]), out_dir)
    return read_export_files(spark, out_dir)


# -- profiles -------------------------------------------------------------------


def numeric_summary_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the raw numeric columns with exact quartiles."""
    return profiling.numeric_summary(raw_lines(spark, tables_dir), RAW_NUMERIC)


def approx_numeric_summary_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the raw numeric columns with sketch quartiles, in one pass."""
    return profiling.approx_numeric_summary(raw_lines(spark, tables_dir), RAW_NUMERIC)


def column_profile_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every raw column, for all lines and for lines with a customer."""
    raw = raw_lines(spark, tables_dir)
    return profiling.column_profile(raw, {"raw": None, "with_customer": F.col("customer_id").isNotNull()})


def column_profile_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every feature-table column."""
    prof = profiling.column_profile(feature_table(spark, tables_dir).select(*FEATURE_COLUMNS))
    return prof.select("column_name", "data_type", "non_null", "rows")


def lines_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per exact country text, most first."""
    return profiling.value_counts(raw_lines(spark, tables_dir), "country", "lines")


def lines_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per invoice among lines with a known customer, most first."""
    known = raw_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return profiling.value_counts(known, "invoice_no", "lines")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among six features, the heuristic value and observed later spend."""
    labelled = holdout_training_set(invoice_totals(spark, tables_dir), how="inner")
    return profiling.correlation_matrix(labelled, CORRELATION_COLUMNS)


def approx_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe each feature with sketch quartiles, for customer bases too large for exact ones."""
    feats = feature_table(spark, tables_dir)
    return profiling.approx_numeric_summary(feats, [c for c in FEATURE_COLUMNS if c != "customer_id"])
