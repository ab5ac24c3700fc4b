"""Scoring jobs: the exported feature table, uploaded feature files and what-if form entries.

Each job fits the deployed model on the training customers of the feature
table built from ``invoice_lines``, saves it, loads it back and scores with
the loaded copy, so what is scored is exactly what a later session would
load.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import scoring, uploads
from ledgerlens.plans.features import feature_table
from ledgerlens.plans.models import deployed_model
from ledgerlens.schema import INTEGER_INPUTS, MODEL_INPUTS
from ledgerlens.session import materialize, run_dir, table_path
from ledgerlens.sources.files import read_csv, read_features, write_features, write_predictions
from ledgerlens.sources.invoices import read_feature_uploads, read_what_if_entries
from ledgerlens.sources.model_store import load_model, save_model
from ledgerlens.sources.records import cell, lacking, read_records

PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.LongType() if c in INTEGER_INPUTS else T.DoubleType()) for c in MODEL_INPUTS]
    + [T.StructField("predicted_clv", T.DoubleType())]
)


# Lines are already CSV text: write them as they are.  The single column is
# written with a separator and a quote character that CSV text does not use
# (control characters 1 and 2), so no line is ever quoted, escaped or trimmed.
LINE_WRITE_OPTIONS = {
    "header": "false",
    "sep": "\u0001",
    "quote": "\u0002",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def publish_deployed_model(spark: SparkSession, tables_dir: str, model_dir: str, feats: DataFrame | None = None) -> PipelineModel:
    """Fit the deployed model, save it under ``model_dir`` and return the copy loaded back.

    ``feats`` is the feature table, if the caller has it already.
    """
    model, _, _ = deployed_model(spark, tables_dir, feats)
    save_model(model, model_dir)
    loaded, _ = load_model(model_dir)
    return loaded


def score_customer_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every customer of the exported feature table and write the predictions file.

    The feature table is exported as CSV and read back by column name.  The
    model is fitted on it, saved and loaded with its ordered inputs, and the
    predictions are written as UTF-8 CSV with a header; the result is that file
    read back.
    """
    out_dir = out_dir or run_dir(spark, "scored_features")
    write_features(feature_table(spark, tables_dir), f"{out_dir}/features")
    feats = read_features(spark, f"{out_dir}/features")
    model = publish_deployed_model(spark, tables_dir, f"{out_dir}/model", feats)
    scored = scoring.score_customers(model, feats.select("customer_id", *MODEL_INPUTS))
    write_predictions(scored, f"{out_dir}/predictions")
    return read_csv(spark, f"{out_dir}/predictions", PREDICTIONS_SCHEMA).select(*PREDICTIONS_SCHEMA.fieldNames())


def validate_feature_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each upload by whether its header holds every model input."""
    return uploads.validate_uploads(read_feature_uploads(spark, table_path(tables_dir, "feature_uploads")))


def parse_feature_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feature rows of every accepted upload."""
    return uploads.parse_uploads(read_feature_uploads(spark, table_path(tables_dir, "feature_uploads")))


def score_uploads(model: PipelineModel, files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Score the data rows of accepted uploads; optionally write one predictions file per upload.

    A written file is the upload's own text with a ``predicted_clv`` column
    appended, so extra columns, quoting and order are kept.  Rejected
    uploads, with their missing names, are written to ``rejected``.
    """
    width = uploads.max_header_width(files)
    scored = scoring.score_customers(model, uploads.parse_uploads(files, width=width, keep_line=True))
    if out_dir is not None:
        spark = files.sparkSession
        scored.write.parquet(f"{out_dir}/rows")
        scored = spark.read.schema(scored.schema).parquet(f"{out_dir}/rows")
        checked = materialize(uploads.validate_uploads(files, width=width, keep_header=True), "checked_uploads")
        checked.where(~F.col("accepted")).drop("header_line").write.parquet(f"{out_dir}/rejected")

        text_pred = F.coalesce(F.col("predicted_clv").cast("string"), F.lit(""))
        body = scored.select("upload_id", F.col("row_no").alias("line_no"), F.concat("line", F.lit(","), text_pred).alias("value"))
        head = checked.where("accepted").select("upload_id", F.lit(0).alias("line_no"), F.concat("header_line", F.lit(",predicted_clv")).alias("value"))
        (
            head.unionByName(body)
            .repartition("upload_id")
            .sortWithinPartitions("upload_id", "line_no")
            .select("upload_id", "value")
            .write.partitionBy("upload_id")
            .options(**LINE_WRITE_OPTIONS)
            .csv(f"{out_dir}/predictions")
        )
    return scored.select("upload_id", "row_no", "customer_id", "predicted_clv")


def rescore_files(model: PipelineModel, files_dir: str, out_dir: str) -> DataFrame:
    """Score saved prediction files again and tell how far each file's predictions have moved.

    ``files_dir`` has a folder ``export_id=N`` for each export with its CSV
    files.  Columns are matched by each file's own header, and any number of
    tasks read one file.  Files that lack a model input or the old prediction
    are written to ``rejected`` in ``out_dir``, with the missing names, and
    left out.  A cell that is no number counts as empty.
    """
    columns = (*MODEL_INPUTS, "predicted_clv")
    files, rows = read_records(SparkSession.active(), files_dir)
    missing = lacking(F.col("header"), columns)
    files.select("export_id", "file", missing.alias("missing")).where(F.size("missing") > 0).write.parquet(f"{out_dir}/rejected")
    typed = [uploads.typed_input(cell(F.col("cells"), F.col("header"), name), name).alias(name) for name in columns]
    accepted = rows.where(F.size(missing) == 0).select(F.col("export_id").cast("long").alias("export_id"), *typed)
    scored = scoring.score_customers(model, accepted, "rescored")
    change = F.abs(F.col("rescored") - F.col("predicted_clv"))
    return scored.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("predicted_clv").alias("exported_mean"),
        F.avg("rescored").alias("rescored_mean"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def score_feature_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, validate and score every uploaded feature file, one predictions file per accepted upload."""
    out_dir = out_dir or run_dir(spark, "scored_uploads")
    model = publish_deployed_model(spark, tables_dir, f"{out_dir}/model")
    files = read_feature_uploads(spark, table_path(tables_dir, "feature_uploads"))
    return score_uploads(model, files, out_dir)


def resolve_what_if_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if entries with form defaults applied and negative entries rejected."""
    return scoring.resolve_what_if(read_what_if_entries(spark, table_path(tables_dir, "what_if_entries")))


def score_what_if_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The deployed model's prediction for each distinct accepted what-if entry."""
    out_dir = out_dir or run_dir(spark, "scored_what_if")
    model = publish_deployed_model(spark, tables_dir, f"{out_dir}/model")
    return scoring.score_scenarios(model, resolve_what_if_entries(spark, tables_dir))
