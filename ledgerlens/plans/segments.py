"""Customer value bands, and uploads whose customers differ from those the model knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import uploads
from ledgerlens.operators.ranking import number_in_order
from ledgerlens.plans.features import feature_table
from ledgerlens.plans.models import split_features
from ledgerlens.schema import MODEL_INPUTS
from ledgerlens.session import run_dir, table_path
from ledgerlens.sources.invoices import read_feature_uploads


def customer_value_segments(spark: SparkSession, tables_dir: str, bands: int = 5, out_dir: str | None = None) -> DataFrame:
    """Customers, spend, mean recency and value range of bands of projected value, band 1 the highest.

    Band sizes differ by one at most, larger ones first.  Each customer's band
    is written to a table in ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "customer_bands")
    columns = ("customer_id", "projected_clv", "monetary", "recency_days")
    feats = feature_table(spark, tables_dir, columns=columns)
    placed = number_in_order(feats, [F.col("projected_clv").desc(), F.col("customer_id").asc()])
    size, larger = divmod(placed.count(), bands)
    split, place = larger * (size + 1), F.col("position")
    band = F.when(place < split, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - split) / max(size, 1))) + 1
    placed.select(*columns, band.cast("int").alias("band")).write.parquet(out_dir)
    return spark.read.parquet(out_dir).groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("spend"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.min("projected_clv").alias("min_projected_clv"),
        F.max("projected_clv").alias("max_projected_clv"),
    )


def feature_drift_by_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload and model input, how far its values lie from those of the training customers.

    ``shift`` is the distance of the means in training deviations.  Values
    outside the training range ask the model for something it has never seen.
    """
    train, _ = split_features(spark, tables_dir)
    of = lambda name: F.col(name).cast("double")
    measures = lambda name: F.struct(F.avg(of(name)).alias("mean"), F.stddev_pop(of(name)).alias("deviation"), F.min(of(name)).alias("low"), F.max(of(name)).alias("high"))
    known = train.agg(*[measures(name).alias(name) for name in MODEL_INPUTS]).first()

    files = read_feature_uploads(spark, table_path(tables_dir, "feature_uploads"))
    width = uploads.max_header_width(files)
    rows = uploads.parse_uploads(files, width=width)
    accepted = uploads.validate_uploads(files, width=width).where("accepted").select("upload_id")
    counted, drifts = [], []
    for name in MODEL_INPUTS:
        mean, deviation, low, high = (F.lit(value).cast("double") for value in known[name])
        outside = lambda value, low=low, high=high: (value < low) | (value > high)
        counted.append(F.struct(F.count(name).alias("filled"), F.avg(of(name)).alias("mean"), F.avg(outside(of(name)).cast("int")).alias("outside")).alias(name))
        found = F.col(name)
        drifts.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.coalesce(found["filled"], F.lit(0)).alias("filled_rows"),
                found["mean"].alias("upload_mean"),
                mean.alias("train_mean"),
                F.when(deviation != 0, (found["mean"] - mean) / deviation).alias("shift"),
                found["outside"].alias("share_outside"),
                outside(found["mean"]).alias("outside_range"),
            )
        )
    return accepted.join(rows.groupBy("upload_id").agg(*counted), "upload_id", "left").select("upload_id", F.inline(F.array(*drifts)))
