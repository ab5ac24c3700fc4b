"""Jobs over raw invoice lines: cleaning audits, periods, per-customer metrics and the feature table.

Every job takes a session and the folder holding the input tables, reads
``invoice_lines.parquet`` from it with the declared schema and returns a
DataFrame.  Jobs that need an intermediate table write it while they are
being built; the rest runs when the caller acts on the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import ts_literal
from ledgerlens.functions.time import parse_invoice_ts
from ledgerlens.operators import cleaning, features, gaps, periods
from ledgerlens.operators.features import DEFAULT_HORIZON_DAYS
from ledgerlens.operators.periods import DEFAULT_CUTOFF, DEFAULT_RECENT_DAYS
from ledgerlens.operators.ranking import preview, top_k
from ledgerlens.schema import FEATURE_COLUMNS
from ledgerlens.session import materialize, run_dir, table_path
from ledgerlens.sources.files import read_features, write_features
from ledgerlens.sources.invoices import SHOP_HEADERS, read_invoice_lines


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, tables_dir))


def compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.compact_raw_lines(raw_lines(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines collapsed to invoices and written once, for jobs that read them several times."""
    return materialize(compact(spark, tables_dir), "invoice_totals")


def feature_table(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, **kwargs) -> DataFrame:
    """The customer feature table built from the raw lines in ``tables_dir``, which are read once."""
    return features.customer_features(invoice_totals(spark, tables_dir), cutoff, **kwargs)


# -- cleaning ---------------------------------------------------------------


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable sale lines: known customer, not cancelled, positive total; sale time and total added."""
    return clean_lines(spark, tables_dir)


def import_invoices(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load the shop system's invoice CSV into a typed table, and return the table.

    Columns are matched by header.  A quantity, price or customer id that is no
    number fails the job; all text stays as it is.
    """
    out_dir = out_dir or run_dir(spark, "imported_lines")
    read_invoice_lines(spark, csv_path, "csv").select(*SHOP_HEADERS.values()).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def load_invoice_exports(spark: SparkSession, folder: str, date_patterns: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Load a folder of shop exports whose files write dates in different ways into one typed table, and return it.

    Each date is read by the first of ``date_patterns`` that fits; one that fits none fails the job, as does a quantity,
    price or customer id that is no number.  Columns are matched by each file's own header.
    """
    out_dir = out_dir or run_dir(spark, "loaded_exports")
    ts = parse_invoice_ts("invoice_date", *date_patterns).alias("ts")
    names = [ts if name == "invoice_date" else F.col(name) for name in SHOP_HEADERS.values()]
    read_invoice_lines(spark, folder, "csv").select(*names).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def quarantine_invoice_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw line cleaning drops, with the first rule it fails, written to its own table.

    The audit table is parquet, partitioned by the failed rule; the result
    is the table as read back.
    """
    out_dir = out_dir or run_dir(spark, "quarantined_lines")
    dropped = cleaning.quarantined_lines(raw_lines(spark, tables_dir))
    dropped.write.partitionBy("reason").parquet(out_dir)
    back = spark.read.schema(dropped.schema).parquet(out_dir)
    return back.select(
        "invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id", "received_ts", "reason"
    )


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice date text of every raw line as a zone-less time; bad text fails the job."""
    return cleaning.parsed_invoice_dates(raw_lines(spark, tables_dir))


# -- periods ----------------------------------------------------------------


def split_by_cutoff(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each dated clean line labelled calibration or holdout."""
    return periods.split_by_cutoff(clean_lines(spark, tables_dir), cutoff)


def trailing_window_lines(spark: SparkSession, tables_dir: str, days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Clean lines in the last ``days`` days of the data."""
    return periods.trailing_window(clean_lines(spark, tables_dir), days)


def time_anchors(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Latest calibration sale time and latest clean sale time."""
    return periods.time_anchors(compact(spark, tables_dir), cutoff)


def period_summary(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines, invoices, customers and spend per period."""
    return periods.period_summary(invoice_totals(spark, tables_dir), cutoff)


# -- sequences --------------------------------------------------------------


def customer_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clean lines ordered by customer, then sale time."""
    return gaps.customer_timeline(clean_lines(spark, tables_dir))


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days since the customer's previous clean line, per line."""
    return gaps.purchase_gaps(compact(spark, tables_dir))


def invoice_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days since the customer's previous invoice, per invoice."""
    return gaps.invoice_gaps(compact(spark, tables_dir))


def mean_invoice_gap(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Mean whole-day gap between consecutive invoices, per calibration customer."""
    totals = invoice_totals(spark, tables_dir)
    means = gaps.mean_invoice_gap(totals)
    customers = totals.where(F.col("ts") < ts_literal(cutoff)).select("customer_id").distinct()
    return customers.join(means, "customer_id", "left").select("customer_id", "avg_days_between_invoices")


# -- per-customer metrics ---------------------------------------------------


def _feature_columns(spark: SparkSession, tables_dir: str, *cols: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return feature_table(spark, tables_dir, cutoff, columns=("customer_id", *cols))


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each customer's last calibration sale to the latest calibration sale."""
    return _feature_columns(spark, tables_dir, "recency_days")


def customer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calibration invoices per customer."""
    return _feature_columns(spark, tables_dir, "frequency")


def customer_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total calibration spend per customer."""
    return _feature_columns(spark, tables_dir, "monetary")


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration spend per distinct invoice, per customer."""
    return _feature_columns(spark, tables_dir, "avg_order_value")


def customer_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from first purchase to the latest sale in the data."""
    return _feature_columns(spark, tables_dir, "customer_age_days")


def order_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration invoices per day of tenure."""
    return _feature_columns(spark, tables_dir, "customer_age_days", "order_per_day")


def heuristic_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula value from average order value and the population rates."""
    return _feature_columns(spark, tables_dir, "heuristic_clv")


def projected_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected value over the next 90 days."""
    return _feature_columns(spark, tables_dir, "order_per_day", "projected_clv")


def mean_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole-day gap between consecutive clean lines."""
    return _feature_columns(spark, tables_dir, "avg_days_between_orders")


def recent_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoices in the last 30 days of the data, per calibration customer."""
    return _feature_columns(spark, tables_dir, "recent_frequency")


def recent_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend in the last 30 days of the data, per calibration customer."""
    return _feature_columns(spark, tables_dir, "recent_monetary")


def first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest dated clean sale per customer, over all periods."""
    return (
        compact(spark, tables_dir)
        .groupBy("customer_id")
        .agg(F.min("ts").alias("first_purchase_ts"))
    )


def holdout_value(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Observed spend per customer at or after the cutoff."""
    c = compact(spark, tables_dir).where(F.col("ts") >= ts_literal(cutoff))
    return c.groupBy("customer_id").agg(F.sum("spend").cast("double").alias("holdout_value"))


def population_rates(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Purchase frequency, repeat rate and churn rate over calibration customers."""
    return features.population_rates(feature_table(spark, tables_dir, cutoff, columns=("frequency",)))


# -- feature tables ---------------------------------------------------------


def customer_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-column feature table (history: all lines)."""
    return feature_table(spark, tables_dir)


def calibration_only_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed only from lines before the cutoff."""
    return feature_table(spark, tables_dir, history="calibration")


def build_holdout_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features plus observed later spend, for customers who bought in both periods."""
    return features.holdout_training_set(invoice_totals(spark, tables_dir), how="inner")


def holdout_training_set_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features plus observed later spend, 0 for calibration customers who did not return."""
    return features.holdout_training_set(invoice_totals(spark, tables_dir), how="left")


def feature_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n feature rows by customer id."""
    return preview(feature_table(spark, tables_dir), ["customer_id"], n).select(*FEATURE_COLUMNS)


def top_projected_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest projected 90-day value, ties to the lower id."""
    feats = feature_table(spark, tables_dir, horizon_days=DEFAULT_HORIZON_DAYS, columns=("customer_id", "projected_clv"))
    best = top_k(feats, [F.col("projected_clv").desc(), F.col("customer_id").asc()], k)
    return best.select("rank", "customer_id", "projected_clv")


def export_customer_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table from raw lines and write it as a CSV folder with a header.

    Returns the table as read back from the written files, so the result is
    exactly what a consumer of the export sees.  Without ``out_dir`` the
    files go to a new folder under the session's shared folder.
    """
    out_dir = out_dir or run_dir(spark, "customer_features")
    write_features(feature_table(spark, tables_dir), out_dir)
    return read_features(spark, out_dir).select(*FEATURE_COLUMNS)
