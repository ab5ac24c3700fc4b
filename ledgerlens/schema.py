"""Declared schemas and the fixed names the library works with.

Every table enters the library through one of these schemas, so a job never
depends on type inference and a changed upstream file fails at the scan
instead of producing quietly different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines as landed by the shop system.
INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

# One row per uploaded feature CSV file.
FEATURE_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_ts", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# The eight model inputs of the deployed value model, in the order the model
# was trained on.  Names containing "days" or "frequency" are whole numbers.
MODEL_INPUTS = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "customer_age_days",
    "order_per_day",
    "recent_frequency",
    "recent_monetary",
)
INTEGER_INPUTS = frozenset(c for c in MODEL_INPUTS if "days" in c or "frequency" in c)

# One row per submission of the manual what-if form.
WHAT_IF_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_ts", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
    ]
    + [
        T.StructField(c, T.LongType() if c in INTEGER_INPUTS else T.DoubleType())
        for c in MODEL_INPUTS
    ]
)

# One row per line of a downloaded predictions file.
SCORE_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("exported_ts", T.TimestampNTZType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
    + [
        T.StructField(c, T.LongType() if c in INTEGER_INPUTS else T.DoubleType())
        for c in MODEL_INPUTS
    ]
    + [T.StructField("predicted_clv", T.DoubleType())]
)

# The customer feature table, in its published column order.
FEATURE_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "heuristic_clv",
    "customer_age_days",
    "avg_days_between_orders",
    "recent_frequency",
    "recent_monetary",
    "order_per_day",
    "projected_clv",
)
FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.LongType()
            if c in ("customer_id", "recency_days", "frequency", "customer_age_days", "recent_frequency")
            else T.DoubleType(),
        )
        for c in FEATURE_COLUMNS
    ]
)

# Inputs of the model that learns observed holdout spend (the forecasting preset).
HOLDOUT_INPUTS = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "customer_age_days",
    "avg_days_between_orders",
)

# Features whose pairwise correlations the exploration report shows.
CORRELATION_COLUMNS = HOLDOUT_INPUTS + ("heuristic_clv", "holdout_value")

# Defaults of the what-if form: whole-number fields start at 10, money and
# rates at 100.0.
WHAT_IF_DEFAULTS = {c: (10 if c in INTEGER_INPUTS else 100.0) for c in MODEL_INPUTS}

# Accepted spellings of the customer id column in uploaded files, in order of preference.
UPLOAD_ID_COLUMNS = ("customer_id", "CustomerID")
