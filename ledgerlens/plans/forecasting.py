"""Forecasts of what customers will spend, and how well forecasts have done.

The projected value extends a customer's past rate; the forecast model learns
from what customers spent after a cutoff.  Both are judged on later spend only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import to_double_money, ts_literal, whole_days
from ledgerlens.operators import modeling as M
from ledgerlens.operators.features import DEFAULT_HORIZON_DAYS, customer_features, order_per_day, projected_clv
from ledgerlens.operators.periods import DEFAULT_CUTOFF
from ledgerlens.plans.features import invoice_totals
from ledgerlens.plans.models import compare_models, holdout_split
from ledgerlens.schema import MODEL_INPUTS
from ledgerlens.session import materialize, run_dir
from ledgerlens.sources.model_store import save_model


def forecast_next_90_days(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, days: int = DEFAULT_HORIZON_DAYS, model_dir: str | None = None
) -> DataFrame:
    """What each customer will spend in the ``days`` after the data ends, by a model of observed later spend.

    Least squares learns from features known at the cutoff and the spend of the
    ``days`` after it, then scores the same features as of the latest sale.
    Forecasts are not clipped.  The model is saved with its ordered inputs.
    Without sales before the cutoff there is nothing to learn from, and no rows.
    """
    totals = invoice_totals(spark, tables_dir)
    features = lambda until: customer_features(totals, until, history="calibration", columns=("customer_id", *MODEL_INPUTS))
    span = totals.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    start = dt.datetime.fromisoformat(cutoff)
    if span["first"] is None or span["first"] >= start:
        return spark.createDataFrame([], "customer_id long, forecast_value double")
    later = totals.where((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(start + dt.timedelta(days))))
    spend = later.groupBy("customer_id").agg(to_double_money(F.sum("spend")).alias("later_spend"))
    train = features(cutoff).join(spend, "customer_id", "left").fillna({"later_spend": 0.0})
    model = M.fit_linear(train, MODEL_INPUTS, "later_spend")
    save_model(model, model_dir or run_dir(spark, "forecast_model"))
    now = features(span["last"] + dt.timedelta(seconds=1))
    return M.predict(model, now, "forecast_value").select("customer_id", "forecast_value")


def churn_risk(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, days: int = DEFAULT_HORIZON_DAYS, model_dir: str | None = None
) -> DataFrame:
    """Each customer's probability of buying again within ``days`` of the latest sale.

    Logistic regression learns from features known at the cutoff and who bought
    in the ``days`` after it.  The model is saved with its ordered inputs.
    Without sales before the cutoff there is nothing to learn from, and no rows.
    """
    totals = invoice_totals(spark, tables_dir)
    features = lambda until: customer_features(totals, until, history="calibration", columns=("customer_id", *MODEL_INPUTS))
    span = totals.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    start = dt.datetime.fromisoformat(cutoff)
    if span["first"] is None or span["first"] >= start:
        return spark.createDataFrame([], "customer_id long, buy_probability double")
    later = totals.where((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(start + dt.timedelta(days))))
    buyers = later.select("customer_id", F.lit(1).alias("bought")).distinct()
    train = materialize(features(cutoff).join(buyers, "customer_id", "left").fillna({"bought": 0}), "churn_training")
    model = M.fit_logistic(train, MODEL_INPUTS, "bought")
    save_model(model, model_dir or run_dir(spark, "churn_model"))
    scored = model.transform(features(span["last"] + dt.timedelta(seconds=1)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("buy_probability"))


def holdout_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test R^2 and squared error of linear, ridge and forest models of observed later spend."""
    inputs, label = M.PRESETS["holdout"]
    train, test = holdout_split(spark, tables_dir)
    return compare_models(train, test, inputs, label)[1]


def month_starts(last_sales: dict[dt.date, dt.datetime], days: int) -> list[tuple[dt.datetime, dt.datetime, dt.datetime]]:
    """Cutoffs with sales before them and ``days`` of data after them: cutoff, its horizon's end, latest sale before it.

    ``last_sales`` has the latest sale of each month.
    """
    if not last_sales:
        return []
    found, month, before, latest = [], min(last_sales), None, max(last_sales.values())
    while True:
        before = last_sales.get(month, before)
        month = (month + dt.timedelta(31)).replace(day=1)
        cutoff = dt.datetime.combine(month, dt.time())
        end = cutoff + dt.timedelta(days)
        if end > latest:
            return found
        found.append((cutoff, end, before))


def projection_backtest(spark: SparkSession, tables_dir: str, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per month start: customers so far, their projected value and what they spent in the ``days`` after it.

    Projections use earlier lines only.  Invoices are first added up per
    customer and day; each day then counts towards the cutoffs that it
    matters to, so the lines are read once for all months.
    """
    totals = invoice_totals(spark, tables_dir)
    monthly = totals.groupBy(F.trunc("ts", "month").alias("month")).agg(F.max("ts").alias("last")).collect()
    cutoffs = month_starts({row["month"]: row["last"] for row in monthly}, days)
    if not cutoffs:
        return spark.createDataFrame([], "cutoff date, customers long, projected_value double, actual_value double, mean_abs_error double")

    spent = totals.select("customer_id", "ts", "spend", F.lit(0).alias("invoices"))
    # An invoice counts from its first line on.
    opened = totals.where("invoice_no is not null").groupBy("customer_id", "invoice_no").agg(F.min("ts").alias("ts"))
    opened = opened.select("customer_id", "ts", F.lit(None).cast(totals.schema["spend"].dataType).alias("spend"), F.lit(1).alias("invoices"))
    daily = spent.union(opened).groupBy("customer_id", F.to_date("ts").alias("day"))
    daily = daily.agg(F.min("ts").alias("ts"), F.sum("spend").alias("spend"), F.sum("invoices").alias("invoices"))

    points = F.array(*[F.struct(*[ts_literal(t).alias(name) for t, name in zip(point, ("cutoff", "end", "latest"))]) for point in cutoffs])
    dated = daily.select("*", F.inline(F.filter(points, lambda point: F.col("ts") < point["end"])))
    past = F.col("ts") < F.col("cutoff")
    customers = dated.groupBy("cutoff", "latest", "customer_id").agg(
        F.min("ts").alias("first"),
        F.sum(F.when(past, F.col("invoices"))).alias("frequency"),
        to_double_money(F.sum(F.when(past, F.col("spend")))).alias("monetary"),
        F.coalesce(to_double_money(F.sum(F.when(~past, F.col("spend")))), F.lit(0.0)).alias("actual"),
    )
    per_day = order_per_day(F.col("frequency"), whole_days("first", "latest"))
    value = projected_clv(F.try_divide(F.col("monetary"), F.col("frequency").cast("double")), per_day, days)
    judged = customers.where(F.col("first") < F.col("cutoff")).select("cutoff", "actual", value.alias("projected"))
    return judged.groupBy(F.to_date("cutoff").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("projected").alias("projected_value"),
        F.sum("actual").alias("actual_value"),
        F.avg(F.abs(F.col("projected") - F.col("actual"))).alias("mean_abs_error"),
    )
