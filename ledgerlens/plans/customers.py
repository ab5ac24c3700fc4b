"""Who the customers are: segments by buying behaviour, cohorts by starting month, what a first purchase
leads to, and what customers are worth after returns.

Lines are added up before anything else happens to them, so a customer with very many lines is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_money, parse_invoice_ts, to_double_money, whole_days
from ledgerlens.operators.ranking import band_by_rank
from ledgerlens.plans.features import clean_lines, invoice_totals, raw_lines
from ledgerlens.session import materialize


def segment_name(r: Column, f: Column, m: Column) -> Column:
    """The segment of a customer with these scores from 1 to 5 for recency, frequency and spend."""
    best = (r >= 4) & (f >= 4) & (m >= 4)
    return (
        F.when((r >= 3) & (f >= 3), F.when(best, "Champions").otherwise("Loyal"))
        .when(r < 3, F.when(f >= 3, "At Risk").otherwise("Lost"))
        .otherwise("Other")
    )


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend of every customer, each scored from 1 to 5, and the segment they put the customer in.

    A score tells how many fifths of all customers do worse; customers with equal values have equal scores.
    """
    totals = invoice_totals(spark, tables_dir)
    latest = totals.agg(F.max("ts")).scalar()
    customers = totals.groupBy("customer_id").agg(
        whole_days(F.max("ts"), latest).alias("recency_days"),
        F.count_distinct("invoice_no").alias("frequency"),
        to_double_money(F.round(F.sum("spend"), 4)).alias("monetary"),
    )
    customers = materialize(customers, "customers")
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    scored = band_by_rank(customers, measures, "customer_id", 5)
    return scored.withColumn("segment", segment_name(*(F.col(name) for name in measures)))


def cohort_value_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month in which customers started, and each month since: how many still buy, and their value so far."""
    monthly = invoice_totals(spark, tables_dir).groupBy("customer_id", F.trunc("ts", "month").alias("month")).agg(F.sum("spend").alias("spend"))
    # A customer has one row a month here, so the window stays small for any customer.
    started = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    months = lambda start, end: (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")
    cells = started.groupBy("cohort", months("cohort", "month").alias("month_no"))
    cells = materialize(cells.agg(F.count("*").alias("active_customers"), F.sum("spend").alias("spend"), F.max("month").alias("month")), "cohorts")

    # From here on there is one row for each pair of months.
    first = cells.where("month_no = 0").select("cohort", F.col("active_customers").alias("customers"))
    last = cells.agg(F.max("month")).scalar()
    grid = first.select("*", F.explode(F.sequence(F.lit(0), months("cohort", last))).alias("month_no"))
    filled = grid.join(cells, ["cohort", "month_no"], "left")
    so_far = F.sum("spend").over(Window.partitionBy("cohort").orderBy("month_no"))
    active = F.coalesce("active_customers", F.lit(0))
    return filled.select(
        "cohort",
        "month_no",
        "customers",
        active.alias("active_customers"),
        (active / F.col("customers")).alias("retention"),
        F.coalesce(to_double_money(F.col("spend")), F.lit(0.0)).alias("spend"),
        (to_double_money(so_far) / F.col("customers")).alias("value_per_customer"),
    )


def entry_product_value(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """For each product in first purchases: how many customers came with it, and what they did in the ``days`` after.

    Customers who came less than ``days`` before the latest sale are left out, so that all are followed equally long.
    """
    lines = clean_lines(spark, tables_dir).where("ts is not null").select("customer_id", "ts", "stock_code", exact_money().alias("spend"))
    sales = materialize(lines.groupBy("customer_id", "ts", "stock_code").agg(F.sum("spend").alias("spend")), "product_sales")
    end = F.timestamp_add("DAY", F.lit(days), "entry")
    entries = sales.groupBy("customer_id").agg(F.min("ts").alias("entry")).where(end <= sales.agg(F.max("ts")).scalar())
    visits = sales.groupBy("customer_id", "ts").agg(F.sum("spend").alias("spend"))
    later = F.col("ts") > F.col("entry")
    followed = visits.join(entries, "customer_id").where(F.col("ts") < end).groupBy("customer_id", "entry")
    followed = followed.agg(F.max(later.cast("int")).alias("again"), F.coalesce(F.sum(F.when(later, F.col("spend"))), F.lit(0)).alias("value"))
    bought = sales.select("customer_id", F.col("ts").alias("entry"), "stock_code").join(followed, ["customer_id", "entry"])
    return bought.groupBy("stock_code").agg(
        F.count("*").alias("customers"),
        F.avg("again").alias("repeat_rate"),
        (to_double_money(F.sum("value")) / F.count("*")).alias("mean_later_value"),
    )


def customer_value_net_of_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's spend, the part refunded for returned goods, and what is left.

    A return takes back units that the customer holds of that product.  Units beyond those were bought before the data
    begins: their refund is no loss of the spend seen here, and is listed as unmatched.
    """
    bought = F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)
    sales = clean_lines(spark, tables_dir).select("customer_id", "stock_code", "ts", F.lit(None).cast("double").alias("price"), bought.alias("units"), exact_money().alias("spend"))
    returned = F.col("customer_id").isNotNull() & F.col("invoice_no").startswith("C") & (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    returns = raw_lines(spark, tables_dir).where(returned).select("customer_id", "stock_code", parse_invoice_ts("invoice_date"), "unit_price", "quantity", F.lit(None))
    moves = sales.union(returns).where("ts is not null").groupBy("customer_id", "stock_code", "ts", "price").agg(F.sum("units").alias("units"), F.sum("spend").alias("spend"))

    # Units held are the running total less its lowest point below 0, so a return is unmatched as far as it lowers that point.
    # Sales have no price here and come first, then the dearest returns.
    pair = Window.partitionBy("customer_id", "stock_code").orderBy("ts", F.col("price").desc_nulls_first())
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = moves.withColumn("total", F.sum("units").over(so_far)).withColumn("low", F.least(F.lit(0), F.min("total").over(so_far)))
    unmatched = lowest.withColumn("unmatched", F.coalesce(F.lag("low").over(pair), F.lit(0)) - F.col("low"))

    value = lambda units: F.sum(F.when(F.col("price").isNotNull(), exact_money(units, "price")))
    amounts = unmatched.withColumn("refunded", -F.col("units") - F.col("unmatched")).groupBy("customer_id")
    amounts = amounts.agg(F.sum("spend").alias("gross"), F.coalesce(value("refunded"), F.lit(0)).alias("refunded"), F.coalesce(value("unmatched"), F.lit(0)).alias("unmatched"))
    published = {"gross_value": F.col("gross"), "refunded_value": F.col("refunded"), "unmatched_value": F.col("unmatched"), "net_value": F.col("gross") - F.col("refunded")}
    return amounts.where("gross is not null").select("customer_id", *(to_double_money(F.round(amount, 4)).alias(name) for name, amount in published.items()))
