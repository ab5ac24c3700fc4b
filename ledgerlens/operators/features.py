"""The customer feature table: recency, frequency, spend, tenure, gaps and value.

Plan, from the bottom up:

1. ``compact_lines`` collapses clean lines to one row per
   (customer, invoice, sale time) with a line count and an exact spend.  It
   is a partial aggregate, so each map task shrinks its input (lines of an
   invoice arrive together) before the first shuffle, and that shuffle is
   hashed on the invoice, which spreads even a customer holding a third of
   all lines over every reducer.
2. ``invoice_metrics`` folds each (customer, invoice) into period flags and
   period spends, and ``customer_metrics`` sums those per customer.  Both
   are plain grouped aggregates with map-side combining; distinct invoice
   counts become sums of flags, so no ``Expand`` and no per-customer sets.
3. ``line_gap_totals`` measures the gaps between consecutive lines without
   ever ordering a whole customer: two lines on the same calendar day are
   always 0 whole days apart, so only the step from one active day to the
   next can add days.  Lines collapse to (customer, day) first and the only
   window orders a customer's active days, whose number is bounded by the
   time span, not by the data volume.
4. The global times (latest calibration sale, latest sale) and the
   population rates are one-row aggregates used as scalar subqueries.

The streaming job uses the same functions on compacted rows that it keeps as
state, because every step only adds counts and spends.  It updates what depends
on a customer's own lines (``customer_history``) and works out the rest on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_money, parse_invoice_ts, to_double_money, ts_literal, whole_days
from ledgerlens.operators.cleaning import is_usable
from ledgerlens.operators.periods import DEFAULT_CUTOFF, DEFAULT_RECENT_DAYS, window_start
from ledgerlens.schema import FEATURE_COLUMNS
from ledgerlens.session import materialize

DEFAULT_MARGIN = 0.10
DEFAULT_HORIZON_DAYS = 90


def compact_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw invoice lines cleaned and collapsed like :func:`compact_lines`, parsing each date text once.

    Lines are grouped on the date *text*, and the text is parsed after the
    aggregate, so the parser runs once per invoice instead of once per line.
    Every distinct text is still parsed, those of unusable lines too, so text
    that does not parse fails the job.  Two spellings of one time give two rows,
    which is harmless: everything downstream only adds the rows up.
    """
    grouped = raw.where(F.col("invoice_date").isNotNull()).groupBy("customer_id", "invoice_no", "invoice_date").agg(
        F.count_if(is_usable()).alias("n_lines"), F.sum(F.when(is_usable(), exact_money())).alias("spend")
    )
    ts = parse_invoice_ts("invoice_date")
    # One condition, so that it is not split and its first half moved to the single lines.
    usable = grouped.where(F.when(ts.isNotNull(), F.col("n_lines") > 0))
    return usable.select("customer_id", "invoice_no", ts.alias("ts"), "n_lines", "spend")


def compact_lines(clean: DataFrame) -> DataFrame:
    """Dated clean lines collapsed to (customer_id, invoice_no, ts) with ``n_lines`` and exact ``spend``.

    Lines without a sale time belong to no period and are dropped here.
    """
    return (
        clean.where(F.col("ts").isNotNull())
        .groupBy("customer_id", "invoice_no", "ts")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(exact_money()).alias("spend"))
    )


def invoice_metrics(compact: DataFrame, cutoff: str, recent_start: Column) -> DataFrame:
    """Per (customer, invoice): which periods it falls in and what it spent in each."""
    ts = F.col("ts")
    flagged = compact.select(
        "customer_id",
        "invoice_no",
        "ts",
        # Same column order as the compact aggregate, so both consumers of it
        # plan the identical shuffle and Spark reuses it instead of rescanning.
        "n_lines",
        "spend",
        (ts < ts_literal(cutoff)).alias("calib"),
        (ts >= ts_literal(cutoff)).alias("holdout"),
        (ts >= recent_start).alias("recent"),
    )
    calib, holdout, recent, spend = F.col("calib"), F.col("holdout"), F.col("recent"), F.col("spend")
    return flagged.groupBy("customer_id", "invoice_no").agg(
        F.max(calib.cast("int")).alias("in_calib"),
        F.max(recent.cast("int")).alias("in_recent"),
        F.max(holdout.cast("int")).alias("in_holdout"),
        F.sum(F.when(calib, spend)).alias("calib_spend"),
        F.sum(F.when(recent, spend)).alias("recent_spend"),
        F.sum(F.when(holdout, spend)).alias("holdout_spend"),
        F.max(F.when(calib, ts)).alias("last_calib_ts"),
        F.min(ts).alias("first_ts"),
        F.sum("n_lines").alias("n_lines"),
    )


def customer_metrics(invoices: DataFrame) -> DataFrame:
    """Per customer: invoice counts and spends by period, last calibration and first sale time.

    A null invoice number (never expected) spends but is not counted as an invoice.
    """
    counted = F.col("invoice_no").isNotNull()
    return invoices.groupBy("customer_id").agg(
        F.max("in_calib").alias("has_calib"),
        F.max("in_holdout").alias("has_holdout"),
        F.sum(F.when(counted, F.col("in_calib")).otherwise(0)).cast("long").alias("frequency"),
        F.sum(F.when(counted, F.col("in_recent")).otherwise(0)).cast("long").alias("recent_frequency"),
        F.sum("calib_spend").alias("calib_spend"),
        F.sum("recent_spend").alias("recent_spend"),
        F.sum("holdout_spend").alias("holdout_spend"),
        F.max("last_calib_ts").alias("last_calib_ts"),
        F.min("first_ts").alias("first_ts"),
        F.sum("n_lines").cast("long").alias("lines"),
    )


def day_steps(events: DataFrame, weight: str | None = None, total: str | None = None) -> DataFrame:
    """Per (customer_id, day) of dated events: first and last time, event count, and
    ``day_gap`` = whole days from the previous active day's last time to this
    day's first time (null on the customer's first day).

    Events on one day are less than 24 hours apart, so the ``day_gap`` values
    are the only non-zero gaps between consecutive events.  ``weight`` names a
    count column to add up instead of counting rows; ``total`` a column whose
    daily sum is kept as ``day_total``.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    extra = [F.sum(total).alias("day_total")] if total else []
    days = (
        events.groupBy("customer_id", F.to_date("ts").alias("day"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), n.cast("long").alias("n"), *extra)
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    return days.withColumn("day_gap", whole_days(F.lag("last_ts").over(by_day), F.col("first_ts")))


def line_gap_totals(compact: DataFrame) -> DataFrame:
    """Per customer: ``gap_days`` (sum of whole-day gaps between consecutive lines),
    ``n_lines``, ``active_days`` and ``dated_spend`` (exact spend of all dated lines)."""
    return (
        day_steps(compact, weight="n_lines", total="spend")
        .groupBy("customer_id")
        .agg(
            F.sum("day_gap").alias("gap_days"),
            F.sum("n").alias("n_lines"),
            F.count(F.lit(1)).alias("active_days"),
            F.sum("day_total").alias("dated_spend"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def mean_gap(total: Column, count: Column) -> Column:
    """Mean of ``count - 1`` gaps summing to ``total``; null with fewer than two events."""
    # A customer active on a single day has only the null first-day gap; its
    # other gaps are all 0.
    return F.when(count >= 2, F.coalesce(total, F.lit(0)).cast("double") / (count - 1).cast("double"))


def population_rates(customers: DataFrame) -> DataFrame:
    """One row over calibration customers: customers, purchase_frequency, repeat_rate, churn_rate.

    purchase_frequency = invoices per customer; repeat_rate = share with more
    than one invoice; churn_rate = 1 - repeat_rate.  Rates are null without customers.
    """
    n = F.count(F.lit(1))
    repeat = F.try_divide(F.count_if(F.col("frequency") > 1).cast("double"), n.cast("double"))
    return customers.agg(
        n.cast("long").alias("customers"),
        F.try_divide(F.sum("frequency").cast("double"), n.cast("double")).alias("purchase_frequency"),
        repeat.alias("repeat_rate"),
        (F.lit(1.0) - repeat).alias("churn_rate"),
    )


def heuristic_clv(aov: Column, rates: DataFrame, margin: float = DEFAULT_MARGIN) -> Column:
    """avg_order_value * purchase_frequency * (1 / churn_rate) * margin; null when churn is 0."""
    r = rates.select(F.struct("purchase_frequency", "churn_rate")).scalar()
    freq, churn = r.getField("purchase_frequency"), r.getField("churn_rate")
    return F.when(churn != 0, aov * freq * (F.lit(1.0) / churn) * F.lit(margin))


def order_per_day(frequency: Column, age_days: Column) -> Column:
    """frequency / age when the age is above 0 days, else exactly 0."""
    return F.when(age_days > 0, frequency.cast("double") / age_days.cast("double")).otherwise(F.lit(0.0))


def projected_clv(aov: Column, per_day: Column, horizon_days: int = DEFAULT_HORIZON_DAYS) -> Column:
    """avg_order_value * order_per_day * horizon: value over the next ``horizon_days``."""
    return aov * per_day * F.lit(float(horizon_days))


def customer_base(
    compact: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    recent_days: int = DEFAULT_RECENT_DAYS,
    history: str = "all",
    gaps: bool = True,
) -> DataFrame:
    """Every customer with any dated clean line: raw period metrics, the two anchors and, with ``gaps``, gap totals.

    ``history='all'`` reads every line for tenure, gaps and the recent
    window, anchored on the latest sale; ``'calibration'`` reads only lines
    before the cutoff and anchors on the latest of those, so nothing at or
    after the cutoff can change a feature.
    """
    if history == "calibration":
        compact = compact.where(F.col("ts") < ts_literal(cutoff))
    elif history != "all":
        raise ValueError("history must be 'all' or 'calibration'")
    anchors = time_anchor_values(compact, cutoff)
    snapshot, latest = anchors.getField("snapshot_ts"), anchors.getField("max_ts")
    metrics = customer_metrics(invoice_metrics(compact, cutoff, window_start(latest, recent_days)))
    if gaps:
        metrics = metrics.join(line_gap_totals(compact).drop("n_lines"), "customer_id", "left")
    return metrics.select("*", snapshot.alias("snapshot_ts"), latest.alias("max_ts"))


def customer_history(compact: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """What :func:`customer_base` holds of a customer whatever the others buy: all but the recent window and the anchors."""
    never = F.lit(None).cast("timestamp_ntz")
    metrics = customer_metrics(invoice_metrics(compact, cutoff, never)).drop("recent_frequency", "recent_spend")
    return metrics.join(line_gap_totals(compact).drop("n_lines"), "customer_id", "left")


def base_from_history(history: DataFrame, compact: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """:func:`customer_base` from the :func:`customer_history` of all customers.

    Of ``compact`` only the rows of the recent window are needed.
    """
    anchors = history.agg(F.struct(F.max("last_calib_ts").alias("snapshot_ts"), F.max("last_ts").alias("max_ts"))).scalar()
    latest = anchors.getField("max_ts")
    invoices = compact.where(F.col("ts") >= window_start(latest, recent_days)).groupBy("customer_id", "invoice_no").agg(F.sum("spend").alias("spend"))
    recent = invoices.groupBy("customer_id").agg(F.count("invoice_no").alias("recent_frequency"), F.sum("spend").alias("recent_spend"))
    joined = history.join(recent, "customer_id", "left").fillna(0, ["recent_frequency"])
    return joined.select("*", anchors.getField("snapshot_ts").alias("snapshot_ts"), latest.alias("max_ts"))


def time_anchor_values(compact: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> Column:
    """Scalar struct (snapshot_ts, max_ts): latest sale before the cutoff and latest sale."""
    ts = F.col("ts")
    return compact.agg(
        F.struct(
            F.max(F.when(ts < ts_literal(cutoff), ts)).alias("snapshot_ts"),
            F.max(ts).alias("max_ts"),
        )
    ).scalar()


def customer_features(
    compact: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    recent_days: int = DEFAULT_RECENT_DAYS,
    margin: float = DEFAULT_MARGIN,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    history: str = "all",
    extra: tuple[str, ...] = (),
    columns: tuple[str, ...] = FEATURE_COLUMNS,
) -> DataFrame:
    """The twelve-column feature table, one row per customer with a calibration line.

    ``compact`` is the output of :func:`compact_lines` (or any rows with the
    same columns, such as streaming state).  It is read several times, so hand
    over a written table.  ``columns`` names the features wanted; gaps and
    population rates are only worked out if asked for.  ``extra`` names
    additional raw metrics to keep, e.g. ``holdout_spend``.
    """
    base = customer_base(compact, cutoff, recent_days, history, "avg_days_between_orders" in columns)
    return derive_features(base, margin, horizon_days, extra, columns)


def derive_features(
    base: DataFrame,
    margin: float = DEFAULT_MARGIN,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    extra: tuple[str, ...] = (),
    columns: tuple[str, ...] = FEATURE_COLUMNS,
) -> DataFrame:
    """The features of :func:`customer_features` from the metrics of :func:`customer_base`."""
    gaps, rated = "avg_days_between_orders" in columns, "heuristic_clv" in columns
    if rated:
        # The rates and the rows both read the per-customer metrics.
        base = materialize(base, "customer_base")
    base = base.where(F.col("has_calib") == 1)
    monetary = to_double_money(F.col("calib_spend"))
    aov = F.try_divide(F.col("monetary"), F.col("frequency").cast("double"))
    staged = base.select(
        "customer_id",
        whole_days(F.col("last_calib_ts"), F.col("snapshot_ts")).alias("recency_days"),
        "frequency",
        monetary.alias("monetary"),
        whole_days(F.col("first_ts"), F.col("max_ts")).alias("customer_age_days"),
        *([mean_gap(F.col("gap_days"), F.col("lines")).alias("avg_days_between_orders")] if gaps else []),
        "recent_frequency",
        F.coalesce(to_double_money(F.col("recent_spend")), F.lit(0.0)).alias("recent_monetary"),
        *extra,
    ).withColumn("avg_order_value", aov)
    out = staged.withColumn("order_per_day", order_per_day(F.col("frequency"), F.col("customer_age_days")))
    if rated:
        out = out.withColumn("heuristic_clv", heuristic_clv(F.col("avg_order_value"), population_rates(staged), margin))
    out = out.withColumn("projected_clv", projected_clv(F.col("avg_order_value"), F.col("order_per_day"), horizon_days))
    return out.select(*columns, *extra)


def fill_inactive(feat: DataFrame) -> DataFrame:
    """Recent invoices and spend of 0 for customers with nothing in the window; gaps stay null."""
    return feat.fillna({"recent_frequency": 0, "recent_monetary": 0.0})


def enrich_customers(feat: DataFrame, *metrics: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join per-customer metric tables (one row per customer each) onto a customer table."""
    for m in metrics:
        feat = feat.join(m, key, "left")
    return feat


def attach_holdout_label(feat: DataFrame, labels: DataFrame, how: str = "inner", key: str = "customer_id") -> DataFrame:
    """Join observed later spend onto features: 'inner' keeps customers with a label,
    'left' keeps all and labels the others 0."""
    joined = feat.join(labels, key, how)
    return joined.fillna({"holdout_value": 0.0}) if how == "left" else joined


def with_globals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every column of a one-row table attached to each row of ``df``.

    The row is read as a scalar subquery, computed once and inlined as a
    value, so no join multiplies rows.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("g")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def holdout_training_set(
    compact: DataFrame, cutoff: str = DEFAULT_CUTOFF, how: str = "inner", **feature_args
) -> DataFrame:
    """Features plus ``holdout_value``, the observed spend at or after the cutoff.

    ``how='inner'`` keeps customers who bought in both periods; ``'left'``
    keeps every calibration customer and labels those without later
    purchases 0.
    """
    feats = customer_features(compact, cutoff, extra=("has_holdout", "holdout_spend"), **feature_args)
    holdout = F.coalesce(to_double_money(F.col("holdout_spend")), F.lit(0.0))
    if how == "inner":
        feats = feats.where(F.col("has_holdout") == 1)
    elif how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    return feats.select(*FEATURE_COLUMNS[:8], holdout.alias("holdout_value"))
