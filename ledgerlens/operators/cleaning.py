"""Cleaning rules for raw invoice lines.

A line is usable for customer value when it has a customer, is not a
cancellation and has a positive total.  All rules are row-local filters, so
cleaning runs in the scan stage with no shuffle.  Date text is checked on every
line, dropped ones too: text in an unknown format means that the export changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import line_total, parse_invoice_ts

CANCELLATION_PREFIX = "C"


def is_guest() -> Column:
    return F.col("customer_id").isNull()


def is_cancelled(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Invoice text starts with the prefix (case-sensitive).  A null invoice is not a cancellation."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def is_non_positive() -> Column:
    """quantity * unit_price is not above 0 (two negatives make a positive line)."""
    return ~F.coalesce(line_total() > 0, F.lit(False))


def drop_anonymous(tx: DataFrame) -> DataFrame:
    """Drop guest lines, which have no customer."""
    return tx.where(~is_guest())


def drop_cancellations(tx: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Drop lines of invoices whose number starts with ``prefix``."""
    return tx.where(~is_cancelled(prefix))


def keep_positive_lines(tx: DataFrame) -> DataFrame:
    """Keep lines whose total is above zero."""
    return tx.where(~is_non_positive())


def add_line_total(tx: DataFrame) -> DataFrame:
    """Add ``line_total = quantity * unit_price``."""
    return tx.withColumn("line_total", line_total())


def is_usable() -> Column:
    """The line has a customer, is not cancelled and has a positive total."""
    return ~is_guest() & ~is_cancelled() & ~is_non_positive()


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Usable sale lines with sale time ``ts`` and ``line_total`` added.

    Repeated lines stay repeated: nothing identifies a line, so a line keyed
    twice cannot be told from two equal sales.  Date text that does not parse
    fails the job on any line.
    """
    # Kept lines parse their date below.  For the others this is false, or fails on bad text.
    undated = F.col("invoice_date").isNotNull() & parse_invoice_ts("invoice_date").isNull()
    return raw.where(F.when(is_usable(), F.lit(True)).otherwise(undated)).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        parse_invoice_ts("invoice_date").alias("ts"),
        "unit_price",
        "customer_id",
        "country",
        line_total().alias("line_total"),
    )


def quarantine_reason() -> Column:
    """The first cleaning rule a raw line fails, or null when it passes all of them."""
    return (
        F.when(is_guest(), F.lit("guest"))
        .when(is_cancelled(), F.lit("cancelled"))
        .when(is_non_positive(), F.lit("non_positive_total"))
    )


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, with the first rule it fails."""
    return (
        raw.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(
            "invoice_no",
            "stock_code",
            "quantity",
            "invoice_date",
            "unit_price",
            "customer_id",
            "received_ts",
            "reason",
        )
    )


def parsed_invoice_dates(raw: DataFrame) -> DataFrame:
    """Every raw line's invoice number, date text and parsed sale time."""
    return raw.select("invoice_no", "invoice_date", parse_invoice_ts("invoice_date").alias("ts"))
