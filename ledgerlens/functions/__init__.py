"""Column expressions shared by the operators.  All of them are native Spark
expressions, so they stay inside whole-stage code generation."""

from ledgerlens.functions.money import exact_money, format_pounds, line_total, to_double_money
from ledgerlens.functions.split import split_bucket, split_label
from ledgerlens.functions.time import (
    INVOICE_DATE_PATTERN,
    parse_invoice_ts,
    ts_literal,
    whole_days,
)

__all__ = [
    "INVOICE_DATE_PATTERN",
    "exact_money",
    "format_pounds",
    "line_total",
    "parse_invoice_ts",
    "split_bucket",
    "split_label",
    "to_double_money",
    "ts_literal",
    "whole_days",
]
