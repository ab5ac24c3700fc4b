"""Money expressions.

Line totals are published as doubles, as the shop system writes them, but
every sum runs over exact decimals: a double sum depends on the order in
which partitions are merged, a decimal sum does not, so totals are the same
on any cluster layout and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry two or three decimals; six leaves room without rounding any.
PRICE_SCALE = 6
EXACT_MONEY = f"decimal(38,{PRICE_SCALE})"


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as a double, the published line total."""
    return F.col(quantity) * F.col(unit_price)


def exact_money(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as an exact decimal, the form every sum uses."""
    return (
        F.col(quantity).cast("decimal(10,0)") * F.col(unit_price).cast(f"decimal(18,{PRICE_SCALE})")
    ).cast(EXACT_MONEY)


def to_double_money(total: Column) -> Column:
    """An exact decimal total as the double the tables publish."""
    return total.cast("double")


def format_pounds(value: Column | str, symbol: str = "£") -> Column:
    """Display label such as ``£1,234.50``: rounded half-up to pennies,
    comma thousands separators, the minus after the symbol."""
    value = F.col(value) if isinstance(value, str) else value
    pennies = F.round(value.cast("decimal(38,10)"), 2)
    return F.concat(F.lit(symbol), F.format_number(pennies, 2))
