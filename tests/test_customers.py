"""Customer reports against plain Python."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.plans import customers
from ledgerlens.plans import features as jobs
from ledgerlens.schema import INVOICE_LINES_SCHEMA


def _net_of_returns(lines):
    """Follow the units of each product that each customer holds, one line after the other."""
    moves = []
    for line in lines:
        worth = line.quantity * line.unit_price
        if line.customer_id is None or line.ts is None:
            continue
        if line.invoice_no.startswith("C"):
            if line.quantity < 0 < line.unit_price:
                moves.append((line.ts, 1, -line.unit_price, line))
        elif worth > 0:
            moves.append((line.ts, 0, 0, line))
    held, found = defaultdict(int), {}
    for _, returned, _, line in sorted(moves, key=lambda move: move[:3]):
        price, key = Decimal(str(line.unit_price)), (line.customer_id, line.stock_code)
        amounts = found.setdefault(line.customer_id, [None, Decimal(0), Decimal(0)])
        if returned:
            taken = min(held[key], -line.quantity)
            held[key] -= taken
            amounts[1] += taken * price
            amounts[2] += (-line.quantity - taken) * price
        else:
            held[key] += max(line.quantity, 0)
            amounts[0] = (amounts[0] or 0) + line.quantity * price
    return {customer: tuple(map(float, (gross, back, before, gross - back))) for customer, (gross, back, before) in found.items() if gross is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_take_back_only_units_held(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = jobs.raw_lines(spark, tables)
    lines = raw.select("*", jobs.parse_invoice_ts("invoice_date").alias("ts")).collect()
    got = {row[0]: tuple(row)[1:] for row in customers.customer_value_net_of_returns(spark, tables).collect()}
    want = _net_of_returns(lines)
    assert got.keys() == want.keys()
    for customer, amounts in want.items():
        assert got[customer] == pytest.approx(amounts, abs=2e-4)


def test_returns_in_turn(spark, scratch):
    # Made-up lines: 5 bought, 3 of 4 units at two prices taken back at once, then more than are left.
    line = lambda invoice, quantity, date, price: {"invoice_no": invoice, "stock_code": "A", "quantity": quantity, "invoice_date": date, "unit_price": price, "customer_id": 1}
    lines = [line("C1", -2, "1/1/2011 8:00", 1.0), line("2", 5, "1/2/2011 8:00", 2.0), line("C3", -1, "1/3/2011 8:00", 1.5), line("C3", -3, "1/3/2011 8:00", 2.0), line("C4", -4, "1/4/2011 8:00", 2.0)]
    rows = [tuple(row.get(name) for name in INVOICE_LINES_SCHEMA.names) for row in lines]
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    (row,) = customers.customer_value_net_of_returns(spark, scratch).collect()
    assert tuple(row) == (1, 10.0, 9.5, 8.0, 0.5)


def test_no_lines_give_empty_reports(spark, scratch):
    spark.createDataFrame([], INVOICE_LINES_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    for job in (customers.rfm_segments, customers.cohort_value_curves, customers.entry_product_value, customers.customer_value_net_of_returns):
        assert job(spark, scratch).count() == 0
