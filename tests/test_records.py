"""CSV records over many blocks against Python's own reader, and dates in several formats."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.time import _may_fit, parse_invoice_ts
from ledgerlens.plans import features as jobs
from ledgerlens.sources import records
from ledgerlens.sources.records import cell, read_records

NAMES = ["id", "note", "amount"]


def write_files(folder, line_end):
    """Made-up files with every trouble a field can hold, columns in another order in each file."""
    draw, expected = random.Random(line_end), []
    texts = ["plain", "", "a,b", 'say ""', '"', "two\nlines", "\n\n", 'quote "\n" and, comma\n', " spaces ", "back\\slash", "é" * 40, "NA", "x\r\ny"]
    for number in range(3):
        names = draw.sample(NAMES, 3) + ["extra"] * (number == 1)
        os.makedirs(f"{folder}/day={number}")
        with open(f"{folder}/day={number}/part.csv", "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(names)
            for row in range(120):
                values = {"id": f"{number}-{row}", "note": draw.choice(texts) * draw.choice([1, 1, 9]), "amount": draw.choice(texts), "extra": "?"}
                writer.writerow([values[name] for name in names])
                expected.append((number, *(values[name] or None for name in NAMES)))
    return expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", ["1g", "512b", "40b"])
def test_records_do_not_depend_on_blocks(spark, scratch, line_end, block):
    expected = write_files(f"{scratch}/files", line_end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        files, rows = read_records(spark, f"{scratch}/files")
        found = rows.select("day", *[cell(F.col("cells"), F.col("header"), name) for name in NAMES]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert files.count() == 3


def test_files_without_records(spark, scratch):
    os.makedirs(f"{scratch}/files")
    for name, text in {"empty": "", "blank": "\n\n", "head": "﻿id,note\n\n"}.items():
        with open(f"{scratch}/files/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    files, rows = read_records(spark, f"{scratch}/files")
    assert [row.header for row in files.collect()] == [["id", "note"]] and rows.count() == 0


def test_dates_of_several_formats(spark):
    formats = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm")
    texts = ["6/1/2011 9:05", "2011-06-01 09:05:00", "01.06.2011 09:05", None]
    dates = spark.createDataFrame([(text,) for text in texts], "text string")
    for zone in ("UTC", "Europe/London"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = [str(row[0]) for row in dates.select(parse_invoice_ts("text", *formats)).collect()]
        assert found == ["2011-06-01 09:05:00"] * 3 + ["None"]
        # Clocks skip this hour in London, but shop times have no zone.
        skipped = spark.range(1).select(parse_invoice_ts(F.lit("3/27/2011 1:30"), *formats)).first()[0]
        assert str(skipped) == "2011-03-27 01:30:00"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    with pytest.raises(Exception, match="does not parse: 2011/06/01"):
        spark.range(1).select(parse_invoice_ts(F.lit("2011/06/01"), *formats)).collect()


def test_exports_with_their_own_date_formats(spark, scratch):
    # Made-up exports of two months.
    for name, head, line in [
        ("may", "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", "1,A,x,2,5/31/2011 7:00,1.5,7.0,"),
        ("june", "Country,InvoiceNo,StockCode,Description,Quantity,UnitPrice,CustomerID,InvoiceDate", "Malta,2,B,,1,2,,01.06.2011 08:00"),
    ]:
        os.makedirs(f"{scratch}/in", exist_ok=True)
        with open(f"{scratch}/in/{name}.csv", "w") as out:
            out.write(f"{head}\n{line}\n")
    table = jobs.load_invoice_exports(spark, f"{scratch}/in", ["M/d/yyyy H:mm", "dd.MM.yyyy HH:mm"]).orderBy("invoice_no")
    assert table.columns == ["invoice_no", "stock_code", "description", "quantity", "ts", "unit_price", "customer_id", "country"]
    first, second = table.collect()
    assert str(first.ts) == "2011-05-31 07:00:00" and first.customer_id == 7 and first.country is None
    assert str(second.ts) == "2011-06-01 08:00:00" and second.unit_price == 2.0 and second.country == "Malta"
    with pytest.raises(Exception, match="does not parse: 01.06.2011"):
        jobs.load_invoice_exports(spark, f"{scratch}/in", ["M/d/yyyy H:mm", "yyyy-MM-dd"])


def test_only_records_across_blocks_are_written(spark, scratch, monkeypatch):
    """Whole records stay in the task that reads them, so large files are neither copied nor shuffled."""
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/long.csv", "w") as out:
        out.write("id,note\n" + "".join(f'{k},"made-up, text"\n' for k in range(3000)))
    written, materialize = [], records.materialize
    monkeypatch.setattr(records, "materialize", lambda frame, purpose: written.append(materialize(frame, purpose)) or written[-1])
    assert read_records(spark, f"{scratch}/files").rows.count() == 3000
    assert max(table.count() for table in written) < 20


def test_dates_are_only_parsed_by_patterns_with_their_separators(spark):
    """Failed attempts to parse cost far more than a look at the separators."""
    texts = {"6/1/2011 9:05": "M/d/yyyy H:mm", "2011-06-01 09:05:00": "yyyy-MM-dd HH:mm:ss", "01.06.2011 09:05": "dd.MM.yyyy HH:mm"}
    dates = spark.createDataFrame([(text,) for text in texts], "text string")
    for pattern in texts.values():
        found = dates.where(_may_fit(F.col("text"), pattern)).collect()
        assert [texts[row.text] for row in found] == [pattern]
    # Quoted letters and optional parts are left to the parser.
    assert dates.where(_may_fit(F.col("text"), "yyyy-MM-dd['T'HH:mm]")).count() == 3
