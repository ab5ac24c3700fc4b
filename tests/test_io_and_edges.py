"""Round trips of every reader and writer, and the edge cases of the value formulas."""

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans import features as jobs
from ledgerlens.plans import reports as report_jobs
from ledgerlens.schema import FEATURE_COLUMNS, INVOICE_LINES_SCHEMA, MODEL_INPUTS
from ledgerlens.sources.files import read_features, write_features
from ledgerlens.sources.invoices import read_invoice_lines

from .compare import assert_same_rows
from .test_features_golden import ledger_df


def feats_of(spark, rows):
    return features.customer_features(features.compact_lines(cleaning.clean_transactions(ledger_df(spark, rows))))


def test_csv_invoice_lines_with_quotes_and_float_ids(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up lines for the test: the shop's headers in another order, and commas and quotes in a text.
        f.write("StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        f.write('70001B,900001,"BLUE TIN, ""SMALL"" SIZE",6,12/1/2010 8:26,2.55,77.0,Norway\n')
    df = read_invoice_lines(spark, path, fmt="csv")
    row = df.first()
    assert row.description == 'BLUE TIN, "SMALL" SIZE'
    assert (row.invoice_no, row.stock_code, row.customer_id, row.quantity) == ("900001", "70001B", 77, 6)
    assert str(cleaning.clean_transactions(df).first().ts) == "2010-12-01 08:26:00"


def test_uploaded_features_need_only_the_model_inputs(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    for value, fails in (("12.0", False), ("12.7", True), ("many", True)):
        with open(path, "w", encoding="utf-8") as f:
            f.write(",".join(MODEL_INPUTS) + "\n" + ",".join([value] + ["1"] * (len(MODEL_INPUTS) - 1)) + "\n")
        if fails:
            with pytest.raises(Exception, match="not a value"):
                read_features(spark, path).collect()
        else:
            assert read_features(spark, path).first()[MODEL_INPUTS[0]] == 12


def test_nothing_to_write_gives_no_rows(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "invoice_lines.parquet"))
    lines.where("customer_id is not null and invoice_no not like 'C%' and quantity * unit_price > 0").write.parquet(
        os.path.join(scratch, "invoice_lines.parquet")
    )
    spark.read.parquet(os.path.join(sf001, "score_exports.parquet")).limit(0).write.parquet(
        os.path.join(scratch, "score_exports.parquet")
    )
    assert jobs.quarantine_invoice_lines(spark, scratch).count() == 0
    assert report_jobs.export_predictions_csv(spark, scratch).count() == 0


def test_a_plain_session_needs_no_checkpoint_folder(sf001):
    code = (
        "from ledgerlens.session import local_session; from ledgerlens.plans import features;"
        f"assert features.customer_frequency(local_session(), {sf001!r}).count()"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300)


def test_feature_csv_round_trip(spark, sf01, scratch):
    feats = jobs.feature_table(spark, sf01)
    write_features(feats, os.path.join(scratch, "f"))
    back = read_features(spark, os.path.join(scratch, "f")).select(*FEATURE_COLUMNS)
    assert_same_rows(back.toPandas(), feats.toPandas(), rel=0, abs_=0)


def test_export_files_one_per_export_in_row_order(spark, sf01, scratch):
    out = os.path.join(scratch, "exports")
    back = report_jobs.export_predictions_csv(spark, sf01, out)
    src = report_jobs.exports(spark, sf01)
    assert_same_rows(back.toPandas(), src.select(*back.columns).toPandas())
    folders = glob.glob(os.path.join(out, "export_id=*"))
    assert len(folders) == src.select("export_id").distinct().count()
    for folder in folders[:3]:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0].startswith("row_no,customer_id,recency_days") and lines[0].endswith("predicted_clv")
        numbers = [int(line.split(",")[0]) for line in lines[1:]]
        assert numbers == sorted(numbers)


def test_bad_invoice_date_fails_the_job(spark):
    rows = [("1001", 2, "1/10/2011 10:00", 5.0, 1), ("1002", 1, "2011-01-10 10:00", 5.0, 1)]
    with pytest.raises(Exception, match="(?i)parse"):
        cleaning.clean_transactions(ledger_df(spark, rows)).collect()
    with pytest.raises(Exception, match="(?i)parse"):
        feats_of(spark, rows).collect()


def test_null_date_and_odd_invoice_prefixes_are_kept(spark):
    rows = [("c1001", 2, None, 5.0, 1), ("A1002", 1, "1/10/2011 10:00", 5.0, 1), ("1003", 1, "2/10/2011 10:00", 5.0, 1)]
    clean = cleaning.clean_transactions(ledger_df(spark, rows)).collect()
    assert sorted(r.invoice_no for r in clean) == ["1003", "A1002", "c1001"]
    assert [r.ts for r in clean if r.invoice_no == "c1001"] == [None]
    feat = feats_of(spark, rows).first()
    assert feat.frequency == 2 and feat.monetary == 10.0


def test_everyone_repeats_gives_null_heuristic(spark):
    rows = [("1", 1, "1/10/2011 10:00", 5.0, 1), ("2", 1, "2/10/2011 10:00", 5.0, 1),
            ("3", 1, "1/11/2011 10:00", 5.0, 2), ("4", 1, "3/10/2011 10:00", 5.0, 2)]
    assert all(r.heuristic_clv is None for r in feats_of(spark, rows).collect())


def test_no_calibration_line_gives_empty_table(spark):
    rows = [("1", 1, "7/10/2011 10:00", 5.0, 1)]
    assert feats_of(spark, rows).count() == 0


def test_first_purchase_near_latest_gives_zero_projection(spark):
    rows = [("1", 1, "5/10/2011 10:00", 5.0, 1), ("2", 1, "5/10/2011 20:00", 5.0, 2), ("3", 1, "5/11/2011 09:00", 5.0, 3)]
    r = {x.customer_id: x for x in feats_of(spark, rows).collect()}[3]
    assert r.customer_age_days == 0 and r.order_per_day == 0.0 and r.projected_clv == 0.0


def test_tie_at_rank_ten_goes_to_lower_id(spark):
    df = spark.createDataFrame([(i, 1.0 if i > 2 else 5.0) for i in range(1, 20)], "customer_id long, projected_clv double")
    got = top_k(df, [F.col("projected_clv").desc(), F.col("customer_id").asc()], 10).collect()
    assert [r.customer_id for r in got] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_schema_is_declared(spark, sf01):
    raw = jobs.raw_lines(spark, sf01)
    assert [f.name for f in raw.schema.fields] == [f.name for f in INVOICE_LINES_SCHEMA.fields]


def test_composable_operators(spark):
    from ledgerlens.operators.features import attach_holdout_label, enrich_customers, fill_inactive, with_globals

    feat = spark.createDataFrame([(1, None, None), (2, 3, 4.0)], "customer_id long, recent_frequency long, recent_monetary double")
    filled = {r.customer_id: (r.recent_frequency, r.recent_monetary) for r in fill_inactive(feat).collect()}
    assert filled == {1: (0, 0.0), 2: (3, 4.0)}
    labels = spark.createDataFrame([(2, 9.0)], "customer_id long, holdout_value double")
    assert attach_holdout_label(feat, labels).count() == 1
    assert {r.customer_id: r.holdout_value for r in attach_holdout_label(feat, labels, "left").collect()} == {1: 0.0, 2: 9.0}
    extra = spark.createDataFrame([(1, "a")], "customer_id long, tag string")
    assert enrich_customers(feat, extra).where("tag is null").count() == 1
    one = spark.createDataFrame([(7.5, 3)], "g double, h int")
    rows = with_globals(feat, one).collect()
    assert all(r.g == 7.5 and r.h == 3 for r in rows) and len(rows) == 2


def test_train_value_model_keeps_requested(spark, sf01):
    from ledgerlens.plans.models import train_value_model

    feats = jobs.feature_table(spark, sf01)
    model, metrics = train_value_model(feats, keep="best", trees=10)
    assert {r.model for r in metrics.collect()} == {"linear", "ridge", "forest"}
    assert model.stages[-1] is not None
