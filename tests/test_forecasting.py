"""Forecast, backtest, band and drift jobs against NumPy, pandas and the feature table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features
from ledgerlens.operators.ranking import number_in_order
from ledgerlens.plans import features as jobs
from ledgerlens.plans import forecasting, models, scoring, segments
from ledgerlens.schema import INVOICE_LINES_SCHEMA, MODEL_INPUTS


def test_number_in_order_is_the_place_in_a_full_sort(spark):
    df = spark.range(5000).select("id", (F.col("id") * 7919 % 97).alias("v")).repartition(7)
    got = number_in_order(df, [F.col("v").desc(), F.col("id").asc()]).toPandas().sort_values("position")
    want = df.toPandas().sort_values(["v", "id"], ascending=[False, True])
    assert got["position"].tolist() == list(range(5000)) and got["id"].tolist() == want["id"].tolist()


def test_value_bands_match_a_full_sort(spark, sf01):
    feats = jobs.customer_feature_table(spark, sf01).toPandas().sort_values(["projected_clv", "customer_id"], ascending=[False, True])
    got = segments.customer_value_segments(spark, sf01).toPandas().sort_values("band")
    for row, part in zip(got.itertuples(), (feats.iloc[part] for part in np.array_split(np.arange(len(feats)), 5)), strict=True):
        assert row.customers == len(part) and row.spend == pytest.approx(part["monetary"].sum())
        assert row.mean_recency_days == pytest.approx(part["recency_days"].mean())
        assert (row.min_projected_clv, row.max_projected_clv) == pytest.approx((part["projected_clv"].min(), part["projected_clv"].max()))


def test_backtest_projects_like_the_feature_table_at_each_cutoff(spark, sf01):
    got = forecasting.projection_backtest(spark, sf01).toPandas().set_index("cutoff")
    assert got.index.is_unique and len(got) > 3
    lines = jobs.compact(spark, sf01).toPandas()
    for cutoff in (min(got.index), max(got.index)):
        feats = jobs.feature_table(spark, sf01, str(cutoff), history="calibration").toPandas()
        start = np.datetime64(cutoff)
        later = lines[(lines["ts"] >= start) & (lines["ts"] < start + np.timedelta64(90, "D"))]
        spend = later.groupby("customer_id")["spend"].sum().astype(float).reindex(feats["customer_id"]).fillna(0).to_numpy()
        row = got.loc[cutoff]
        assert row["customers"] == len(feats)
        assert row["projected_value"] == pytest.approx(feats["projected_clv"].sum())
        assert row["actual_value"] == pytest.approx(spend.sum())
        assert row["mean_abs_error"] == pytest.approx(np.abs(feats["projected_clv"] - spend).mean())


def test_forecast_matches_numpy_least_squares(spark, sf01):
    totals = jobs.invoice_totals(spark, sf01)
    of = lambda until: features.customer_features(totals, until, history="calibration").toPandas()
    known, now = of("2011-06-01"), of("2012-06-01")
    later = totals.where("ts >= '2011-06-01' and ts < '2011-08-30'").groupBy("customer_id").agg(F.sum("spend").cast("double").alias("y")).toPandas()
    y = later.set_index("customer_id")["y"].reindex(known["customer_id"]).fillna(0).to_numpy()
    rows = lambda feats: np.column_stack([feats[list(MODEL_INPUTS)].to_numpy(float), np.ones(len(feats))])
    weights = np.linalg.lstsq(rows(known), y, rcond=None)[0]
    want = dict(zip(now["customer_id"], rows(now) @ weights))
    got = {r.customer_id: r.forecast_value for r in forecasting.forecast_next_90_days(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert np.allclose([got[c] for c in want], list(want.values()), rtol=1e-5, atol=1e-3)


def test_holdout_metrics_agree_with_the_linear_fit(spark, sf01):
    got = {r.model: r for r in forecasting.holdout_forecast_metrics(spark, sf01).collect()}
    linear = {r.term: r.value for r in models.fit_holdout_value_linear(spark, sf01).collect()}
    assert set(got) == {"linear", "ridge", "forest"} and len({(r.n_train, r.n_test) for r in got.values()}) == 1
    assert (got["linear"].r2, got["linear"].mse) == pytest.approx((linear["test_r2"], linear["test_mse"]))
    spread = {round(r.mse / (1 - r.r2)) for r in got.values()}
    assert max(spread) == pytest.approx(min(spread))


def test_forest_report_adds_up(spark, sf01):
    got = {(r.part, r.name): r.value for r in models.forest_diagnostics_report(spark, sf01, trees=10).collect()}
    importances = [value for (part, _), value in got.items() if part == "importance"]
    assert len(importances) == 10 and min(importances) >= 0 and sum(importances) == pytest.approx(1)
    assert got["metric", "mse"] == pytest.approx(got["residual", "mean"] ** 2 + got["residual", "std"] ** 2)
    assert got["metric", "r2"] > 0


def test_drift_matches_pandas(spark, sf01):
    got = segments.feature_drift_by_upload(spark, sf01).toPandas().set_index(["upload_id", "feature"])
    rows = scoring.parse_feature_uploads(spark, sf01).toPandas()
    train, _ = models.split_features(spark, sf01)
    train = train.toPandas()
    assert len(got) == 8 * scoring.validate_feature_uploads(spark, sf01).where("accepted").count()
    for name in MODEL_INPUTS:
        known = train[name].astype(float)
        for upload, values in rows.groupby("upload_id")[name]:
            values, row = values.dropna().astype(float), got.loc[upload, name]
            assert row["filled_rows"] == len(values)
            assert row["shift"] == pytest.approx((values.mean() - known.mean()) / known.std(ddof=0))
            assert row["share_outside"] == pytest.approx(((values < known.min()) | (values > known.max())).mean())


def test_bad_date_text_fails_on_dropped_lines_too(spark):
    # Made-up guest line with a date in another format.
    row = ("T1", "X", None, 1, "2011-01-05", 1.0, None, None, None)
    raw = spark.createDataFrame([row], INVOICE_LINES_SCHEMA)
    for job in (cleaning.clean_transactions, features.compact_raw_lines):
        with pytest.raises(Exception, match="parse"):
            job(raw).collect()
        undated = raw.withColumn("invoice_date", F.lit(None).cast("string"))
        assert job(undated).count() == 0


def test_import_keeps_text_and_rejects_bad_numbers(spark, scratch):
    # Made-up lines: columns out of order, a line break, doubled quotes, white space, a backslash and the word NA.
    head = "StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    with open(f"{scratch}/shop.csv", "w", encoding="utf-8") as out:
        out.write(head + 'S1,T1,"two\nlines, ""quoted"" ",3,1/2/2011 8:05,0.125,77.0,NA\nS\\2,T2,, -1,,2,,\n')
    got = [tuple(r) for r in jobs.import_invoices(spark, f"{scratch}/shop.csv").orderBy("invoice_no").collect()]
    assert got[0] == ("T1", "S1", 'two\nlines, "quoted" ', 3, "1/2/2011 8:05", 0.125, 77, "NA")
    assert got[1] == ("T2", "S\\2", None, -1, None, 2.0, None, None)
    # Made-up numbers: a word, a blank, and texts that a plain cast would take.
    for k, bad in enumerate(["three,,1", '" ",,1', "1,,2.5f", "1,,NaN", "1.5,,1"]):
        with open(f"{scratch}/bad{k}.csv", "w", encoding="utf-8") as out:
            out.write(head + f"S1,T1,,{bad},,\n")
        with pytest.raises(Exception, match="not a value of type"):
            jobs.import_invoices(spark, f"{scratch}/bad{k}.csv")
    with open(f"{scratch}/short.csv", "w", encoding="utf-8") as out:
        out.write(head.replace("Quantity", "Amount"))
    with pytest.raises(ValueError, match="quantity"):
        jobs.import_invoices(spark, f"{scratch}/short.csv")


def test_rescoring_matches_columns_by_name_and_rejects_incomplete_files(spark, sf01, scratch):
    import os

    columns = [*MODEL_INPUTS, "predicted_clv"]
    files = {1: columns, 2: columns[::-1], 3: columns[1:]}
    value = {name: k + 1 for k, name in enumerate(columns)}
    for number, names in files.items():
        os.makedirs(f"{scratch}/files/export_id={number}")
        with open(f"{scratch}/files/export_id={number}/part.csv", "w") as out:
            out.write(",".join(names) + "\n" + ",".join(str(value[name]) for name in names) + "\n")
    model, _, _ = models.deployed_model(spark, sf01)
    got = {r.export_id: r[1:] for r in scoring.rescore_files(model, f"{scratch}/files", scratch).collect()}
    assert set(got) == {1, 2} and got[1] == got[2] and got[1][0] == 1 and got[1][1] == 9.0
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r.export_id, r.missing) for r in rejected] == [(3, ["recency_days"])]


def test_churn_risk_matches_newton_steps(spark, sf01):
    totals = jobs.invoice_totals(spark, sf01)
    of = lambda until: features.customer_features(totals, until, history="calibration").toPandas()
    known, now = of("2011-06-01"), of("2012-06-01")
    buyers = {row[0] for row in totals.where("ts >= '2011-06-01' and ts < '2011-08-30'").select("customer_id").distinct().collect()}
    x, y = known[list(MODEL_INPUTS)].to_numpy(float), known["customer_id"].isin(buyers).to_numpy(float)
    mean, deviation = x.mean(0), x.std(0)
    scaled = lambda rows: np.column_stack([np.ones(len(rows)), (rows - mean) / deviation])
    z, w, penalty = scaled(x), np.zeros(len(MODEL_INPUTS) + 1), np.diag([0.0] + [1.0] * len(MODEL_INPUTS))
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + penalty, z.T @ (p - y) + penalty @ w)
    want = dict(zip(now["customer_id"], 1 / (1 + np.exp(-scaled(now[list(MODEL_INPUTS)].to_numpy(float)) @ w)), strict=True))
    got = forecasting.churn_risk(spark, sf01).toPandas()
    assert dict(zip(got["customer_id"], got["buy_probability"], strict=True)) == pytest.approx(want, abs=1e-5)
