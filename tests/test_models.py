"""Model fits against closed-form NumPy solutions, and invariants of the open-ended fits."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import forests
from ledgerlens.operators import modeling as M
from ledgerlens.plans import models as jobs
from ledgerlens.plans.features import feature_table
from ledgerlens.schema import MODEL_INPUTS
from ledgerlens.sources.model_store import load_model


@pytest.fixture(scope="module")
def split(spark, sf01):
    feats = M.with_split(feature_table(spark, sf01)).toPandas()
    return feats[feats.split == "train"], feats[feats.split == "test"]


def _design(df, cols):
    return df[list(cols)].to_numpy(dtype=float)


def test_split_is_repeatable_and_complete(spark, sf01):
    a = {r.customer_id: r.split for r in jobs.train_test_split_customers(spark, sf01).collect()}
    b = {r.customer_id: r.split for r in jobs.train_test_split_customers(spark, sf01).collect()}
    assert a == b
    assert set(a.values()) == {"train", "test"}
    assert 0.1 < sum(v == "test" for v in a.values()) / len(a) < 0.3


def test_linear_predictions_match_least_squares(spark, sf01, split):
    train, test = split
    X = np.c_[_design(train, MODEL_INPUTS), np.ones(len(train))]
    sol, *_ = np.linalg.lstsq(X, train.projected_clv.to_numpy(), rcond=None)
    model, _, _ = jobs.deployed_model(spark, sf01)
    got = M.predict(model, spark.createDataFrame(test)).select("customer_id", "prediction").toPandas()
    want = np.c_[_design(test, MODEL_INPUTS), np.ones(len(test))] @ sol
    merged = test[["customer_id"]].assign(want=want).merge(got, on="customer_id")
    scale = np.abs(merged.want).max()
    assert np.allclose(merged.prediction, merged.want, rtol=1e-6, atol=1e-6 * scale)


def test_ridge_matches_closed_form(spark, sf01, split):
    train, _ = split
    X = _design(train, MODEL_INPUTS)
    y = train.projected_clv.to_numpy()
    mu, sd = X.mean(0), X.std(0)
    Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1), 0.0)
    w = np.linalg.solve(Z.T @ Z + np.eye(Z.shape[1]), Z.T @ (y - y.mean()))
    got = {r.term: r.coefficient for r in jobs.fit_ridge_clv(spark, sf01).collect()}
    for name, value in zip(MODEL_INPUTS, w):
        assert got[name] == pytest.approx(value, rel=1e-6, abs=1e-6 * np.abs(w).max())
    assert got["intercept"] == pytest.approx(y.mean(), rel=1e-9)


def test_standardize_uses_training_statistics(spark, sf01, split):
    train, _ = split
    got = jobs.standardize_features(spark, sf01).toPandas()
    tr = got[got.split == "train"]
    for c in MODEL_INPUTS:
        if train[c].std(ddof=0) > 0:
            assert tr[c].mean() == pytest.approx(0.0, abs=1e-9)
            assert tr[c].std(ddof=0) == pytest.approx(1.0, rel=1e-9)


def test_metrics_edge_cases(spark):
    df = spark.createDataFrame(pd.DataFrame({"y": [2.0, 2.0], "prediction": [2.0, 2.0]}))
    assert M.regression_metrics(df, "y").first()["r2"] == 1.0
    df = spark.createDataFrame(pd.DataFrame({"y": [2.0, 2.0], "prediction": [1.0, 2.0]}))
    assert M.regression_metrics(df, "y").first()["r2"] == 0.0
    df = spark.createDataFrame(pd.DataFrame({"y": [1.0, 2.0, 3.0], "prediction": [1.0, 2.0, 4.0]}))
    r = M.regression_metrics(df, "y").first()
    assert r["mse"] == pytest.approx(1 / 3)
    assert r["r2"] == pytest.approx(1 - (1 / 3) / np.var([1, 2, 3]))


def test_heuristic_label_is_fit_exactly(spark, sf01):
    r = jobs.train_heuristic_model(spark, sf01).first()
    assert r["r2"] == pytest.approx(1.0, abs=1e-6)


def test_forest_invariants(spark, sf01, split):
    train, test = split
    model = forests.fit_forest(spark.createDataFrame(train), MODEL_INPUTS, "projected_clv", trees=20, max_depth=8)
    imp = M.feature_importances(model).toPandas()
    assert imp.importance.sum() == pytest.approx(1.0)
    scored = M.predict(model, spark.createDataFrame(test))
    assert M.regression_metrics(scored, "projected_clv").first()["r2"] > 0


def test_tuning_picks_best_candidate(spark, sf01, split):
    train, _ = split
    best, results = forests.tune_forest(
        spark.createDataFrame(train), MODEL_INPUTS, "projected_clv", trees=(5, 10), depths=(3,), min_leaves=(1,), min_splits=(2,)
    )
    rows = results.collect()
    assert len(rows) == 2
    top = max(rows, key=lambda r: r.mean_cv_r2)
    assert top.best and sum(best.groups) == top.trees


def test_coefficients_are_ordered(spark, sf01):
    coefs = [r.coefficient for r in jobs.fit_linear_clv(spark, sf01).collect()]
    assert coefs == sorted(coefs, reverse=True)
    assert len(coefs) == len(MODEL_INPUTS) + 1


def _least_squares(train, test, cols, label):
    """Coefficients with the intercept last, and R^2 on the test rows."""
    weights = np.linalg.lstsq(np.c_[_design(train, cols), np.ones(len(train))], train[label].to_numpy(float), rcond=None)[0]
    actual, found = test[label].to_numpy(float), np.c_[_design(test, cols), np.ones(len(test))] @ weights
    return weights, 1 - ((actual - found) ** 2).mean() / actual.var()


def test_holdout_coefficients_match_least_squares(spark, sf01):
    inputs, label = M.PRESETS["holdout"]
    train, test = (rows.toPandas() for rows in jobs.holdout_split(spark, sf01))
    weights, r2 = _least_squares(train, test, inputs, label)
    terms = {r.term: r.value for r in jobs.fit_holdout_value_linear(spark, sf01).collect()}
    assert [terms[name] for name in (*inputs, "intercept")] == pytest.approx(list(weights), rel=1e-5, abs=1e-6)
    assert terms["test_r2"] == pytest.approx(r2, rel=1e-6)


def test_training_saves_the_linear_model(spark, sf01, split, scratch):
    train, test = split
    rows = {r.model: r for r in jobs.train_clv_model(spark, sf01, f"{scratch}/clv", trees=5, max_depth=4).collect()}
    assert set(rows) == {"linear", "ridge", "forest"}
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(len(train), len(test))}
    r2 = _least_squares(train, test, MODEL_INPUTS, "projected_clv")[1]
    assert rows["linear"].r2 == pytest.approx(r2, rel=1e-6)
    saved = M.predict(load_model(f"{scratch}/clv/model")[0], spark.createDataFrame(test))
    assert M.regression_metrics(saved, "projected_clv").first()["r2"] == pytest.approx(r2, rel=1e-6)


def test_the_best_model_is_saved(spark, sf01, split, scratch):
    rows = jobs.select_best_model(spark, sf01, f"{scratch}/best", trees=5, max_depth=4).collect()
    (best,) = [r for r in rows if r.selected]
    assert best.r2 == max(r.r2 for r in rows)
    saved = M.predict(load_model(f"{scratch}/best/model")[0], spark.createDataFrame(split[1]))
    assert M.regression_metrics(saved, "projected_clv").first()["r2"] == pytest.approx(best.r2)


def test_equal_models_leave_the_simpler_one(spark):
    metrics = spark.createDataFrame([("forest", 0.5), ("ridge", 0.5), ("linear", None)], "model string, r2 double")
    assert jobs.best_model(metrics) == "ridge"


def test_model_selection_reports_both_models(spark, sf01):
    report = jobs.select_clv_model(spark, sf01, trees=(4, 8), depths=(4,), min_leaves=(1,))
    got = {(r.model, r.part, r.name): r.value for r in report.collect()}
    importances = [value for (_, part, _), value in got.items() if part == "importance"]
    assert len(importances) == 10 and sum(importances) == pytest.approx(1)
    assert sum(part == "coefficient" for _, part, _ in got) == 11
    assert got["linear", "metric", "r2"] == pytest.approx(1.0, abs=1e-6)
    assert got["tuned_forest", "setting", "trees"] in (4, 8)


def test_residual_histogram_counts_test_customers(spark, sf01):
    hist = jobs.residual_histogram(spark, sf01).collect()
    n_test = jobs.linear_test_metrics(spark, sf01).first()["n_test"]
    assert len(hist) == 30 and sum(r["count"] for r in hist) == n_test
    assert sorted(r.bin for r in hist) == list(range(1, 31))


def test_actual_vs_predicted_range(spark, sf01):
    rows = jobs.actual_vs_predicted(spark, sf01).collect()
    lo = min(r.actual for r in rows)
    assert all(r.label_min == lo for r in rows)
    assert all(r.residual == pytest.approx(r.actual - r.predicted) for r in rows)


def test_heuristic_rows_are_worked_out_once(spark, sf001):
    """Fits, metrics and counts read the rows again, but not the invoice lines."""
    for rows in jobs.heuristic_split(spark, sf001):
        assert rows.inputFiles() and all("heuristic_rows" in path for path in rows.inputFiles())


def test_models_are_judged_once(spark, sf001):
    """Choosing the best model and returning the metrics apply each model to the test rows once."""
    found = jobs.select_best_model(spark, sf001, trees=2, max_depth=3)
    assert found.inputFiles() and all("model_metrics" in path for path in found.inputFiles())
    assert found.where("selected").count() == 1
