"""Model jobs: splits, scaling, fits, metrics, diagnostics, model selection and saving.

Training customers are the feature-table customers whose seeded md5 bucket
is 20 or above; the rest are test customers.  The deployed model is least
squares with intercept of ``projected_clv`` on the eight model inputs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import modeling as M
from ledgerlens.operators import forests, reports
from ledgerlens.operators.features import holdout_training_set
from ledgerlens.operators.forests import Forest
from ledgerlens.plans.features import feature_table, invoice_totals
from ledgerlens.schema import MODEL_INPUTS
from ledgerlens.session import materialize, run_dir
from ledgerlens.sources.model_store import save_model

PROJECTION_INPUTS, PROJECTION_LABEL = M.PRESETS["projection"]


def split_features(spark: SparkSession, tables_dir: str, feats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows with the inputs and label of the projection model, from ``feats`` or the raw lines."""
    if feats is None:
        feats = materialize(feature_table(spark, tables_dir, columns=("customer_id", *PROJECTION_INPUTS, PROJECTION_LABEL)), "model_rows")
    return M.train_test_split(feats)


def deployed_model(spark: SparkSession, tables_dir: str, feats: DataFrame | None = None) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The deployed linear model fitted on training customers, with the train and test rows."""
    train, test = split_features(spark, tables_dir, feats)
    return M.fit_linear(train, PROJECTION_INPUTS, PROJECTION_LABEL), train, test


def train_test_split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature-table customer with its side of the seeded 80/20 split."""
    return M.with_split(feature_table(spark, tables_dir)).select("customer_id", "split")


def impute_mean_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean purchase gap per customer, missing values replaced by the mean over all customers."""
    feats = feature_table(spark, tables_dir).select("customer_id", "avg_days_between_orders")
    return M.impute_mean(feats, ["avg_days_between_orders"])


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight model inputs scaled by training means and population deviations, for every customer."""
    feats = M.with_split(feature_table(spark, tables_dir)).select("customer_id", "split", *MODEL_INPUTS)
    scaled = M.standardize(feats, list(MODEL_INPUTS), fit_on=feats.where(F.col("split") == "train"))
    return scaled.select("customer_id", "split", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])


def fit_linear_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed coefficients of the deployed least-squares model, largest first."""
    model, _, _ = deployed_model(spark, tables_dir)
    return M.linear_coefficients(model)


def fit_ridge_clv(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Coefficients of the ridge model on the standardized scale."""
    train, _ = split_features(spark, tables_dir)
    model = M.fit_ridge(train, PROJECTION_INPUTS, PROJECTION_LABEL, alpha)
    return M.standardized_coefficients(model, train)


def fit_forest_clv(spark: SparkSession, tables_dir: str, **forest) -> DataFrame:
    """Impurity feature importances of a forest of projected value, with its test metrics.

    ``forest`` holds settings of ``forests.fit_forest``.
    """
    train, test = split_features(spark, tables_dir)
    model = forests.fit_forest(train, PROJECTION_INPUTS, PROJECTION_LABEL, **forest)
    metrics = M.regression_metrics(M.predict(model, test), PROJECTION_LABEL).first()
    return M.feature_importances(model).select(
        "feature", "importance", F.lit(metrics["r2"]).alias("test_r2"), F.lit(metrics["mse"]).alias("test_mse")
    )


def tune_clv_forest(spark: SparkSession, tables_dir: str, **grid) -> DataFrame:
    """Three-fold grid search over trees, depth, leaf size and split size, scored by R^2.

    One row per candidate with its mean fold R^2; the best candidate is
    refitted on all training customers and its test metrics are attached to
    its row.  ``grid`` replaces the candidates of ``forests.tune_forest``.
    """
    train, test = split_features(spark, tables_dir)
    best, results = forests.tune_forest(train, PROJECTION_INPUTS, PROJECTION_LABEL, **grid)
    metrics = M.regression_metrics(M.predict(best, test), PROJECTION_LABEL).first()
    tested = {name: F.when(F.col("best"), F.lit(metrics[name])).alias(f"test_{name}") for name in ("r2", "mse")}
    return results.select("*", *tested.values())


def _metrics_row(model_name: str, model: PipelineModel | Forest, test: DataFrame, label: str, n_train: int) -> DataFrame:
    m = M.regression_metrics(M.predict(model, test), label)
    return m.select(
        F.lit(model_name).alias("model"),
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "r2",
        "mse",
    )


def linear_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R^2 and mean squared error of the deployed model on test customers."""
    model, _, test = deployed_model(spark, tables_dir)
    m = M.regression_metrics(M.predict(model, test), PROJECTION_LABEL)
    return m.select(F.col("n").alias("n_test"), "mse", "r2")


def compare_models(
    train: DataFrame, test: DataFrame, features=PROJECTION_INPUTS, label: str = PROJECTION_LABEL, **forest
) -> tuple[dict[str, PipelineModel | Forest], DataFrame]:
    """Fit linear, ridge and forest on one split; one metrics row per model.

    ``forest`` holds settings of ``forests.fit_forest``.
    """
    n_train = train.count()
    models = {
        "linear": M.fit_linear(train, features, label),
        "ridge": M.fit_ridge(train, features, label),
        "forest": forests.fit_forest(train, features, label, **forest),
    }
    rows = [_metrics_row(name, model, test, label, n_train) for name, model in models.items()]
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    return models, table


def best_model(metrics: DataFrame) -> str:
    """The name of the model with the highest test R^2; ties go to the simpler one."""
    simplest_first = F.array_position(F.array(*map(F.lit, ("linear", "ridge", "forest"))), F.col("model"))
    return metrics.orderBy(F.desc_nulls_last("r2"), simplest_first).first()["model"]


def train_value_model(
    feat: DataFrame, preset: str = "projection", keep: str = "linear", **forest
) -> tuple[PipelineModel | Forest, DataFrame]:
    """Split a feature table, compare linear, ridge and forest, and return the kept model with the metrics.

    ``keep='linear'`` keeps least squares whatever the metrics say;
    ``'best'`` keeps the model with the highest test R^2.  Presets that
    include the mean gap impute it with the training mean first.
    """
    inputs, label = M.PRESETS[preset]
    train, test = M.train_test_split(feat.where(F.col(label).isNotNull()))
    if "avg_days_between_orders" in inputs:
        test = M.impute_mean(test, ["avg_days_between_orders"], fit_on=train)
        train = M.impute_mean(train, ["avg_days_between_orders"])
    models, metrics = compare_models(train, test, inputs, label, **forest)
    if keep == "linear":
        return models["linear"], metrics
    if keep != "best":
        raise ValueError("keep must be 'linear' or 'best'")
    return models[best_model(metrics)], metrics


def train_clv_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None, **forest) -> DataFrame:
    """Fit the three models of projected value, report test metrics and save the linear model.

    The metrics table is written next to the saved model and returned as read back.
    """
    model_dir = model_dir or run_dir(spark, "clv_model")
    train, test = split_features(spark, tables_dir)
    models, metrics = compare_models(train, test, **forest)
    save_model(models["linear"], f"{model_dir}/model")
    metrics.write.parquet(f"{model_dir}/metrics")
    return spark.read.parquet(f"{model_dir}/metrics").select("model", "n_train", "n_test", "r2", "mse")


def select_best_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None, **forest) -> DataFrame:
    """Fit the three models on one split and keep the one with the highest test R^2 (ties: simpler model)."""
    model_dir = model_dir or run_dir(spark, "best_model")
    train, test = split_features(spark, tables_dir)
    models, metrics = compare_models(train, test, **forest)
    metrics = materialize(metrics, "model_metrics")
    best = best_model(metrics)
    save_model(models[best], f"{model_dir}/model")
    return metrics.select("*", (F.col("model") == best).alias("selected"))


def _imputed_split(feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows with missing mean gaps replaced by the training mean."""
    train, test = M.train_test_split(feats)
    gap = ["avg_days_between_orders"]
    return M.impute_mean(train, gap), M.impute_mean(test, gap, fit_on=train)


def heuristic_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows for models of the heuristic value."""
    return _imputed_split(materialize(feature_table(spark, tables_dir).where(F.col("heuristic_clv").isNotNull()), "heuristic_rows"))


def holdout_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows for models of observed later spend."""
    return _imputed_split(materialize(holdout_training_set(invoice_totals(spark, tables_dir), how="inner"), "holdout_rows"))


def train_heuristic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of the heuristic value on the other ten features, gaps imputed by the training mean."""
    inputs, label = M.PRESETS["heuristic"]
    train, test = heuristic_split(spark, tables_dir)
    m = M.regression_metrics(M.predict(M.fit_linear(train, inputs, label), test), label)
    return m.select(F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mse", "r2")


def fit_holdout_value_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of observed later spend on the six forecasting features, with test R^2 and MSE."""
    inputs, label = M.PRESETS["holdout"]
    train, test = holdout_split(spark, tables_dir)
    model = M.fit_linear(train, inputs, label)
    m = M.regression_metrics(M.predict(model, test), label).first()
    lr = model.stages[-1]
    rows = [(n, float(v)) for n, v in zip(inputs, lr.coefficients.toArray())]
    rows += [("intercept", float(lr.intercept)), ("test_r2", m["r2"]), ("test_mse", m["mse"])]
    return spark.createDataFrame(rows, "term string, value double")


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected value and the deployed model's prediction for each test customer."""
    model, _, test = deployed_model(spark, tables_dir)
    return reports.actual_vs_predicted(M.predict(model, test), PROJECTION_LABEL)


def residual_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the deployed model's test residuals."""
    resid = actual_vs_predicted(spark, tables_dir)
    return reports.equal_width_histogram(resid, "residual", bins=bins, lo_col="lo", hi_col="hi")


def model_report(model: PipelineModel | Forest, train: DataFrame, test: DataFrame, label: str, out_dir: str, bins: int = 30) -> DataFrame:
    """(part, name, value) rows on a fitted model: test metrics, residuals, and every importance or coefficient.

    Label and prediction of every test row, and a histogram of the residuals,
    are written to ``out_dir``.
    """
    spark = train.sparkSession
    scored = M.predict(model, test)
    reports.actual_vs_predicted(scored, label).write.parquet(f"{out_dir}/predictions")
    judged = spark.read.parquet(f"{out_dir}/predictions")
    reports.equal_width_histogram(judged, "residual", bins=bins).write.parquet(f"{out_dir}/residual_histogram")

    metrics = M.regression_metrics(judged, "actual", "predicted").first()
    r = F.col("residual")
    residual = judged.agg(F.avg(r).alias("mean"), F.stddev_pop(r).alias("std"), F.min(r).alias("min"), F.max(r).alias("max")).first()
    rows = [("metric", name, value) for name, value in (("n_train", train.count()), ("n_test", metrics["n"]), ("r2", metrics["r2"]), ("mse", metrics["mse"]))]
    rows += [("residual", name, value) for name, value in residual.asDict().items()]
    if isinstance(model, Forest):
        rows += [("importance", name, value) for name, value in zip(model.inputs, model.importances())]
    else:
        fitted = model.stages[-1]
        rows += [("coefficient", name, value) for name, value in zip(M.model_inputs(model), fitted.coefficients.toArray())]
        rows.append(("coefficient", "intercept", fitted.intercept))
    return spark.createDataFrame([(part, name, None if value is None else float(value)) for part, name, value in rows], "part string, name string, value double")


def forest_diagnostics_report(spark: SparkSession, tables_dir: str, trees: int = 100, out_dir: str | None = None) -> DataFrame:
    """Test metrics, residuals and every importance of a forest of the heuristic value; no rows without a label."""
    inputs, label = M.PRESETS["heuristic"]
    train, test = heuristic_split(spark, tables_dir)
    if train.isEmpty():
        return spark.createDataFrame([], "part string, name string, value double")
    return model_report(forests.fit_forest(train, inputs, label, trees=trees), train, test, label, out_dir or run_dir(spark, "forest_report"))


def select_clv_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **grid) -> DataFrame:
    """Model selection on the heuristic label: least squares against a forest tuned by cross-validation.

    For each model the rows of :func:`model_report`, and for the forest the settings chosen.  ``grid`` replaces the
    candidates of ``forests.tune_forest``.
    """
    out_dir = out_dir or run_dir(spark, "model_selection")
    inputs, label = M.PRESETS["heuristic"]
    train, test = heuristic_split(spark, tables_dir)
    linear = M.fit_linear(train, inputs, label)
    forest, candidates = forests.tune_forest(train, inputs, label, **grid)
    best = candidates.where("best").select("trees", "max_depth", "min_leaf", "min_split").first().asDict()
    chosen = spark.createDataFrame([("setting", name, float(value)) for name, value in best.items()], "part string, name string, value double")
    found = {
        "linear": model_report(linear, train, test, label, f"{out_dir}/linear"),
        "tuned_forest": model_report(forest, train, test, label, f"{out_dir}/tuned_forest").union(chosen),
    }
    one, other = (rows.select(F.lit(name).alias("model"), "*") for name, rows in found.items())
    return one.union(other)
