"""Model training, evaluation and diagnostics with MLlib.

Linear fits are MLlib pipelines (a ``VectorAssembler`` in front of the estimator),
so the fitted ``PipelineModel`` carries its ordered input names and can be
saved, reloaded and applied to batch or streaming DataFrames.  Forests are fitted
in ``forests``; the functions here take either.  Training
statistics (means, deviations, counts) are one-row aggregates; no training
table is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import split_label
from ledgerlens.schema import MODEL_INPUTS

if TYPE_CHECKING:
    from ledgerlens.operators.forests import Forest

FEATURES_COL = "features"
PREDICTION_COL = "prediction"

# Input and label presets: the deployed projection model, the forecasting
# model of observed later spend, and the notebook's heuristic-value model.
PRESETS = {
    "projection": (MODEL_INPUTS, "projected_clv"),
    "holdout": (
        ("recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days", "avg_days_between_orders"),
        "holdout_value",
    ),
    "heuristic": (
        (
            "recency_days",
            "frequency",
            "monetary",
            "avg_order_value",
            "customer_age_days",
            "avg_days_between_orders",
            "recent_frequency",
            "recent_monetary",
            "order_per_day",
            "projected_clv",
        ),
        "heuristic_clv",
    ),
}

def with_split(df: DataFrame, key: str = "customer_id", seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Add ``split`` ('train' or 'test'), a pure function of seed and key."""
    return df.withColumn("split", split_label(key, seed, test_percent))


def train_test_split(
    df: DataFrame, key: str = "customer_id", seed: int = 42, test_percent: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Seeded, repeatable, unstratified split into (train, test)."""
    s = with_split(df, key, seed, test_percent)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def model_frame(df: DataFrame, features: Sequence[str], label: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The ordered inputs (as doubles), the label and any kept columns."""
    cols = [*keep, *[F.col(c).cast("double").alias(c) for c in features]]
    if label is not None:
        cols.append(F.col(label).cast("double").alias(label))
    return df.select(*cols)


def column_means(df: DataFrame, cols: Sequence[str]) -> Column:
    """Scalar struct of the means of ``cols`` over ``df``."""
    return df.agg(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace nulls in ``cols`` with the column mean over ``fit_on`` (default: ``df`` itself).

    A column with no value at all stays null.
    """
    means = column_means(fit_on if fit_on is not None else df, cols)
    return df.select(
        *[F.coalesce(F.col(c), means.getField(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(value - mean) / population deviation per column, with statistics from ``fit_on``.

    A column with zero deviation becomes 0.
    """
    src = fit_on if fit_on is not None else df
    stats = src.agg(
        F.struct(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols]),
        F.struct(*[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]),
    )
    means = stats.select(stats.columns[0]).scalar()
    stds = stats.select(stats.columns[1]).scalar()

    def scaled(c: str) -> Column:
        m, s = means.getField(f"m_{c}"), stds.getField(f"s_{c}")
        return F.when(s == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - m) / s)

    return df.select(*[scaled(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def assembler(features: Sequence[str], handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid=handle_invalid)


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept (normal equations, one pass over the data)."""
    lr = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=PREDICTION_COL,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="normal",
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler(features), lr]).fit(model_frame(train, features, label))


def fit_ridge(train: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0) -> PipelineModel:
    """Ridge regression on inputs standardized by training mean and population deviation.

    Minimizes  sum (y - b - w.z)^2 + alpha * |w|^2  with z the standardized
    inputs and b unpenalized.  MLlib states its penalty per row and on a
    label scaled by its deviation, so the same problem is its
    ``regParam = alpha * stddev_pop(label) / n`` with internal
    standardization; the fitted model applies to raw inputs.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col(label).cast("double")).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 0.0
    reg = alpha * sd / n if n else 0.0
    lr = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=PREDICTION_COL,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        solver="normal",
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler(features), lr]).fit(model_frame(train, features, label))


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0) -> PipelineModel:
    """Logistic regression of a label that is 0 or 1, on inputs standardized by mean and population deviation.

    Minimizes the sum of log losses plus ``alpha / 2 * |w|^2``, with the
    intercept unpenalized.  MLlib takes the mean of the losses and penalizes
    weights on sample deviations, which ``regParam`` makes up for; the fitted
    model applies to raw inputs.  Constant inputs get no weight.  If all
    labels agree, every probability is that label.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=PREDICTION_COL,
        regParam=alpha * (n - 1) / n**2 if n else 0.0,
        standardization=True,
        maxIter=1000,
        tol=1e-12,
    )
    return Pipeline(stages=[assembler(features), lr]).fit(model_frame(train, features, label))


def model_inputs(model: PipelineModel | Forest) -> list[str]:
    """The ordered input names a fitted model expects."""
    if not isinstance(model, PipelineModel):
        return list(model.inputs)
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("model has no input assembler")


def predict(model: PipelineModel | Forest, df: DataFrame, out_col: str = PREDICTION_COL) -> DataFrame:
    """Apply the model to every row; rows with a missing input get a null prediction."""
    inputs = model_inputs(model)
    if isinstance(model, PipelineModel):
        model = PipelineModel(stages=[assembler(inputs, "keep") if isinstance(s, VectorAssembler) else s for s in model.stages])
    scored = model.transform(df)
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    scored = scored.withColumn(PREDICTION_COL, F.when(complete, F.col(PREDICTION_COL))).drop(FEATURES_COL)
    return scored if out_col == PREDICTION_COL else scored.withColumnRenamed(PREDICTION_COL, out_col)


def regression_metrics(scored: DataFrame, label: str, prediction: str = PREDICTION_COL) -> DataFrame:
    """One row: n, mse = mean squared error, r2 = 1 - mse / population variance of the label.

    With a constant label, r2 is 1 for a perfect fit and 0 otherwise.
    """
    err = F.col(label).cast("double") - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("var"),
    )
    r2 = (
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var"))
        .when(F.col("mse") == 0, F.lit(1.0))
        .when(F.col("n") > 0, F.lit(0.0))
    )
    return agg.select(F.col("n").cast("long").alias("n"), "mse", r2.alias("r2"))


def _session() -> SparkSession:
    return SparkSession.getActiveSession()


def _terms(model: PipelineModel, values: Sequence[float], intercept: float | None, value_col: str) -> DataFrame:
    spark = _session()
    rows = [(name, float(v)) for name, v in zip(model_inputs(model), values)]
    if intercept is not None:
        rows.append(("intercept", float(intercept)))
    return spark.createDataFrame(rows, f"term string, {value_col} double")


def linear_coefficients(model: PipelineModel) -> DataFrame:
    """(term, coefficient) for each input and the intercept, largest coefficient first."""
    lr = model.stages[-1]
    return _terms(model, lr.coefficients.toArray(), lr.intercept, "coefficient").orderBy(
        F.col("coefficient").desc(), "term"
    )


def standardized_coefficients(model: PipelineModel, train: DataFrame) -> DataFrame:
    """(term, coefficient) of a linear model restated for standardized inputs.

    w_std = w * deviation and b_std = b + sum(w * mean), with the training
    rows' means and population deviations.
    """
    lr = model.stages[-1]
    inputs = model_inputs(model)
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(inputs)],
    ).first()
    w = lr.coefficients.toArray()
    std = [w[i] * (stats[f"s{i}"] or 0.0) for i in range(len(inputs))]
    b = lr.intercept + sum(w[i] * (stats[f"m{i}"] or 0.0) for i in range(len(inputs)))
    return _terms(model, std, b, "coefficient")


def feature_importances(forest: Forest) -> DataFrame:
    """(feature, importance): a forest's impurity importances, which sum to 1."""
    rows = list(zip(forest.inputs, forest.importances()))
    return _session().createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), "feature"
    )
