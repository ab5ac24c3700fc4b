"""Scoring with a fitted value model: feature tables, uploaded files and what-if entries.

Scoring is a per-row projection (no shuffle, no action), so the same
functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.modeling import model_inputs, predict
from ledgerlens.schema import MODEL_INPUTS, WHAT_IF_DEFAULTS

PREDICTED = "predicted_clv"


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Fail, naming them, when model inputs are absent; extra columns are fine."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing model inputs: {missing}")


def score_customers(model: PipelineModel, df: DataFrame, out_col: str = PREDICTED) -> DataFrame:
    """Every input row with the model's prediction appended; not clipped, so it can be negative.

    Rows with a missing input get a null prediction.
    """
    require_features(df, model_inputs(model))
    original = df.columns
    scored = predict(model, df.withColumnRenamed(out_col, f"_prior_{out_col}") if out_col in original else df)
    return scored.select(*[F.col(c) for c in original if c != out_col], F.col("prediction").alias(out_col))


def resolve_what_if(entries: DataFrame, defaults: dict = WHAT_IF_DEFAULTS) -> DataFrame:
    """One row per distinct entry: form defaults for blank fields, 'rejected' when any value is negative.

    Repeated submissions of one entry are copies, so one of them stands for all.
    """
    unique = entries.dropDuplicates(["entry_id"])
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    negative = F.lit(False)
    for c in defaults:
        negative = negative | (filled[c] < 0)
    accepted = ~negative
    return unique.select(
        "entry_id",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        *[F.when(accepted, filled[c]).cast("bigint" if isinstance(v, int) else "double").alias(c) for c, v in defaults.items()],
    )


def rejection_reason(entries: DataFrame, defaults: dict = WHAT_IF_DEFAULTS) -> Column:
    """Text naming the fields that are negative after defaults, or null."""
    parts = [F.when(F.coalesce(F.col(c), F.lit(v)) < 0, F.lit(c)) for c, v in defaults.items()]
    names = F.array_compact(F.array(*parts))
    return F.when(F.size(names) > 0, F.concat(F.lit("negative: "), F.array_join(names, ",")))


def score_scenarios(model: PipelineModel, resolved: DataFrame) -> DataFrame:
    """(entry_id, predicted_clv) for accepted what-if entries."""
    ok = resolved.where(F.col("status") == "accepted").select("entry_id", *MODEL_INPUTS)
    return score_customers(model, ok).select("entry_id", PREDICTED)
