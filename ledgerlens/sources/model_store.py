"""Saving and loading fitted models.

A model is saved as an MLlib pipeline folder; its input assembler records
the ordered input names, so one folder holds both the estimator and the
column list scoring needs.  A forest's pipeline ends with the assembler, and
its groups of trees lie beside it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from ledgerlens.operators.forests import Forest, load_forest
from ledgerlens.operators.modeling import assembler, model_inputs


def save_model(model: PipelineModel | Forest, path: str) -> None:
    """Persist the fitted model (and with it its ordered inputs) to a new folder."""
    if isinstance(model, Forest):
        PipelineModel(stages=[assembler(model.inputs)]).write().save(path)
        model.save(f"{path}/trees")
    else:
        model.write().save(path)


def load_model(path: str) -> tuple[PipelineModel | Forest, list[str]]:
    """The saved model and the ordered input names it scores."""
    model = PipelineModel.load(path)
    if isinstance(model.stages[-1], VectorAssembler):
        model = load_forest(f"{path}/trees")
    return model, model_inputs(model)
