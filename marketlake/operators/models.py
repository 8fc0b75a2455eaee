"""Keeping fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def stored_model(model: PipelineModel, path: str) -> PipelineModel:
    """The model written to ``path`` and read back.

    A freshly fitted model holds its training summary and through it the session, which
    would be sent to every task that applies it; the stored one holds only what was learned.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
