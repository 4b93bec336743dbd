"""Resolve the model parameters for scoring jobs that do not fit their own model."""

from pyspark.sql import SparkSession

from patronage.operators.models import read_parameters
from patronage.settings import ModelParameters, Settings
from patronage.sources.store import StageStore


def resolve_model_parameters(
    spark: SparkSession, settings: Settings
) -> ModelParameters:
    """Load the converged fit from ``lifetime.model_folder`` if set, else use ``settings.model``."""
    if settings.lifetime.model_folder is None:
        return settings.model
    store = StageStore(spark, settings.lifetime.model_folder)
    return read_parameters(store.read("model_parameters"))
