"""Shared inputs for the training queries: the model registry, vitals history and labels."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.models.linear import MEAN
from wardlight.models.registry import ModelVersion, ModelRegistry, deployed
from wardlight.plans.training.retraining import build_dataset
from wardlight.session import create_scratch_dir
from wardlight.sources.catalog import read_table
from wardlight.sources.dataset_csv import read_dataset, write_dataset


def get_deployed_model(spark: SparkSession, data_dir: str, kind: str) -> ModelVersion:
    """Return the deployed model of the given ``kind`` from ``model_versions``."""
    return deployed(read_table(spark, data_dir, "model_versions"), kind)


def create_seeded_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Create a model registry in a scratch directory, seeded from ``model_versions``."""
    registry = ModelRegistry(spark, create_scratch_dir(spark, "registry"))
    registry.import_versions(read_table(spark, data_dir, "model_versions"))
    return registry


def read_history_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``vitals_history`` and ``shock_labels`` tables."""
    history = read_table(spark, data_dir, "vitals_history")
    return history, read_table(spark, data_dir, "shock_labels")


def build_baseline_dataset(
    spark: SparkSession, data_dir: str, balanced: bool = False
) -> DataFrame:
    """Build the dataset for retraining the deployed baseline model."""
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    return build_dataset(*read_history_and_labels(spark, data_dir), periods, balanced)


def round_trip_csv(dataset: DataFrame) -> DataFrame:
    """Write a dataset to CSV and read it back as a downstream consumer would."""
    path = f"{create_scratch_dir(dataset.sparkSession, 'dataset')}/csv"
    write_dataset(dataset, path)
    return read_dataset(dataset.sparkSession, path)
