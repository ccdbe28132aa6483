"""Intermediate outputs of the retraining steps, for debugging dropped rows or model changes."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.models.linear import MEAN, MeanModel
from wardlight.operators import features, splits
from wardlight.plans.training.inputs import (
    build_baseline_dataset,
    get_deployed_model,
    read_history_and_labels,
    round_trip_csv,
)
from wardlight.session import records_to_df
from wardlight.sources.catalog import read_table


def valid_rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid history rows ingested since the deployed baseline's training period began."""
    train_start_ts = get_deployed_model(spark, data_dir, MEAN).periods.train_start_ts
    return features.filter_valid_rows(
        read_table(spark, data_dir, "vitals_history"), train_start_ts
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every feature row, complete or not, to each label received for it."""
    history, labels = read_history_and_labels(spark, data_dir)
    return features.with_labels(features.build_feature_rows(history), labels)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that have all three vitals, labelled or not."""
    return features.build_complete_features(
        read_table(spark, data_dir, "vitals_history")
    )


def time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a ``period``: baseline training, baseline test, or new data."""
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    return splits.assign_periods(
        features.build_labelled_features(*read_history_and_labels(spark, data_dir)),
        periods,
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new rows, split into training (the earliest 70%) and test (the rest)."""
    return (
        build_baseline_dataset(spark, data_dir)
        .filter(col("origin") == "new")
        .drop("origin")
    )


def replay_old_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old training rows that are reused to train the next model."""
    is_replayed = (col("origin") == "old") & (col("split") == splits.TRAIN)
    return (
        build_baseline_dataset(spark, data_dir)
        .filter(is_replayed)
        .drop("origin", "split")
    )


def dataset_csv_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the dataset through CSV, keeping all columns including ``origin``."""
    return round_trip_csv(build_baseline_dataset(spark, data_dir))


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time bounds that would be recorded with the next model."""
    periods = asdict(
        splits.periods_from_stats(
            splits.compute_split_stats(build_baseline_dataset(spark, data_dir))
        )
    )
    return records_to_df(
        spark, [periods], ", ".join(f"{bound} timestamp" for bound in periods)
    )


def fit_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the next baseline; return its prediction and the intercept the registry would store."""
    model = MeanModel.fit(
        build_baseline_dataset(spark, data_dir).filter(col("split") == splits.TRAIN)
    )
    record = asdict(model) | asdict(model.as_logistic()) if model else {}
    return records_to_df(spark, [record], "mean_label double, intercept double")
