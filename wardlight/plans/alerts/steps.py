"""Intermediate results of the fever rule, for debugging why an alert did or did not fire."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import episodes
from wardlight.sources.catalog import read_table


def _read_flagged_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.flag_breaches(read_table(spark, data_dir, "vitals_history")).drop(
        "modality"
    )


def high_temp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all temperature rows, flagging those that are valid and above the fever threshold."""
    return _read_flagged_temperatures(spark, data_dir).withColumnRenamed(
        "breach", "is_high_temp"
    )


def condition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all temperature rows, flagging those where a fever starts or ends."""
    transitions_df = episodes.with_breach_transitions(
        _read_flagged_temperatures(spark, data_dir)
    )
    return transitions_df.withColumnRenamed("breach", "is_high_temp")


def run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high temperature rows with their per-sensor run ID."""
    return episodes.with_run_ids(_read_flagged_temperatures(spark, data_dir)).drop(
        "breach"
    )


def high_temp_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs of high temperatures, including those too short to be an episode."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return episodes.sustained_episodes(history_df, min_readings=1)
