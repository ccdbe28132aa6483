"""Queries that monitor the deployed models and their input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.models.linear import LOGISTIC, MEAN
from wardlight.models.registry import deployed
from wardlight.operators import drift, features, metrics
from wardlight.operators.labels import get_current_labels
from wardlight.plans.monitoring import jobs
from wardlight.plans.training.inputs import (
    get_deployed_model,
    read_history_and_labels,
    create_seeded_registry,
)
from wardlight.session import records_to_df, create_scratch_dir
from wardlight.sources.catalog import read_table


def _read_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_served_predictions(read_table(spark, data_dir, "prediction_log"))


def _read_predictions_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = get_current_labels(read_table(spark, data_dir, "shock_labels"))
    return metrics.with_outcomes(_read_served_predictions(spark, data_dir), labels)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions_with_outcomes(spark, data_dir).filter(
        col("label").isNotNull()
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete sample in the warehouse with the deployed logistic model."""
    history = read_table(spark, data_dir, "vitals_history")
    model = get_deployed_model(spark, data_dir, LOGISTIC)
    scores = jobs.score_history(history, model, create_scratch_dir(spark, "scores"))
    return scores.read().drop("ing_date")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's AUPRC over the logged predictions that have labels."""
    return metrics.average_precision(
        _read_labelled_predictions(spark, data_dir), ["model_version"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's precision-recall curve, for choosing an alert threshold."""
    return metrics.precision_recall(
        _read_labelled_predictions(spark, data_dir), ["model_version"]
    )


def delayed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's daily performance and calibration on the available labels."""
    return metrics.compute_daily_performance(
        _read_predictions_with_outcomes(spark, data_dir)
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the promotion gate to the latest logistic model against every other model."""
    versions = read_table(spark, data_dir, "model_versions")
    labelled = features.build_labelled_features(
        *read_history_and_labels(spark, data_dir)
    )
    return jobs.compare_with_registry(labelled, deployed(versions, LOGISTIC), versions)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each vital's distribution since the deployed baseline was trained."""
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    return drift.compute_vital_drift(
        read_table(spark, data_dir, "vitals_history"), periods
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily drift in each served model's score distribution. No labels are required."""
    return drift.compute_score_drift(_read_served_predictions(spark, data_dir))


def multivariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shares of four physiological clusters during and after baseline training."""
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    return drift.compare_cluster_shares(
        read_table(spark, data_dir, "vitals_history"), periods
    )


def approx_drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic per vital and firmware, to separate device from patient drift."""
    history = read_table(spark, data_dir, "vitals_history")
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    return drift.ks_statistic_by_firmware(
        history, read_table(spark, data_dir, "sensors"), periods
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only if drift is detected, and promote only if the new model passes the gate."""
    registry = create_seeded_registry(spark, data_dir)
    run_dir = create_scratch_dir(spark, "retraining")
    drift_report, result = jobs.retrain_on_drift(
        *read_history_and_labels(spark, data_dir), registry, run_dir
    )
    report = {
        "max_psi": max(
            (entry["psi"] for entry in drift_report if entry["psi"] is not None),
            default=None,
        ),
        "drifted_modalities": ",".join(
            entry["modality"] for entry in drift_report if entry["drifted"]
        ),
        "outcome": "no_drift",
    }
    if result:
        report |= result.report() | {
            "outcome": "promoted" if result.promoted else "rejected"
        }
    return records_to_df(
        spark,
        [report],
        "max_psi double, drifted_modalities string, outcome string, auprc double, "
        "auprc_legacy double, new_version long",
    )
