"""Queries that prepare training data and retrain the risk models."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from wardlight.models.linear import LOGISTIC, MEAN
from wardlight.models.registry import ModelRegistry
from wardlight.operators import features
from wardlight.operators.labels import get_current_labels
from wardlight.operators.splits import LEGACY_TEST, NEW_TEST, TRAIN
from wardlight.plans.training import classifiers, retraining
from wardlight.plans.training.backtest import run_backtest
from wardlight.plans.training.cross_validation import cross_validate
from wardlight.plans.training.inputs import (
    build_baseline_dataset,
    get_deployed_model,
    read_history_and_labels,
    create_seeded_registry,
    round_trip_csv,
)
from wardlight.plans.training.label_store import LabelStore
from wardlight.plans.training.lineage import audit_lineage
from wardlight.session import records_to_df, create_scratch_dir
from wardlight.sources.catalog import read_table, table_path
from wardlight.sources.replay import split_into_batches

BACKTEST_CUTOFFS = tuple(
    datetime(2026, 2, 22, tzinfo=UTC) + timedelta(days=days) for days in range(0, 10, 2)
)


def _retrain(
    spark: SparkSession, data_dir: str, registry: ModelRegistry, kind: str
) -> retraining.RetrainingResult:
    history_path = table_path(data_dir, "vitals_history")
    labels_path = table_path(data_dir, "shock_labels")
    run_dir = create_scratch_dir(spark, "retraining")
    return retraining.retrain_from_paths(
        spark, history_path, labels_path, registry.path, run_dir, kind
    )


def pivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one feature row per sample, with its valid heart rate, temperature and SpO2."""
    return features.build_feature_rows(read_table(spark, data_dir, "vitals_history"))


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the complete feature rows with their delayed outcome labels."""
    return features.build_labelled_features(*read_history_and_labels(spark, data_dir))


def late_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current labels by incrementally merging label batches."""
    store = LabelStore(spark, create_scratch_dir(spark, "labels"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "shock_labels"), "labelled_at"
    ):
        store.merge(batch)
    return store.read()


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily label coverage, to determine when retraining can start."""
    history, labels = read_history_and_labels(spark, data_dir)
    return features.compute_label_coverage(history, get_current_labels(labels))


def retraining_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-ordered training set and both test sets after a CSV round trip."""
    return round_trip_csv(build_baseline_dataset(spark, data_dir)).drop("origin")


def balanced_retraining_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset with equal numbers of old and new training rows, to limit forgetting."""
    return round_trip_csv(build_baseline_dataset(spark, data_dir, balanced=True))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the CSV dataset, and report statistics and metrics for each split."""
    dataset = round_trip_csv(build_baseline_dataset(spark, data_dir))
    result = retraining.train_and_evaluate(
        dataset, MEAN, create_scratch_dir(spark, "training")
    )
    auprc_by_split = {NEW_TEST: result.auprc, LEGACY_TEST: result.auprc_legacy}
    prediction = result.model and result.model.mean_label
    return records_to_df(
        spark,
        (
            {
                "split": split,
                **asdict(stats),
                "prediction": prediction,
                "auprc": auprc_by_split.get(split),
            }
            for split, stats in result.stats.items()
        ),
        "split string, row_count long, positives long, first_ts timestamp, last_ts timestamp, "
        "prediction double, auprc double",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the baseline and register it if it improves on new data without regressing on old."""
    registry = create_seeded_registry(spark, data_dir)
    report = _retrain(spark, data_dir, registry, MEAN).report()
    return records_to_df(
        spark,
        [report | {"registry_rows": registry.read().count()}],
        "previous_version long, mean_label double, auprc double, auprc_legacy double, "
        "train_start_ts timestamp, train_end_ts timestamp, test_start_ts timestamp, "
        "test_end_ts timestamp, deploy boolean, new_version long, display_name string, "
        "registry_rows long",
    )


def logistic_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic risk model, and report its weights, metrics and promotion decision."""
    result = _retrain(
        spark, data_dir, create_seeded_registry(spark, data_dir), LOGISTIC
    )
    model = result.evaluation.model
    train = result.dataset.filter(col("split") == TRAIN)
    loss = model and train.agg(avg(model.log_loss())).first()[0]
    return records_to_df(
        spark,
        [result.report() | {"train_log_loss": loss}],
        "previous_version long, train_rows long, intercept double, w_hr double, w_temp double, "
        "w_spo2 double, train_log_loss double, auprc double, auprc_legacy double, deploy boolean",
    )


def retraining_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Backtest retraining at each of the ``cutoffs``, using only the data available at the time."""
    initial_model = get_deployed_model(spark, data_dir, MEAN)
    return run_backtest(
        *read_history_and_labels(spark, data_dir), initial_model, cutoffs
    )


def shock_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier in place of the baseline and score both test sets."""
    dataset = build_baseline_dataset(spark, data_dir)
    scored = classifiers.train_shock_classifier(
        dataset, create_scratch_dir(spark, "classifier")
    )
    return scored.select("split", "sensor_id", "ts_smp", "seq", "label", "risk")


def shock_early_warning(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2026, 2, 20, tzinfo=UTC),
    score_from: datetime = datetime(2026, 2, 21, tzinfo=UTC),
) -> DataFrame:
    """Predict two-hour shock risk for patients not in shock, from ``score_from`` onwards."""
    history, labels = read_history_and_labels(spark, data_dir)
    run_dir = create_scratch_dir(spark, "early-warning")
    return classifiers.train_early_warning(
        history, labels, train_before, score_from, run_dir
    )


def patient_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model with five-fold cross-validation, grouped by patient."""
    assignments = read_table(spark, data_dir, "patient_sensors")
    return cross_validate(*read_history_and_labels(spark, data_dir), assignments)


def model_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test data at registration and now, counting revised labels."""
    versions = read_table(spark, data_dir, "model_versions")
    path = create_scratch_dir(spark, "lineage")
    return audit_lineage(*read_history_and_labels(spark, data_dir), versions, path)
