"""Jobs that train the MLlib classifiers, save them, and score with the saved model."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlight.domain import SAMPLE_KEY, VITAL_COLUMNS
from wardlight.models.curved import fit_classifier
from wardlight.operators import features
from wardlight.operators.labels import get_current_labels
from wardlight.operators.splits import TRAIN
from wardlight.plans.training.retraining import compute_holdout_metrics
from wardlight.session import cached, materialize
from wardlight.sources.files import Location


def _get_or_train_model(
    train: DataFrame, label_column: str, trend_columns: Sequence[str], run_dir: str
) -> PipelineModel | None:
    """Fit and save a model if the run has none, then load it from storage like a scoring job."""
    model_location = Location(train.sparkSession, run_dir) / "model"
    if not model_location.exists():
        with cached(
            train.select(label_column, "ts_ing", *VITAL_COLUMNS, *trend_columns)
        ) as cached_train:
            model = fit_classifier(cached_train, label_column, trend_columns)
        if model is None:
            return None
        model_location.publish(model.save)
    return PipelineModel.load(model_location.path)


def _score_rows(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("risk", lit(None).cast("double"))
    return model.transform(df).select(*df.columns, "risk")


def train_shock_classifier(dataset: DataFrame, run_dir: str) -> DataFrame:
    """Fit on the training split, save the model and metrics, and return the scored test rows."""
    dataset = materialize(dataset)
    is_training = col("split") == TRAIN
    model = _get_or_train_model(dataset.filter(is_training), "label", (), run_dir)
    scored = _score_rows(dataset.filter(~is_training), model)
    metrics_file = Location(dataset.sparkSession, run_dir) / "metrics.json"
    metrics_file.compute_once(
        lambda: compute_holdout_metrics(scored if model else None)
    )
    return scored


def train_early_warning(
    history: DataFrame,
    labels: DataFrame,
    train_before: datetime,
    score_from: datetime,
    run_dir: str,
    horizon: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Train a model to predict shock onset within ``horizon``, and score the later samples.

    Only samples of patients not currently in shock are used. Leave a gap longer than ``horizon``
    between ``train_before`` and ``score_from`` to avoid label leakage.
    """
    outcomes = materialize(get_current_labels(labels).select(*SAMPLE_KEY, "label"))
    targets = features.build_early_warning_targets(outcomes, horizon)
    dataset = materialize(
        features.with_trends(
            features.build_complete_features(history).join(targets, SAMPLE_KEY), history
        )
    )
    train = dataset.filter(col("ts_ing") < train_before)
    model = _get_or_train_model(train, "target", features.TREND_COLUMNS, run_dir)
    scored = _score_rows(dataset.filter(col("ts_ing") >= score_from), model)
    return scored.select(*features.FEATURE_KEY, "target", "risk")
