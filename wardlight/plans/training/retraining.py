"""The retraining job: build the dataset, fit, evaluate, and promote if the model passes the gate.

Each step persists its output in the run folder and is skipped if that output already exists.
A failed run can therefore be retried on the same folder, and registers its model only once.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight.models import gate
from wardlight.models.linear import MEAN, MODEL_KINDS, RiskModel
from wardlight.models.registry import ModelVersion, ModelRegistry, deployed, newest
from wardlight.operators import features, metrics, splits
from wardlight.operators.splits import LEGACY_TEST, NEW_TEST, TRAIN, Periods, SplitStats
from wardlight.session import cached, materialize
from wardlight.sources.catalog import read_parquet
from wardlight.sources.dataset_csv import read_dataset, write_dataset
from wardlight.sources.files import Location

DEFAULT_DISPLAY_NAME = "septic-shock-predictor"


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model and its metrics. ``model`` is None if training data was insufficient."""

    model: RiskModel | None
    stats: dict[str, SplitStats]
    auprc: float | None
    auprc_legacy: float | None

    @property
    def periods(self) -> Periods:
        return splits.periods_from_stats(self.stats)


@dataclass(frozen=True)
class RetrainingResult:
    """The outcome of a run. ``promoted`` is the new registry entry, if the gate passed."""

    previous: ModelVersion
    dataset: DataFrame
    evaluation: EvaluationResult
    decision: str
    promoted: ModelVersion | None

    def report(self) -> dict:
        """Return the run's metrics and promotion decision as a flat record."""
        evaluation = self.evaluation
        promoted = self.promoted
        return {
            "previous_version": self.previous.version,
            "train_rows": evaluation.stats[TRAIN].row_count,
            **(asdict(evaluation.model) if evaluation.model else {}),
            "auprc": evaluation.auprc,
            "auprc_legacy": evaluation.auprc_legacy,
            **asdict(evaluation.periods),
            "decision": self.decision,
            "deploy": promoted is not None,
            "new_version": promoted and promoted.version,
            "display_name": promoted and promoted.display_name,
        }


def build_dataset(
    history: DataFrame,
    labels: DataFrame,
    previous_periods: Periods,
    balanced: bool = False,
) -> DataFrame:
    """Build the training set and both test sets for the next model version."""
    labelled_df = features.build_labelled_features(
        features.filter_valid_rows(history, previous_periods.train_start_ts), labels
    )
    return splits.assign_splits(materialize(labelled_df), previous_periods, balanced)


def compute_holdout_metrics(scored_df: DataFrame | None) -> dict[str, float | None]:
    """Compute the AUPRC of ``risk`` on the new and legacy test sets; None for an empty set."""
    auprc_by_split = {}
    if scored_df is not None:
        holdout_df = scored_df.filter(col("split") != TRAIN).withColumnRenamed(
            "risk", "score"
        )
        auprc_by_split = metrics.average_precision_by_key(holdout_df, "split")
    return {
        "AUPRC": auprc_by_split.get(NEW_TEST),
        "AUPRC_legacy": auprc_by_split.get(LEGACY_TEST),
    }


def train_and_evaluate(
    dataset: DataFrame, kind: str, run_folder: str
) -> EvaluationResult:
    """Fit a model of ``kind`` and save it with its metrics and time bounds, each as JSON."""
    run_dir = Location(dataset.sparkSession, run_folder)
    model_class = MODEL_KINDS[kind]

    def fit_model() -> dict | None:
        fitted_model = model_class.fit(dataset.filter(col("split") == TRAIN))
        return asdict(fitted_model) if fitted_model else None

    with cached(dataset):
        stats = splits.compute_split_stats(dataset)
        model_params = (run_dir / "model.json").compute_once(fit_model)
        model = model_class(**model_params) if model_params else None
        scored_df = dataset.withColumn("risk", model.risk()) if model else None
        holdout_metrics = (run_dir / "metrics.json").compute_once(
            lambda: compute_holdout_metrics(scored_df)
        )
    (run_dir / "bounds.json").compute_once(
        lambda: asdict(splits.periods_from_stats(stats))
    )
    return EvaluationResult(
        model, stats, holdout_metrics["AUPRC"], holdout_metrics["AUPRC_legacy"]
    )


def _promote(
    registry: ModelRegistry,
    previous: ModelVersion,
    evaluation: EvaluationResult,
    run_folder: str,
) -> ModelVersion:
    """Register the run's model, unless an earlier attempt already registered it."""
    versions = registry.read()
    if registered := newest(versions, col("run_folder") == run_folder):
        return registered
    if deployed(versions, previous.kind).version != previous.version:
        raise RuntimeError(
            f"Version {previous.version} was replaced meanwhile. Start a new run."
        )
    display_name = previous.display_name
    new_version = ModelVersion(
        version=newest(versions, lit(True)).version + 1,
        kind=previous.kind,
        display_name=DEFAULT_DISPLAY_NAME if display_name is None else display_name,
        periods=evaluation.periods,
        model=evaluation.model.as_logistic(),
        auprc=evaluation.auprc,
        auprc_legacy=evaluation.auprc_legacy,
        run_folder=run_folder,
    )
    registry.register(new_version)
    return new_version


def retrain(
    history: DataFrame,
    labels: DataFrame,
    registry: ModelRegistry,
    run_folder: str,
    kind: str = MEAN,
    balanced: bool = False,
    tolerance: float = gate.AUPRC_TOLERANCE,
) -> RetrainingResult:
    """Train a candidate to replace the deployed model of ``kind``; register it if it is better."""
    run_dir = Location(history.sparkSession, run_folder)
    versions = registry.read()
    # A retry must compare against the same version, even if this run's model is deployed by then.
    pinned_version = (run_dir / "previous.json").compute_once(
        lambda: deployed(versions, kind).version
    )
    previous = newest(versions, col("model_version") == pinned_version)

    dataset_dir = run_dir / "dataset"
    if not dataset_dir.exists():
        write_dataset(
            build_dataset(history, labels, previous.periods, balanced), dataset_dir.path
        )
    dataset = read_dataset(history.sparkSession, dataset_dir.path)
    evaluation = train_and_evaluate(dataset, previous.kind, run_dir.path)

    def decide_promotion() -> dict:
        reason = gate.evaluate_candidate(
            previous.auprc, evaluation.auprc, evaluation.auprc_legacy, tolerance
        )
        return {"deploy": reason == gate.ACCEPT, "reason": reason}

    decision = (run_dir / "decision.json").compute_once(decide_promotion)
    promoted = (
        _promote(registry, previous, evaluation, run_dir.uri)
        if decision["deploy"]
        else None
    )
    return RetrainingResult(previous, dataset, evaluation, decision["reason"], promoted)


def retrain_from_paths(
    spark: SparkSession,
    history_path: str,
    labels_path: str,
    registry_path: str,
    run_folder: str,
    kind: str = MEAN,
    balanced: bool = False,
) -> RetrainingResult:
    """Run ``retrain`` with the warehouse, labels and model registry at the given paths."""
    history = read_parquet(spark, history_path, "vitals_history")
    labels = read_parquet(spark, labels_path, "shock_labels")
    return retrain(
        history, labels, ModelRegistry(spark, registry_path), run_folder, kind, balanced
    )
