"""Jobs that score the warehouse, compare registered models, and retrain when the data drifts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from wardlight.domain import VITALS
from wardlight.functions.times import utc_date
from wardlight.models import gate
from wardlight.models.linear import MEAN
from wardlight.models.registry import ModelVersion, ModelRegistry
from wardlight.operators import drift, features, metrics
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.plans.training.retraining import RetrainingResult, retrain
from wardlight.session import materialize
from wardlight.sources.files import Location
from wardlight.sources.schemas import DOUBLE, LONG, STRING, TIME, schema
from wardlight.sources.tables import Layout, Table

_TEST_PERIOD_COLUMNS = ["test_start_ts", "test_end_ts"]

SCORE_LAYOUT = Layout(
    schema(
        sensor_id=STRING,
        ts_smp=TIME,
        ts_ing=TIME,
        seq=LONG,
        model_version=LONG,
        risk=DOUBLE,
        optional=("ts_smp",),
    ),
    partition="ing_date",
    partition_time="ts_ing",
)


def score_history(history: DataFrame, model: ModelVersion, path: str) -> Table:
    """Append scores to the table at ``path`` for complete samples not yet scored by ``model``."""
    scores = Table(history.sparkSession, path, SCORE_LAYOUT)
    samples = features.build_complete_features(history)
    if scores.days():
        existing = scores.read(SCORE_LAYOUT.days_of(history))
        existing = existing.filter(col("model_version") == model.version)
        join_condition = [
            samples[name].eqNullSafe(existing[name]) for name in features.FEATURE_KEY
        ]
        samples = samples.join(existing, join_condition, "left_anti")
    scores.append(model.score(samples))
    return scores


def _join_test_periods(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each row to every distinct test period containing its ``ts_ing``, keyed by date."""
    start, end = map(col, _TEST_PERIOD_COLUMNS)
    periods = versions.select(start, end).filter(start <= end).distinct()
    period_days = periods.withColumn(
        "day", explode(sequence(utc_date(start), utc_date(end)))
    )
    matched = df.join(broadcast_if_small(period_days), utc_date("ts_ing") == col("day"))
    return matched.filter(col("ts_ing").between(start, end))


def compare_with_registry(
    labelled: DataFrame, candidate: ModelVersion, versions: DataFrame
) -> DataFrame:
    """Return the promotion gate's decision for ``candidate`` against every other model version.

    ``candidate`` must be one of ``versions``. Rows are scored in a single pass, and AUPRC is
    computed once per distinct test period.
    """
    scored = labelled.select("ts_ing", candidate.model.risk().alias("score"), "label")
    auprc_by_period = metrics.average_precision(
        _join_test_periods(scored, versions), _TEST_PERIOD_COLUMNS
    )
    version_metrics = materialize(
        versions.select(
            "model_version", col("auprc").alias("previous_auprc"), *_TEST_PERIOD_COLUMNS
        )
        .join(auprc_by_period, _TEST_PERIOD_COLUMNS, "left")
        .select("model_version", "previous_auprc", col("auprc").alias("auprc_legacy"))
    )
    is_candidate = col("model_version") == candidate.version
    candidate_auprc = lit(
        version_metrics.filter(is_candidate).first().auprc_legacy
    ).cast("double")
    return version_metrics.filter(~is_candidate).select(
        col("model_version").alias("previous_version"),
        "previous_auprc",
        candidate_auprc.alias("auprc"),
        "auprc_legacy",
        gate.decision(
            col("previous_auprc"), candidate_auprc, col("auprc_legacy")
        ).alias("decision"),
    )


def retrain_on_drift(
    history: DataFrame,
    labels: DataFrame,
    registry: ModelRegistry,
    run_dir: str,
    kind: str = MEAN,
) -> tuple[list[dict], RetrainingResult | None]:
    """Write the deployed model's drift report, one entry per vital, and retrain if any drifted."""

    def compute_drift_report() -> list[dict]:
        rows = drift.compute_vital_drift(
            history, registry.deployed(kind).periods
        ).collect()
        drift_by_modality = {row.modality: row.asDict() for row in rows}
        return [drift_by_modality[vital.name] for vital in VITALS]

    report = (Location(history.sparkSession, run_dir) / "drift.json").compute_once(
        compute_drift_report
    )
    if not any(entry["drifted"] for entry in report):
        return report, None
    return report, retrain(history, labels, registry, run_dir, kind)
