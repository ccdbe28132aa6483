"""Tests for model metrics, the promotion gate, and the end-to-end retraining job."""

import json
import math
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, nullif

from tests import by_hand
from tests.builders import (
    timestamp_at,
    history,
    make_reading,
    collect_dicts,
    collect_tuples,
)
from wardlight.models import gate
from wardlight.models.linear import LOGISTIC, MEAN, LogisticModel, MeanModel
from wardlight.models.registry import ModelVersion, ModelRegistry
from wardlight.operators import metrics
from wardlight.operators.splits import Periods
from wardlight.plans.monitoring.jobs import retrain_on_drift, score_history
from wardlight.plans.training import queries
from wardlight.plans.training.lineage import LINEAGE_LAYOUT, audit_lineage
from wardlight.plans.training.retraining import retrain
from wardlight.session import records_to_df
from wardlight.sources.schemas import MODEL_VERSIONS, SHOCK_LABELS
from wardlight.sources.tables import Table

INITIAL_MODEL = ModelVersion(
    4,
    MEAN,
    None,
    Periods(timestamp_at(0), timestamp_at(9), timestamp_at(10), timestamp_at(19)),
    LogisticModel(-2.0),
    0.1,
)


def make_labelled_samples(spark, new_hr=70.0, label=lambda second: second % 2):
    """Return history and labels for 40 samples: INITIAL_MODEL's 10 train and 10 test, 20 new."""
    rows = [
        make_reading(second, value, modality=modality, seq=second)
        for second in range(40)
        for modality, value in dict(
            hr=new_hr if second >= 20 else 70, temp=37, SpO2=97
        ).items()
    ]
    labels = [
        {
            "sensor_id": "bed-1",
            "ts_smp": timestamp_at(second),
            "label": label(second),
            "labelled_at": timestamp_at(99),
        }
        for second in range(40)
    ]
    return history(spark, rows), records_to_df(spark, labels, SHOCK_LABELS)


def make_registry(spark, tmp_path, **overrides) -> ModelRegistry:
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.register(replace(INITIAL_MODEL, **overrides))
    return registry


def make_model_versions(spark, registration_times: dict):
    """Build logistic versions of INITIAL_MODEL from a mapping of version to registration time."""
    common_fields = (
        asdict(INITIAL_MODEL.periods) | asdict(INITIAL_MODEL.model) | {"kind": LOGISTIC}
    )
    rows = [
        common_fields | {"model_version": version, "registered_at": ts}
        for version, ts in registration_times.items()
    ]
    return records_to_df(spark, rows, MODEL_VERSIONS)


def test_large_registry_returns_deployed_model(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.import_versions(
        make_model_versions(spark, dict.fromkeys(range(12_000), timestamp_at(0)))
    )

    assert registry.deployed(LOGISTIC).version == 11_999


def test_incremental_scoring_appends_only_new_samples(spark, tmp_path):
    history_df = make_labelled_samples(spark)[0].withColumn(
        "ts_smp", nullif("ts_smp", lit(timestamp_at(0)))
    )
    for snapshot_df in (history_df.filter("seq % 2 = 0"), history_df, history_df):
        scores = score_history(snapshot_df, INITIAL_MODEL, str(tmp_path))
    assert collect_tuples(scores.read(), "seq") == [(seq,) for seq in range(40)]

    assert (
        score_history(history_df, replace(INITIAL_MODEL, version=5), str(tmp_path))
        .read()
        .count()
        == 80
    )


def test_lineage_separates_labels_known_at_registration_from_later_corrections(
    spark, tmp_path
):
    history_df, labels_df = make_labelled_samples(spark)
    correction = {
        "sensor_id": "bed-1",
        "ts_smp": timestamp_at(2),
        "label": 1,
        "labelled_at": timestamp_at(200),
    }
    labels_df = labels_df.union(records_to_df(spark, [correction], SHOCK_LABELS))

    audit_df = audit_lineage(
        history_df,
        labels_df,
        make_model_versions(spark, {1: timestamp_at(98), 2: timestamp_at(99)}),
        str(tmp_path),
    )

    assert collect_tuples(audit_df, *audit_df.columns) == [
        (1, "TEST", 10, 5, 0, 0, 0, 0),
        (1, "TRAIN", 11, 6, 0, 0, 0, 0),
        (2, "TEST", 10, 5, 10, 5, 0, 0),
        (2, "TRAIN", 11, 6, 10, 5, 1, 0),
    ]
    lineage_df = Table(spark, str(tmp_path), LINEAGE_LAYOUT).read()
    assert collect_tuples(lineage_df, "model_version") == [(2,)] * 20


def test_cross_validation_scores_each_fold_with_model_fitted_on_other_patients(
    spark, small_data
):
    attributions = by_hand.run_sql_definition("attributed_readings", small_data)[
        ["seq", "sensor_id", "patient_id"]
    ]
    samples = by_hand.run_sql_definition("labelled_samples", small_data)
    samples = samples.merge(attributions.dropna().drop_duplicates())

    report = collect_dicts(queries.patient_cross_validation(spark, small_data), "fold")

    assert [row["fold"] for row in report] == [0, 1, 2, 3, 4]
    for row in report:
        in_fold = samples.patient_id % 5 == row["fold"]
        train, test = samples[~in_fold], samples[in_fold]
        weights = np.array(
            [row[name] for name in ("intercept", "w_hr", "w_temp", "w_spo2")]
        )
        negative_margins = by_hand.log_odds(
            by_hand.fit_logistic_weights(train), train
        ) * (1 - 2 * train.label)
        expected_auprc = by_hand.average_precision(
            test.label, by_hand.log_odds(weights, test)
        )
        expected_counts = (
            len(train),
            len(test),
            test.patient_id.nunique(),
            test.label.sum(),
        )
        assert tuple(row.values())[1:5] == expected_counts
        assert row["train_log_loss"] == pytest.approx(
            np.logaddexp(0, negative_margins).mean(), rel=1e-4
        )
        assert row["auprc"] == pytest.approx(expected_auprc)


def test_average_precision_is_stepwise_and_ignores_tie_order(either_session):
    groups = {
        "varied": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
        "constant": [(1, 0.3), (0, 0.3), (0, 0.3), (0, 0.3)],
        "no positives": [(0, 0.1), (0, 0.9)],
    }
    rows = [
        {"name": name, "label": label, "score": score}
        for name, pairs in groups.items()
        for label, score in pairs
    ]
    df = records_to_df(either_session, rows, "name string, label int, score double")

    auprc_by_group = dict(
        collect_tuples(metrics.average_precision(df, ["name"]), "name", "auprc")
    )
    assert auprc_by_group == pytest.approx(
        {"varied": 5 / 6, "constant": 1 / 4, "no positives": 0}
    )


@pytest.mark.parametrize(
    ("previous", "new", "legacy", "verdict"),
    [
        (0.5, 0.6, 0.48, gate.LEGACY_LOSS),
        (0.5, 0.6, 0.49, gate.ACCEPT),
        (0.5, 0.51, 0.5, gate.NO_GAIN),
        (None, 0.6, 0.6, gate.NO_METRIC),
        (math.nan, 0.6, 0.6, gate.NO_METRIC),
        (0.5, 0.6, None, gate.NO_METRIC),
    ],
)
def test_gate_requires_improvement_without_legacy_regression(
    previous, new, legacy, verdict
):
    assert gate.evaluate_candidate(previous, new, legacy) == verdict


@pytest.mark.parametrize("mean", [0.0, 0.25, 1.0])
def test_baseline_converted_to_logistic_predicts_its_mean(spark, mean):
    vitals_df = spark.range(1).selectExpr("70d AS hr", "37d AS temp", "97d AS spo2")
    assert vitals_df.select(MeanModel(mean).as_logistic().risk()).first()[
        0
    ] == pytest.approx(mean)


def test_accepted_model_is_saved_and_registered_once(spark, tmp_path):
    registry = make_registry(spark, tmp_path)
    run_dir = tmp_path / "run"
    first_run = retrain(*make_labelled_samples(spark), registry, str(run_dir))
    second_run = retrain(*make_labelled_samples(spark), registry, f"{run_dir}/")

    assert second_run.report() == first_run.report()
    assert collect_tuples(registry.read(), "model_version") == [(4,), (5,)]
    promoted = registry.deployed(MEAN)
    assert promoted.display_name == "septic-shock-predictor"
    assert promoted.periods == Periods(
        timestamp_at(20), timestamp_at(33), timestamp_at(34), timestamp_at(39)
    )
    assert json.loads((run_dir / "model.json").read_text()) == {"mean_label": 0.5}
    assert json.loads((run_dir / "metrics.json").read_text()) == {
        "AUPRC": 0.5,
        "AUPRC_legacy": 0.5,
    }
    assert json.loads((run_dir / "decision.json").read_text()) == {
        "deploy": True,
        "reason": "accept",
    }


@pytest.mark.parametrize(
    ("changes", "verdict"),
    [
        ({"auprc": 0.5}, gate.NO_GAIN),
        ({"auprc": 0.9}, gate.LEGACY_LOSS),
        (
            {
                "periods": Periods(
                    timestamp_at(0),
                    timestamp_at(9),
                    timestamp_at(10),
                    timestamp_at(500),
                )
            },
            gate.NO_METRIC,
        ),
    ],
)
def test_rejected_model_leaves_registry_unchanged(spark, tmp_path, changes, verdict):
    registry = make_registry(spark, tmp_path, **changes)
    run = retrain(*make_labelled_samples(spark), registry, str(tmp_path / "run"))

    assert (run.decision, run.promoted, registry.read().count()) == (verdict, None, 1)


def test_stale_run_cannot_replace_newer_deployed_model(spark, tmp_path):
    registry = make_registry(spark, tmp_path)
    run_dir = tmp_path / "run"
    run_dir.mkdir()
    (run_dir / "previous.json").write_text("4")
    registry.register(replace(INITIAL_MODEL, version=5, auprc=0.9))

    with pytest.raises(RuntimeError, match="replaced meanwhile"):
        retrain(*make_labelled_samples(spark), registry, str(run_dir))


def test_logistic_model_is_not_fitted_on_single_class(spark, tmp_path):
    registry = make_registry(spark, tmp_path, kind=LOGISTIC)
    run = retrain(
        *make_labelled_samples(spark, label=lambda _: 1),
        registry,
        str(tmp_path / "run"),
        LOGISTIC,
    )

    assert (run.evaluation.model, run.evaluation.auprc, run.promoted) == (
        None,
        None,
        None,
    )


def test_retraining_starts_only_on_drift(spark, tmp_path):
    registry = make_registry(spark, tmp_path)

    _, no_drift_run = retrain_on_drift(
        *make_labelled_samples(spark), registry, str(tmp_path / "calm")
    )
    report, drift_run = retrain_on_drift(
        *make_labelled_samples(spark, new_hr=140), registry, str(tmp_path / "shift")
    )

    assert no_drift_run is None
    assert [file.name for file in (tmp_path / "calm").glob("*.json")] == ["drift.json"]
    assert [entry["modality"] for entry in report if entry["drifted"]] == ["hr"]
    assert drift_run.promoted.version == 5


def test_registering_duplicate_version_raises(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_registry(spark, tmp_path).register(INITIAL_MODEL)


def test_log_loss_is_near_zero_on_separable_data(spark):
    df = spark.range(200).selectExpr(
        "60d + id AS hr", "37d AS temp", "90d + id % 7 AS spo2"
    )
    df = df.withColumn("label", (col("hr") > 150).cast("int"))

    assert df.agg(avg(LogisticModel.fit(df).log_loss())).first()[0] < 0.0001


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_logistic_retraining_converges_to_minimum_loss(request, spark, data):
    data_dir = request.getfixturevalue(data)
    (report,) = collect_dicts(queries.logistic_retraining(spark, data_dir))
    weights = np.array(
        [report[name] for name in ("intercept", "w_hr", "w_temp", "w_spo2")]
    )
    bounds = by_hand.get_period_bounds(by_hand.deployed(LOGISTIC, data_dir))
    train, legacy, test = by_hand.split(
        by_hand.run_sql_definition("labelled_samples", data_dir), bounds
    )

    assert report["train_rows"] == len(train)
    assert report["train_log_loss"] == pytest.approx(by_hand.log_loss(weights, train))
    min_loss = by_hand.log_loss(by_hand.fit_logistic_weights(train), train)
    assert report["train_log_loss"] < 1.0001 * min_loss
    for metric, eval_set in {"auprc": test, "auprc_legacy": legacy}.items():
        expected = by_hand.average_precision(
            eval_set.label, by_hand.log_odds(weights, eval_set)
        )
        assert report[metric] == pytest.approx(expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_backtest_uses_only_data_available_before_cutoff(request, either_session, data):
    data_dir = request.getfixturevalue(data)
    labelled = by_hand.run_sql_definition("join_labels", data_dir).dropna()
    model = by_hand.deployed(MEAN, data_dir)
    bounds = by_hand.get_period_bounds(model)
    deployed_auprc = model.auprc
    deployed_run_number = 0

    report = collect_dicts(
        queries.retraining_backtest(either_session, data_dir), "cutoff"
    )
    assert [row["cutoff"] for row in report] == list(queries.BACKTEST_CUTOFFS)
    for run_number, row in enumerate(report, 1):
        available = labelled[
            (labelled.ts_ing < row["cutoff"]) & (labelled.labelled_at < row["cutoff"])
        ]
        train, legacy, test = by_hand.split(available, bounds)
        new_auprc, legacy_auprc = (
            eval_set.label.mean() if len(eval_set) and len(train) else None
            for eval_set in (test, legacy)
        )
        should_deploy = None not in (new_auprc, legacy_auprc) and bool(
            legacy_auprc >= deployed_auprc - 0.01 and new_auprc > deployed_auprc + 0.01
        )
        split_sizes = [len(train), len(legacy), len(test)]
        assert list(row.values()) == [
            run_number,
            row["cutoff"],
            deployed_run_number,
            *split_sizes,
            new_auprc,
            legacy_auprc,
            should_deploy,
        ]
        if should_deploy:
            bounds = [
                train.ts_ing.min(),
                train.ts_ing.max(),
                test.ts_ing.min(),
                test.ts_ing.max(),
            ]
            deployed_auprc = new_auprc
            deployed_run_number = run_number
