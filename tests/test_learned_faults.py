"""Tests for the learned fault detector, using a synthetic sensor fleet with injected faults."""

import numpy as np
import pytest

from tests.builders import history, make_reading, collect_tuples
from wardlight.operators.learned_faults import detect_faults
from wardlight.plans.devices.queries import (
    learned_sensor_faults,
    loaner_sensor_faults,
    stuck_sensors,
)
from wardlight.session import records_to_df
from wardlight.sources.schemas import SENSORS

NUM_SAMPLES = 144
FAULT_SLICE = slice(48, 72)
RAMP = np.clip((np.arange(NUM_SAMPLES) - 48) / 24, 0, 1)


def make_healthy_fleet() -> dict[tuple[str, str], np.ndarray]:
    """Generate five-minute samples for 40 sensors, each signal a slow random walk plus noise."""
    rng = np.random.default_rng(5)
    signal_params = {"hr": (80, 2.5), "temp": (37, 0.06), "SpO2": (93, 0.8)}
    return {
        (f"bed-{i}", modality): baseline
        + rng.normal(0, noise_std / 5, NUM_SAMPLES).cumsum()
        + rng.normal(0, noise_std, NUM_SAMPLES)
        for i in range(40)
        for modality, (baseline, noise_std) in signal_params.items()
    }


def test_detects_injected_faults_without_false_positives(spark):
    fleet = make_healthy_fleet()
    fleet["bed-1", "hr"][FAULT_SLICE] = fleet["bed-1", "hr"][47]
    fleet["bed-2", "temp"][60:] += 2
    fleet["bed-3", "hr"] += 40 * RAMP
    # Patient deterioration shifts several vitals at once and is not a device fault.
    fleet["bed-4", "hr"] += 40 * RAMP
    fleet["bed-4", "temp"] += RAMP
    # Firmware with half-degree resolution legitimately repeats values far more often.
    low_resolution_ids = {f"bed-{i}" for i in range(30, 40)}
    for sensor_id in low_resolution_ids:
        fleet[sensor_id, "temp"] = np.round(fleet[sensor_id, "temp"] * 2) / 2
    rows = [
        make_reading(300 * i, value, sensor_id=sensor_id, modality=modality)
        for (sensor_id, modality), values in fleet.items()
        for i, value in enumerate(values)
    ]
    sensor_rows = [
        {"sensor_id": sensor_id, "firmware": "old"} for sensor_id in low_resolution_ids
    ]
    sensors_df = records_to_df(spark, sensor_rows, SENSORS)

    faults_df = detect_faults(history(spark, rows), sensors_df)

    assert collect_tuples(faults_df, "sensor_id", "modality", "fault") == [
        ("bed-1", "hr", "stuck"),
        ("bed-2", "temp", "jump"),
        ("bed-3", "hr", "drift"),
    ]


@pytest.mark.parametrize("minutes", [30, 60])
def test_low_frequency_sensors_are_evaluated_or_marked_not_judged(spark, minutes):
    fleet = make_healthy_fleet()
    fleet["bed-1", "hr"][FAULT_SLICE] = fleet["bed-1", "hr"][47]
    fleet["bed-2", "temp"][60:] += 2
    rows = [
        make_reading(60 * minutes * i, value, sensor_id=sensor_id, modality=modality)
        for (sensor_id, modality), values in fleet.items()
        for i, value in enumerate(values)
    ]
    rows.append(make_reading(0, 37.0, sensor_id="heard once"))

    faults_df = detect_faults(history(spark, rows), records_to_df(spark, [], SENSORS))

    assert set(collect_tuples(faults_df, "sensor_id", "modality", "fault")) == {
        ("bed-1", "hr", "stuck"),
        ("bed-2", "temp", "jump"),
        ("heard once", "temp", "not_judged"),
    }


def test_learned_stuck_faults_agree_with_rule_based_detection(spark, medium_data):
    faults_df = learned_sensor_faults(spark, medium_data).where("fault = 'stuck'")
    learned = set(collect_tuples(faults_df, "sensor_id", "modality"))
    rule_based = set(
        collect_tuples(stuck_sensors(spark, medium_data), "sensor_id", "modality")
    )

    assert len(learned & rule_based) >= max(
        10, 0.7 * len(rule_based), 0.9 * len(learned)
    )


def test_loaner_faults_include_spot_check_counts_for_fault_interval(spark, medium_data):
    faults_pdf = loaner_sensor_faults(spark, medium_data).toArrow().to_pandas()
    totals_pdf = faults_pdf.groupby("fault")[["checks", "disagreements"]].sum()

    assert (faults_pdf.disagreements <= faults_pdf.checks).all()
    assert totals_pdf.checks["stuck"] > totals_pdf.disagreements["stuck"] > 0


def test_faults_have_finite_severity_despite_duplicates_nulls_and_infinities(
    strained, awkward_data
):
    faults = collect_tuples(
        learned_sensor_faults(strained, awkward_data), "fault", "severity"
    )

    assert faults
    assert all(
        fault == "not_judged" or 1 <= severity < np.inf for fault, severity in faults
    )
