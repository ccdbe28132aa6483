"""Boundary-condition tests for queries, with hand-calculated expected results."""

import math

import pytest

from tests.awkward import write_tables
from tests.builders import timestamp_at, make_reading, collect_tuples
from wardlight.directory import all_queries

HOUR, DAY = 3600, 86_400


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns as sorted tuples."""

    def run_query(
        name: str, columns: str, history=(), options=(), **tables
    ) -> list[tuple]:
        history_rows = [{"seq": seq} | row for seq, row in enumerate(history)]
        data_dir = write_tables(str(tmp_path), vitals_history=history_rows, **tables)
        return collect_tuples(
            all_queries()[name](spark, data_dir, *options), *columns.split()
        )

    return run_query


def make_stay(
    start: float, end: float | None, patient: int = 1, sensor_id: str = "bed-1"
) -> dict:
    dates = {"start_date": timestamp_at(start), "end_date": end and timestamp_at(end)}
    return {"patient_id": patient, "sensor_id": sensor_id, **dates}


def make_wide_row(seconds: float, sensor_id: str = "bed-1", **values) -> dict:
    timestamps = {"ts_smp": timestamp_at(seconds), "ts_ing": timestamp_at(seconds)}
    return {
        "sensor_id": sensor_id,
        "seq": int(seconds),
        "flags": ["hr_NAN"],
        **timestamps,
        **values,
    }


def test_gap_of_exactly_30_minutes_is_not_an_outage(answer):
    readings = [make_reading(seconds, 37.0) for seconds in (-5, 1800, 3601, 10_000)]
    columns = "outages downtime_s downtime_pct longest_silence_s"

    result = answer(
        "sensor_downtime", columns, readings, patient_sensors=[make_stay(0, 10_000)]
    )

    assert result == [(2, 1801 + 6399, 82, 6399)]


def test_completeness_merges_overlapping_stays_and_deduplicates_samples(answer):
    samples = [make_reading(seconds, 37.0) for seconds in (-100, 0, 0, 199, 400)]
    samples.append(make_reading(300, 37.0, flag_type_code=4))
    tables = {
        "patient_sensors": [make_stay(-100, 200), make_stay(100, 400, patient=2)],
        "sensors": [{"sensor_id": "bed-1", "sampling_frequency": 0.01}],
    }

    result = answer(
        "sampling_completeness", "in_use_s received completeness", samples, **tables
    )

    assert result == [(100, 1, 1), (400, 2, 0.5)]


def test_cohort_vitals_weights_patients_equally(answer):
    readings = [
        make_reading(seconds, value)
        for seconds, value in enumerate([36.0, 36.0, 39.0, 40.0])
    ]
    tables = {
        "patient_sensors": [make_stay(0, None), make_stay(3, None, patient=2)],
        "patients": [
            {"patient_id": 1, "sex": " f", "birth_year": 1986},
            {"patient_id": 2, "sex": "F", "birth_year": 1962},
        ],
    }
    columns = "sex age_band patient_count readings mean_of_means median_peak"

    result = answer("cohort_vitals", columns, readings, **tables)

    assert result == [("F", "40-64", 2, 4, 38.5, 39.5)]


def test_stuck_sensors_detects_six_equal_readings_ignoring_flagged_rows(answer):
    values = [70.0] * 5 + [71.0] * 6
    hr_readings = [
        make_reading(seconds, value, modality="hr")
        for seconds, value in enumerate(values)
    ]
    hr_readings += [
        hr_readings[0],
        make_reading(7.5, 400.0, modality="hr", flag_type_code=1),
    ]

    assert answer("stuck_sensors", "start_ts end_ts readings", hr_readings) == [
        (timestamp_at(5), timestamp_at(10), 6)
    ]


def test_battery_cycle_continues_after_five_point_rise_or_two_hour_gap(answer):
    levels = [(0, 80.0), (2, 60.0), (3, 65.0), (4, 70.5), (6.5, 70.0)]
    readings = [
        make_reading(hours * HOUR, level, modality="battery") for hours, level in levels
    ]

    result = answer("battery_cycles", "start_ts readings drain_per_hour", readings)

    assert result == [
        (timestamp_at(0), 3, 5),
        (timestamp_at(4 * HOUR), 1, None),
        (timestamp_at(6.5 * HOUR), 1, None),
    ]


def test_reconciliation_treats_missing_values_as_equal_and_uses_latest_packet(answer):
    warehouse_rows = [
        make_reading(1, 36.0),
        make_reading(1, 37.0),
        make_reading(2, 37.0),
        make_reading(3, 37.0),
    ]
    hot_rows = [
        make_wide_row(1, temp=37.0, hr=math.nan),
        make_wide_row(2, temp=37.5, spo2=97.0),
        make_wide_row(4),
    ]

    result = answer(
        "store_reconciliation",
        "problem modalities",
        warehouse_rows,
        [timestamp_at(0)],
        stream_data=hot_rows,
    )

    assert result == [
        ("missing_in_hot", None),
        ("missing_in_warehouse", None),
        ("values_differ", "temp,SpO2"),
    ]


def test_score_on_bin_edge_falls_in_higher_bin(answer):
    scores = [
        (0, 0.25),
        (0, 0.3),
        (DAY, 0.2),
        (DAY, 0.3),
        (DAY, 0.3),
        (DAY, 0.39),
        (DAY, None),
    ]
    predictions = [
        make_wide_row(
            0,
            request_id=request_id,
            model_version=1,
            scored_at=timestamp_at(seconds),
            score=score,
        )
        for request_id, (seconds, score) in enumerate(scores)
    ]

    result = answer(
        "score_drift",
        "predictions psi drifted",
        prediction_log=[*predictions, predictions[0]],
    )

    assert result == [(2, 0, False), (4, pytest.approx(0.25 * math.log(3)), True)]


def test_status_board_includes_silent_and_unregistered_sensors(answer):
    tables = {
        "stream_data": [
            make_wide_row(0, battery=50.0),
            make_wide_row(200, battery=101.0),
            make_wide_row(199, "stray"),
        ],
        "health_check": [make_wide_row(2000, "loud"), make_wide_row(-1600, "loud")],
        "sensors": [{"sensor_id": "bed-1"}, {"sensor_id": "spare"}],
    }
    columns = "sensor_id registered status battery events_last_hour"

    assert answer("sensor_status_board", columns, **tables) == [
        ("bed-1", True, "online", 50, 0),
        ("loud", False, "online", None, 1),
        ("spare", True, "silent", None, 0),
        ("stray", False, "offline", None, 0),
    ]


def test_plot_grid_includes_empty_slots_and_averages_only_valid_values(answer):
    hot_rows = [
        make_wide_row(0, hr=60.0),
        make_wide_row(1, hr=351.0),
        make_wide_row(899, hr=80.0),
        make_wide_row(900, hr=90.0),
    ]
    tables = {"stream_data": hot_rows, "health_check": [make_wide_row(1799)]}

    grid = answer(
        "vitals_plot_grid",
        "slot_start samples hr_mean state",
        options=[timestamp_at(0)],
        **tables,
    )

    assert grid[:2] == [
        (timestamp_at(0), 3, 70, "ok"),
        (timestamp_at(900), 1, 90, "degraded"),
    ]
    assert grid[2:] == [
        (timestamp_at(900 * slot), 0, None, "no_data") for slot in range(2, 96)
    ]


def test_fever_episode_bounds_are_inclusive_and_lookback_excludes_its_end(answer):
    readings = [
        make_reading(seconds, value)
        for seconds, value in [(0, 41.0), (60, 42.0), (120, 41.0)]
    ]
    heart_rates = [(-7201, 50.0), (-7200, 70.0), (0, 100.0), (120, 120.0), (121, 200.0)]
    readings += [
        make_reading(seconds, value, modality="hr") for seconds, value in heart_rates
    ]
    columns = "peak_temp hr_readings hr_mean spo2_min hr_before"

    assert answer("fever_episode_context", columns, readings) == [
        (42, 2, 110, None, 70)
    ]


def test_spot_check_agreement_deduplicates_checks_and_excludes_out_of_range_values(
    answer,
):
    readings = [
        make_reading(seconds, value) for seconds, value in enumerate([37.0, 38.0, 37.0])
    ]
    manual_readings = [
        make_reading(0, 36.5),
        make_reading(0, 36.5),
        make_reading(1, 36.5),
        make_reading(2, 370.0),
    ]
    checks = [
        row | {"check_id": check_id} for check_id, row in enumerate(manual_readings)
    ]

    result = answer(
        "spot_check_agreement",
        "checks disagreements bias",
        readings,
        spot_checks=checks,
    )

    assert result == [(2, 1, 1)]
