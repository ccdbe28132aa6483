"""Tests that compare approximate and iterative queries with exact results on the same data."""

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.builders import collect_dicts
from tests.comparison import run_sql
from wardlight.operators.drift import INITIAL_CENTROIDS
from wardlight.plans.devices.queries import (
    active_sensor_counts,
    ingest_delay_percentiles,
)
from wardlight.plans.monitoring.queries import multivariate_drift
from wardlight.plans.warehouse.queries import vitals_percentiles


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantile_rank(values: pd.Series, estimate: float, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values)
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values)


def test_vitals_percentiles_are_within_rank_tolerance(strained, data_dir):
    readings = by_hand.run_sql_definition("valid_readings", data_dir)
    groups = dict(list(readings.groupby(["modality", readings.ts_smp.dt.date]).value))
    groups |= {
        (modality, None): values
        for modality, values in readings.groupby("modality").value
    }

    for row in collect_dicts(vitals_percentiles(strained, data_dir)):
        values = groups.pop((row["modality"], row["smp_date"]))
        assert row["readings"] == len(values)
        assert (row["value_min"], row["value_max"]) == (min(values), max(values))
        for percentile in (5, 50, 95, 99):
            assert_quantile_rank(values, row[f"p{percentile:02}"], percentile / 100)
    assert not groups


def test_ingest_delay_percentiles_are_within_rank_tolerance(strained, data_dir):
    sql = """
        SELECT DISTINCT sensor_id, seq, ts_smp, ts_ing, coalesce(firmware, 'unknown') AS firmware,
               (epoch_us(ts_ing) - epoch_us(ts_smp)) / 1000 AS delay
        FROM vitals_history LEFT JOIN sensors USING (sensor_id)
        WHERE flag_type_code <= 2 AND ts_smp IS NOT NULL
    """
    samples = run_sql(sql, data_dir).to_pandas()
    groups = dict(list(samples.groupby([samples.ts_ing.dt.date, "firmware"]).delay))

    for row in collect_dicts(ingest_delay_percentiles(strained, data_dir)):
        delays = groups.pop((row["ing_date"], row["firmware"]))
        assert (row["samples"], row["max_ms"]) == (len(delays), max(delays))
        for percentile in (50, 90, 99):
            assert_quantile_rank(delays, row[f"p{percentile}_ms"], percentile / 100)
    assert not groups


def test_approximate_distinct_sensor_counts_are_within_tolerance(strained, data_dir):
    history = run_sql("SELECT * FROM vitals_history", data_dir).to_pandas()
    ingest_dates = history.ts_ing.dt.date
    report = collect_dicts(active_sensor_counts(strained, data_dir), "ing_date")

    assert [row["ing_date"] for row in report] == sorted(set(ingest_dates))
    for row in report:
        daily_mask = ingest_dates == row["ing_date"]
        cumulative_mask = ingest_dates <= row["ing_date"]
        masks = {
            "sensors_day": daily_mask,
            "clock_fault_sensors": daily_mask & (history.flag_type_code >= 3),
            "sensors_week": cumulative_mask
            & (ingest_dates >= row["ing_date"] - pd.Timedelta(days=6)),
            "sensors_to_date": cumulative_mask,
        }
        assert row["row_count"] == daily_mask.sum()
        for name, mask in masks.items():
            assert row[name] == pytest.approx(
                history.sensor_id[mask].nunique(), rel=0.02
            )


def test_drift_clusters_match_ten_iterations_of_reference_k_means(strained, data_dir):
    points = by_hand.run_sql_definition("complete_cases", data_dir)
    model = by_hand.deployed("mean", data_dir)
    baseline = points[points.ts_ing.between(model.train_start_ts, model.train_end_ts)]
    current = points[points.ts_ing > model.test_end_ts]
    centroids = np.array(INITIAL_CENTROIDS)

    def assign_clusters(samples):
        offsets = (samples[by_hand.VITALS].to_numpy()[:, None] - centroids) / [15, 1, 3]
        return (offsets**2).sum(axis=2).argmin(axis=1)

    for _ in range(10):
        for cluster, members in baseline.groupby(assign_clusters(baseline)):
            centroids[cluster] = members[by_hand.VITALS].mean()
    proportions = [
        np.bincount(assign_clusters(samples), minlength=4) / len(samples)
        for samples in (baseline, current)
    ]

    actual = [
        list(row.values())
        for row in collect_dicts(multivariate_drift(strained, data_dir), "state")
    ]
    np.testing.assert_allclose(
        actual, np.column_stack([[1, 2, 3, 4], centroids, *proportions])
    )
