"""Tests for reading a time period from the date-partitioned warehouse."""

import pytest

from tests.builders import timestamp_at, history, make_reading, collect_tuples
from wardlight.plans.alerts.periods import find_episodes_in_period
from wardlight.plans.warehouse.jobs import relayout
from wardlight.sources.history import Period, read_period

DAY = 86_400
PERIOD = Period(timestamp_at(10.5 * DAY), timestamp_at(12 * DAY))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse of daily temperatures. The first sensor has a fever on days 7 to 12."""
    rows = [
        make_reading(day * DAY, 41.0 if 7 <= day <= 12 else 37.0) for day in range(20)
    ]
    rows += [make_reading(day * DAY, 41.0, sensor_id="gap") for day in (8, 9, 14)]
    rows += [make_reading(day * DAY, 37.0, sensor_id="gap") for day in (7, 15)]
    rows.append(make_reading(11 * DAY, 70.0, sensor_id="gap", modality="hr"))
    return relayout(history(spark, rows), str(tmp_path))


def test_read_period_prunes_partitions_outside_period(warehouse):
    period_df = read_period(warehouse, PERIOD)

    assert len(period_df.inputFiles()) == 2
    assert collect_tuples(period_df, "ts_smp") == [(timestamp_at(11 * DAY),)] * 2


def test_episodes_crossing_period_bounds_are_complete_without_full_scan(
    warehouse, tmp_path
):
    for day in ("10", "14", "27"):
        # Corrupt partitions far from the period so that the test fails if they are read.
        (file,) = tmp_path.glob(f"*/smp_date=2026-02-{day}/*.parquet")
        file.write_bytes(b"not parquet")

    episodes_df = find_episodes_in_period(warehouse, PERIOD)

    assert collect_tuples(
        episodes_df, "sensor_id", "start_ts", "end_ts", "readings"
    ) == [
        ("bed-1", timestamp_at(7 * DAY), timestamp_at(12 * DAY), 6),
        ("gap", timestamp_at(8 * DAY), timestamp_at(14 * DAY), 3),
    ]
