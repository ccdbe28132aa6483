"""Tests for detecting and incrementally refreshing sustained alert episodes."""

import math
import random
import re

import pytest

from tests.builders import timestamp_at, history, make_reading, collect_tuples
from tests.comparison import assert_same_table
from wardlight.operators import episodes
from wardlight.plans.alerts.jobs import EpisodeTable
from wardlight.plans.alerts.nearby_days import changes_near
from wardlight.plans.alerts.queries import fever_episode_refresh
from wardlight.plans.warehouse.jobs import relayout
from wardlight.session import records_to_df
from wardlight.sources.catalog import read_table, table_path
from wardlight.sources.schemas import PATIENT_SENSORS
from wardlight.sources.tables import Load

DAY = 86_400


def make_series(sensor_id, values, step=60):
    return [
        make_reading(index * step, value, sensor_id=sensor_id)
        for index, value in enumerate(values)
    ]


def test_episode_requires_three_consecutive_valid_readings_above_threshold(
    either_session,
):
    rows = [
        *make_series("days apart", [41, 41, 41], step=3 * 86_400),
        *make_series("two runs", [41, 41, 41, 41, 37, 40.1, 41, 41]),
        *make_series("on the limit", [41, 41, 40, 41]),
        *make_series("not a number", [41, 41, math.nan, 41, None, 41, 41]),
        *make_series("flagged", [41, 41, 41]),
        make_reading(90, 50.0, sensor_id="flagged", flag_type_code=1),
        *make_series("late row", [41, 41, 41]),
        make_reading(
            30, 41.0, sensor_id="late row", flag_type_code=4, ts_ing=timestamp_at(9999)
        ),
        *make_series("other signal", [41, 41, 41]),
        make_reading(30, 20.0, sensor_id="other signal", modality="hr"),
    ]
    episodes_df = episodes.sustained_episodes(history(either_session, rows))

    assert collect_tuples(
        episodes_df, "sensor_id", "start_ts", "end_ts", "readings"
    ) == [
        ("days apart", timestamp_at(0), timestamp_at(6 * 86_400), 3),
        ("other signal", timestamp_at(0), timestamp_at(120), 3),
        ("two runs", timestamp_at(0), timestamp_at(180), 4),
        ("two runs", timestamp_at(300), timestamp_at(420), 3),
    ]


def test_patient_episode_spans_sensor_swaps_but_not_patients(spark):
    assignment_periods = [(1, "a", 0, 100), (1, "b", 100, 130), (2, "b", 130, None)]
    assignments = [
        dict(
            patient_id=patient,
            sensor_id=sensor,
            start_date=timestamp_at(start),
            end_date=end and timestamp_at(end),
        )
        for patient, sensor, start, end in assignment_periods
    ]
    history_df = history(
        spark, [*make_series("a", [41, 42]), *make_series("b", [37, 37, 41, 41, 41])]
    )
    episodes_df = episodes.find_patient_fever_episodes(
        history_df, records_to_df(spark, assignments, PATIENT_SENSORS)
    )

    assert collect_tuples(
        episodes_df, "patient_id", "readings", "sensor_count", "peak_temp"
    ) == [(1, 3, 2, 42)]


def test_refresh_extends_removes_and_adds_episodes_idempotently(spark, tmp_path):
    existing_df = history(
        spark,
        [
            *make_series("grows", [41, 41, 41]),
            *make_series("breaks", [41, 41, 41]),
            *make_series("idle", [41, 41, 41]),
            *make_series("starts", [41, 41]),
        ],
    )
    new_df = history(
        spark,
        [
            make_reading(500, 41.0, sensor_id="grows"),
            make_reading(30, 41.0, sensor_id="breaks", flag_type_code=4),
            make_reading(500, 41.0, sensor_id="starts"),
        ],
    )
    table = EpisodeTable(spark, str(tmp_path))
    table.rebuild(existing_df)

    for _ in range(2):
        table.refresh(existing_df, new_df, Load("monday"))
        episode_lengths = collect_tuples(table.read(), "sensor_id", "readings")
        assert episode_lengths == [("grows", 4), ("idle", 3), ("starts", 3)]


def test_incremental_changes_match_full_recompute(spark):
    rng = random.Random(11)

    def make_random_history(count, first_seq):
        rows = []
        for seq in range(first_seq, first_seq + count):
            row = make_reading(
                1200 * rng.randrange(40), rng.choice([37.0, 41.0, 41.0]), seq=seq
            )
            row["sensor_id"] = f"bed-{rng.randrange(200)}"
            rows.append(row | {"ts_smp": None} if rng.random() < 0.05 else row)
        return history(spark, rows)

    existing_df = make_random_history(5000, 0)
    new_df = make_random_history(300, 5000)
    stored_df, recomputed_df = map(
        episodes.sustained_episodes, (existing_df, existing_df.union(new_df))
    )
    expected = (
        episodes.compare_episodes(stored_df, recomputed_df)
        .filter("change != 'kept'")
        .toArrow()
    )

    assert expected.num_rows > 100
    assert_same_table(
        episodes.episode_changes(stored_df, existing_df, new_df).toArrow(), expected
    )


@pytest.mark.parametrize("sensors, new_days", [(150, range(30)), (8, [2, 15, 29, 30])])
def test_changes_from_nearby_partitions_match_full_recompute(
    spark, tmp_path, sensors, new_days
):
    rng = random.Random(sensors)

    def make_random_history(count, first_seq, days):
        rows = []
        for seq in range(first_seq, first_seq + count):
            seconds = rng.choice(days) * DAY + 1800 * rng.randrange(48)
            row = make_reading(seconds, rng.choice([37.0, 41.0, 41.0, 41.0]), seq=seq)
            row["sensor_id"] = f"bed-{rng.randrange(sensors)}"
            rows.append(row | {"ts_smp": None} if rng.random() < 0.05 else row)
        return history(spark, rows)

    existing_df = make_random_history(3000, 0, range(30))
    new_df = make_random_history(200, 3000, new_days)
    stored_df, recomputed_df = map(
        episodes.sustained_episodes, (existing_df, existing_df.union(new_df))
    )
    expected = (
        episodes.compare_episodes(stored_df, recomputed_df)
        .filter("change != 'kept'")
        .toArrow()
    )

    changes_df = changes_near(stored_df, relayout(existing_df, str(tmp_path)), new_df)

    assert expected.num_rows > 50
    assert_same_table(changes_df.toArrow(), expected)


def test_refresh_reads_only_partitions_near_new_readings(spark, tmp_path, monkeypatch):
    temperatures = [37] * 3 + [41] * 3 + [37] * 20 + [41] * 4
    existing_df = history(spark, make_series("bed-1", temperatures, step=DAY))
    late_row = make_reading(4 * DAY + 60, 37)
    no_op_row = make_reading(13 * DAY, 37)
    latest_row = make_reading(30 * DAY, 41)
    warehouse = relayout(existing_df, str(tmp_path / "warehouse"))
    table = EpisodeTable(spark, str(tmp_path / "episodes"))
    table.rebuild(existing_df)
    original_read, input_files = warehouse.read, []

    def spy_read(days):
        input_files.extend((df := original_read(days)).inputFiles())
        return df

    monkeypatch.setattr(warehouse, "read", spy_read)
    table.refresh(
        warehouse, history(spark, [late_row, no_op_row, latest_row]), Load("monday")
    )

    assert collect_tuples(table.read(), "start_ts", "readings") == [
        (timestamp_at(26 * DAY), 5)
    ]
    # The scan expands around days 4 and 30 by one day, then by four more. Day 13 affects no episode.
    assert sorted(re.search("smp_date=([^/]+)", path)[1] for path in input_files) == [
        str(timestamp_at(day * DAY).date()) for day in (*range(10), *range(25, 30))
    ]


def test_refresh_from_partitioned_warehouse_matches_refresh_from_export(
    spark, small_data, tmp_path
):
    data_dir = str(tmp_path)
    relayout(
        read_table(spark, small_data, "vitals_history"),
        table_path(data_dir, "vitals_history"),
    )
    for name in ("packets", "stream_data"):
        read_table(spark, small_data, name).write.parquet(table_path(data_dir, name))

    expected = fever_episode_refresh(spark, small_data).toArrow()

    assert_same_table(fever_episode_refresh(spark, data_dir).toArrow(), expected)
