"""Tests for dashboard query parameters and decoding of exported cells."""

import math
import struct
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import (
    timestamp_at,
    column,
    history,
    make_hot_table,
    make_reading,
    collect_tuples,
)
from wardlight.functions.binary import decode_big_endian_long, bits_to_double
from wardlight.operators import bedside, summaries
from wardlight.session import records_to_df


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(), min_size=200, max_size=200))
def test_double_decoding_is_bit_exact(spark, numbers):
    numbers = [*numbers, -0.0, 5e-324, -math.inf, math.nan]
    cells = [
        {"seq": seq, "cell": struct.pack(">d", number)}
        for seq, number in enumerate(numbers)
    ]
    decoded_df = (
        records_to_df(spark, cells, "seq long, cell binary")
        .withColumn("bits", decode_big_endian_long("cell"))
        .withColumn("number", bits_to_double(col("bits")))
    )

    expected = [None if math.isnan(number) else number for number in numbers]
    assert list(map(repr, column(decoded_df, "number"))) == list(map(repr, expected))


def test_recent_rows_are_filtered_by_period_sensors_and_reference_time(spark):
    rows = [
        {"sensor_id": sensor, "ts_smp": timestamp_at(seconds)}
        for sensor in "ab"
        for seconds in (0, 1, 60, 61)
    ]
    recent_df = bedside.get_recent_rows(
        make_hot_table(spark, *rows), timedelta(minutes=1), ["a"], now=timestamp_at(60)
    )

    assert collect_tuples(recent_df, "sensor_id", "age_ms") == [("a", 0), ("a", 59_000)]


def test_rolling_window_includes_both_bounds_and_tied_timestamps(either_session):
    points = [(0, 39.0), (4, 35.0), (7, 36.0), (7, 38.0), (7.001, 37.0), (30, 34.0)]
    history_df = history(either_session, [make_reading(*point) for point in points])
    rolling_df = summaries.compute_rolling_statistics(history_df, timedelta(seconds=7))

    assert collect_tuples(
        rolling_df, "ts_smp", "readings", "rolling_mean", "rolling_max"
    ) == [
        (timestamp_at(0), 1, 39.0, 39.0),
        (timestamp_at(4), 2, 37.0, 39.0),
        (timestamp_at(7), 4, 37.0, 39.0),
        (timestamp_at(7.001), 4, 36.5, 38.0),
        (timestamp_at(30), 1, 34.0, 34.0),
    ]
