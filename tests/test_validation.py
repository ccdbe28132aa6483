"""Tests for sample validation flags and routing to the stores."""

import math

from tests.builders import (
    ABSENT,
    timestamp_at,
    column,
    make_hot_table,
    make_packet_line,
    packets,
    collect_dicts,
    collect_tuples,
)
from wardlight.operators import routing, validation
from wardlight.session import records_to_df
from wardlight.sources.schemas import SAMPLES


def validate_lines(spark, lines, *hot_rows):
    high_water_marks = validation.last_seen(make_hot_table(spark, *hot_rows))
    return validation.validate(
        validation.decode(packets(spark, lines)), high_water_marks
    )


def collect_flags(spark, lines, *hot_rows):
    return [
        ",".join(flags)
        for flags in column(validate_lines(spark, lines, *hot_rows), "flags")
    ]


def test_range_checks_are_inclusive_and_preserve_flagged_values(spark):
    temperatures = [25, 45, 24.9, 45.1, math.inf, None]
    samples_df = validate_lines(
        spark, [make_packet_line(body_temperature=value) for value in temperatures]
    )

    assert column(samples_df, "temp") == temperatures
    assert column(samples_df, "flags") == [[], [], *[["temp_INV"]] * 3, ["temp_NAN"]]


def test_flags_have_fixed_order_and_distinguish_malformed_lines(spark):
    multi_error_line = make_packet_line(
        event_timestamp=ABSENT, heart_rate=1000, spO2=None, battery_level=-5
    )

    assert collect_flags(spark, [multi_error_line, "{}", "not-json"]) == [
        "TS_INV,hr_INV,SpO2_NAN,battery_INV",
        "TS_INV,hr_NAN,temp_NAN,SpO2_NAN,battery_NAN",
        "TS_INV,heart_rate_NAN,body_temperature_NAN,spO2_NAN,battery_level_NAN",
    ]


def test_rejected_timestamps_do_not_update_high_water_mark(either_session):
    sample_times = [10, 5, 7, 10, 1000.000001, 11, 1000]
    expected = ["", "TS_IMP", "TS_IMP", "", "TS_IMP", "", ""]

    assert (
        collect_flags(
            either_session, [make_packet_line(seconds) for seconds in sample_times]
        )
        == expected
    )


def test_high_water_marks_are_per_sensor_and_initialized_from_hot_table(spark):
    lines = [
        make_packet_line(49),
        make_packet_line(50),
        make_packet_line(1, sensor_id="BED-1"),
    ]
    lines += [make_packet_line(9, sensor_id=None), make_packet_line(2, sensor_id=None)]

    assert collect_flags(
        spark, lines, {"ts_smp": timestamp_at(50)}, {"ts_smp": timestamp_at(3)}
    ) == ["TS_IMP", "", "", "", ""]


def test_new_sensor_high_water_mark_defaults_to_placeholder_timestamp(spark):
    assert collect_flags(
        spark, [make_packet_line(event_timestamp="1969-12-31T23:59:59")]
    ) == ["TS_IMP"]


def test_clock_faults_report_reason_and_offset(spark):
    faults_df = validation.find_clock_faults(
        validate_lines(
            spark, [make_packet_line(10), make_packet_line(7.5), make_packet_line(1001)]
        )
    )

    assert collect_tuples(faults_df, "seq", "reason", "last_accepted", "off_by_us") == [
        (1, "late", timestamp_at(10), 2_500_000),
        (2, "future", timestamp_at(10), 1_000_000),
    ]


def test_routes_samples_to_hot_table_health_log_or_both(spark):
    samples_df = validate_lines(
        spark,
        [
            make_packet_line(10),
            make_packet_line(5),
            make_packet_line(20, heart_rate=400.5),
        ],
    )

    assert collect_tuples(routing.to_hot_rows(samples_df), "seq", "hr") == [
        (0, 72),
        (2, 400.5),
    ]
    health_rows = collect_tuples(
        routing.to_health_rows(samples_df), "seq", "hr", "temp"
    )
    assert health_rows == [(1, 72, 36.9), (2, 400.5, None)]


def test_unknown_flag_only_affects_health_log(spark):
    sample = {
        "seq": 1,
        "sensor_id": "bed-1",
        "ts_smp": timestamp_at(0),
        "ts_ing": timestamp_at(1),
        "hr": 70.0,
    }
    samples_df = records_to_df(
        spark, [sample | {"flags": ["LEAD_OFF"], "temp": math.nan}], SAMPLES
    )

    assert column(routing.to_hot_rows(samples_df), "hr") == [70.0]
    assert column(routing.to_health_rows(samples_df), "flags") == [["LEAD_OFF"]]
    warehouse_rows = collect_tuples(
        routing.warehouse_rows(samples_df), "value", "flag_type_code"
    )
    assert set(warehouse_rows) == {(70, 0), (None, 0)}


def test_last_packet_per_millisecond_replaces_entire_hot_row(spark):
    samples_df = validate_lines(
        spark, [make_packet_line(1.0002), make_packet_line(1.0007, heart_rate=None)]
    )

    assert collect_tuples(routing.to_hot_rows(samples_df), "seq", "ts_smp", "hr") == [
        (1, timestamp_at(1), None)
    ]
    assert routing.warehouse_rows(samples_df).count() == 8


def test_timestamp_flag_codes_take_precedence_over_value_flag_codes(spark):
    lines = [
        make_packet_line(9),
        make_packet_line(9, spO2=120),
        make_packet_line(9, spO2=None),
    ]
    lines += [
        make_packet_line(spO2=120, event_timestamp=""),
        make_packet_line(1, spO2=120),
    ]
    warehouse_df = routing.warehouse_rows(validate_lines(spark, lines))

    assert column(warehouse_df.filter("modality = 'SpO2'"), "flag_type_code") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert column(warehouse_df.filter("modality = 'hr'"), "flag_type_code") == [
        0,
        0,
        0,
        3,
        4,
    ]


def test_only_packets_without_sensor_id_are_quarantined_with_raw_line(spark):
    lines = [
        "",
        " {broken ",
        make_packet_line(sensor_id=None),
        make_packet_line(sensor_id=""),
    ]
    rows = collect_dicts(
        routing.to_quarantine_rows(validate_lines(spark, lines)), "seq"
    )

    assert [row["line"] for row in rows] == lines[:3]
    assert [row["reason"] for row in rows] == ["malformed", "malformed", "no_sensor"]
