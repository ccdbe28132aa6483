"""Tests for parsing raw packet lines. All corrupted lines are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

from tests.builders import (
    ABSENT,
    column,
    make_packet_line,
    packets,
    collect_dicts,
    collect_tuples,
)
from wardlight.domain import PLACEHOLDER_TIME
from wardlight.operators import validation


def parse_column(spark, lines, column_name):
    return column(
        validation.with_event_time(validation.parse_lines(packets(spark, lines))),
        column_name,
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_only_single_complete_json_object_is_well_formed(spark):
    valid_lines = ["{}", ' {"a": 1}\t\r\n', '{"a": NaN, "b": [-Infinity]}']
    valid_lines += ['{"a": "+INF"}', '{"damage": 1}']
    malformed_lines = [
        *("", " ", "not-json", "null", "5", '"{}"', "[]", "[{}]"),
        *("{'a': 1}", "{a: 1}", '{"a": 1,}'),
        *(
            '{"a": 1',
            '{"a": 01}',
            '{"a": +Infinity}',
            '{"a": -INF}',
            '{"a": nan}',
            '{"a": 1/**/}',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{}]}",
            '{},{"sensor_id": "x"}]}',
            '{"sensor_id": "x\t}',
        ),
    ]
    actual = dict(
        zip(
            valid_lines + malformed_lines,
            parse_column(spark, valid_lines + malformed_lines, "malformed"),
        )
    )
    assert actual == dict.fromkeys(valid_lines, False) | dict.fromkeys(
        malformed_lines, True
    )


def test_size_alone_does_not_make_packet_malformed(spark):
    members = [
        f'"n": {"7" * 1200}',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"{"k" * 60_000}": 1',
    ]
    members.append(f'"{"k" * 60_000}\\x": 1')
    lines = [f"{make_packet_line()[:-1]}, {member}}}" for member in members]

    assert parse_column(spark, lines, "hr") == [72, 72, 72, None]


def test_malformed_flag_matches_python_json_parser_on_fuzzed_lines(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(20_000):
        line = make_packet_line(
            note='a "b" \\ é', link={"band": [1.5e3, None, True]}, heart_rate=math.nan
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line) + 1)
            insertion = rng.choice(["", *"{}[]\",:\\' \t0-.eE"])
            line = line[:offset] + insertion + line[offset + rng.choice([0, 1, 1, 9]) :]
        lines.append(line)

    results = zip(lines, parse_column(spark, lines, "malformed"))
    assert [
        line for line, malformed in results if malformed == is_json_object(line)
    ] == []


def test_parses_measurements_from_numbers_and_numeric_strings(spark):
    finite_cases = [
        (5, 5.0),
        ("5.5", 5.5),
        (" +3.7E1 ", 37.0),
        (".5", 0.5),
        ("5.", 5.0),
        (-1, -1.0),
    ]
    infinite_cases = [(math.inf, math.inf), (-math.inf, -math.inf)]
    infinite_cases += [("INF", math.inf), ("1e999", math.inf)]
    missing_values = [ABSENT, None, math.nan, True, [5], {}]
    missing_values += ["nan", "", "abc", "36,8", "41f", "0x1p3", "1_0", '"Infinity"']
    cases = (
        finite_cases
        + infinite_cases
        + [(raw_value, None) for raw_value in missing_values]
    )

    actual = parse_column(
        spark, [make_packet_line(heart_rate=raw_value) for raw_value, _ in cases], "hr"
    )
    assert actual == [expected for _, expected in cases]


def test_matches_exact_top_level_keys_and_keeps_last_duplicate(spark):
    cases = {
        '{"sensor_id": " r\\u00e9a "}': " réa ",
        '{"sensor_id": ""}': "",
        '{"sensor_id": 17}': "17",
        '{"sensor_id": 1772668800.50}': "1772668800.50",
        '{"sensor_id": "1.50"}': "1.50",
        '{"sensor_id": NaN}': "NaN",
        '{"sensor_id": 1.50, "link": {"sensor_id": 2}}': "1.50",
        '{"sensor_id": 1, "note": "\\"sensor_id\\": 3,", "sensor\\u005Fid" : -0 }': "-0",
        '{"sensor_id": 1e999}': "1e999",
        '{"sensor_id": [1, 2.50, {"a": "]"}], "b": 1}': '[1, 2.50, {"a": "]"}]',
        '{"sensor_id": "\\"NaN\\""}': '"NaN"',
        '{"sensor_id": "a", "sensor_id": "b"}': "b",
        '{"sensor_id": "a", "sensor_id": null}': None,
        '{"Sensor_ID": "a"}': None,
        '{"limits": {"sensor_id": "a"}}': None,
    }
    assert dict(zip(cases, parse_column(spark, cases, "sensor_id"))) == cases


def test_event_times_are_parsed_as_utc_in_any_session_timezone(either_session):
    valid_timestamps = [
        *("2026-01-27", "2026-01-27T13", "2026-01-27 13:50", "2026-01-27T13:50Z"),
        *(
            "20260127T135050",
            "2026-01-27 13:50:50.1-03:30",
            "2026-01-27T13:50:50.771629",
        ),
        *(
            "2026-01-27T13:50:50,5",
            "2026-01-27T13:50:50.123456789Z",
            "20260127T135050.25-0330",
        ),
        *("2026-01-01T00:00:00+02:00", "2026-01-01T00-05", "2026-01-01T00:00:00+23:59"),
        *("2024-02-29T00:00:00", "1969-12-31T23:59:59.999999"),
    ]
    expected = [datetime.fromisoformat(text) for text in valid_timestamps]
    expected = [ts if ts.tzinfo else ts.replace(tzinfo=UTC) for ts in expected]

    lines = [make_packet_line(event_timestamp=text) for text in valid_timestamps]
    assert parse_column(either_session, lines, "ts_smp") == expected


def test_invalid_event_times_fall_back_to_placeholder(spark):
    invalid_timestamps = [
        *(
            ABSENT,
            None,
            "",
            1769521850000,
            20260127,
            "2026",
            "2026-01",
            "2026-1-1",
            "13:50:50",
        ),
        *(
            "2026-02-30T00:00:00",
            "2026-01-27T24:00",
            "2026-01-27T13:50:60",
            "2026-01-27T13:50.5",
        ),
        *("2026-01-27T24:00:00", "2026-01-27T13:60:00Z", "2026-01-27T13:50:50+01:60"),
        *(
            "2026-01-27Z",
            " 2026-01-27",
            "2026-01-27\n",
            "2026-01-27T13:50:50 UTC",
            "0000-01-01",
        ),
        *(
            "2026-01-27;13",
            "２０２６-01-27",
            "1970-01-01T00:00:00Z",
            "1970-01-01T01:00+01:00",
        ),
    ]
    lines = [make_packet_line(event_timestamp=text) for text in invalid_timestamps]
    decoded_df = validation.decode(packets(spark, lines))

    assert set(collect_tuples(decoded_df, "ts_smp", "ts_invalid")) == {
        (PLACEHOLDER_TIME, True)
    }


def test_key_profile_distinguishes_numeric_strings_from_numbers(spark):
    lines = [
        '{"sensor_id": "a", "spO2": "97", "x": 1, "x": [], "\\u0078 ": "true"}',
        '{"sensor_id": "b", "spO2": NaN, "x": {"spO2": null}}',
        '{"spO2": 97}',
        '{"spO2": 97} and more',
    ]
    profile = collect_dicts(validation.profile_json_keys(packets(spark, lines)))

    stat_columns = ("packet_count", "sensor_count", "expected")
    actual = {
        (row["field_name"], row["json_type"]): tuple(map(row.get, stat_columns))
        for row in profile
    }
    assert actual == {
        ("sensor_id", "string"): (2, 2, True),
        ("spO2", "string"): (1, 1, True),
        ("spO2", "number"): (2, 1, True),
        ("x", "array"): (1, 1, False),
        ("x", "object"): (1, 1, False),
        ("x ", "string"): (1, 1, False),
    }
