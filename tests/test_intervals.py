"""Tests that compare interval joins with brute-force reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import collect_dicts, collect_tuples
from wardlight.operators import intervals
from wardlight.session import records_to_df

SPAN_SCHEMA = "sensor_id string, id long, span_start long, span_end long"
POINT_SCHEMA = "sensor_id string, time long, value long"
TIMES = range(-5, 130)

rng = random.Random(7)
SPANS = [
    {
        "sensor_id": rng.choice("aaab"),
        "id": i,
        "span_start": (start := rng.randrange(60)),
        "span_end": start + rng.choice([-3, 0, 1, 2, 5, 60]),
    }
    for i in range(150)
]
POINTS = [
    {"sensor_id": rng.choice("aaabc"), "time": rng.choice([None, *TIMES]), "value": i}
    for i in range(400)
] + [{"sensor_id": "a", "time": 30, "value": 1}] * 200


def covers(span, sensor_id, time):
    return span["sensor_id"] == sensor_id and time in range(
        span["span_start"], span["span_end"]
    )


def find_covering_spans(spans, sensor_id, time):
    return [span for span in spans if covers(span, sensor_id, time)]


@pytest.fixture
def spans(either_session):
    return records_to_df(either_session, SPANS, SPAN_SCHEMA)


@pytest.fixture
def points(either_session):
    return records_to_df(either_session, POINTS, POINT_SCHEMA)


def test_aggregates_points_within_each_span(spans, points):
    aggregations = {"total": (F.sum, col("value")), "top": (F.max, col("value"))}
    actual = collect_tuples(
        intervals.aggregate_spans(spans, points, "time", aggregations),
        "id",
        "total",
        "top",
    )

    expected = []
    for span in SPANS:
        values = [
            point["value"]
            for point in POINTS
            if covers(span, point["sensor_id"], point["time"])
        ]
        expected.append(
            (span["id"], sum(values) if values else None, max(values, default=None))
        )
    assert actual == expected


def test_flatten_spans_returns_disjoint_spans_with_overlap_aggregates(spans):
    aggregations = {"depth": (F.sum, lit(1)), "top": (F.max, col("id"))}
    flattened = collect_dicts(intervals.flatten_spans(spans, aggregations))

    for sensor_id in "ab":
        for time in TIMES:
            ids = [span["id"] for span in find_covering_spans(SPANS, sensor_id, time)]
            actual = [
                (span["depth"], span["top"])
                for span in find_covering_spans(flattened, sensor_id, time)
            ]
            assert actual == ([(len(ids), max(ids))] if ids else [])


def test_trim_overlaps_preserves_coverage_without_overlap(spans):
    trimmed = collect_dicts(intervals.trim_overlaps(spans, ["sensor_id"]))

    for sensor_id in "ab":
        for time in TIMES:
            assert len(find_covering_spans(trimmed, sensor_id, time)) == bool(
                find_covering_spans(SPANS, sensor_id, time)
            )


def test_join_covering_span_returns_each_row_exactly_once(either_session, points):
    disjoint_spans = [
        {
            "sensor_id": "a",
            "id": start,
            "span_start": start,
            "span_end": start + 2 + start % 2,
        }
        for start in range(0, 90, 3)
    ]
    spans_df = records_to_df(either_session, disjoint_spans, SPAN_SCHEMA)
    joined_df = intervals.join_covering_span(points, spans_df, col("time"))

    expected = Counter()
    for point in POINTS:
        matches = find_covering_spans(disjoint_spans, point["sensor_id"], point["time"])
        expected[point["value"], matches[0]["id"] if matches else None] += 1
    assert Counter(collect_tuples(joined_df, "value", "id")) == expected
