"""Tests that compare running aggregates and runs with Python loops, for any chunk boundaries."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import collect_dicts, collect_tuples
from wardlight.operators.ordered import (
    Ordering,
    running_exclusive,
    onward,
    running_inclusive,
)
from wardlight.operators.runs import find_runs, find_streaks
from wardlight.session import records_to_df

KEYS = [None, "", "busy", "quiet"]


def make_random_case(spark, seed):
    """Return rows sorted per key, a shuffled DataFrame of them, and a randomly chunked Ordering."""
    rng = random.Random(seed)
    rows = [
        {"key": key, "time": time, "value": rng.choice([None, 1, 5, 5, 5, 5, 9])}
        for key in KEYS
        for time in sorted(rng.sample(range(100), rng.choice([1, 10, 80])))
    ]
    positions = [(key, time) for key in KEYS for time in range(100)]
    boundary_indices = sorted(
        rng.sample(range(len(positions)), [0, 1, 7, 64, 400][seed])
    )
    boundaries = [
        dict(zip(("key", "time"), positions[index])) for index in boundary_indices
    ]
    shuffled_rows = rng.sample(rows, len(rows))
    df = records_to_df(spark, shuffled_rows, "key string, time long, value long")
    return rows, df, Ordering(["key"], ["time"], boundaries)


@pytest.mark.parametrize("seed", range(5))
def test_running_aggregates_match_reference(spark, seed):
    rows, df, ordering = make_random_case(spark, seed)
    result_df = ordering.running(
        df,
        high=running_exclusive(F.max, "value"),
        total=running_inclusive(F.sum, "value"),
        low=onward(F.min, "value"),
    )

    actual = collect_dicts(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        values_by_time = {
            r["time"]: r["value"] for r in rows if r["key"] == row["key"] and r["value"]
        }
        assert row["high"] == max(
            (v for t, v in values_by_time.items() if t < row["time"]), default=None
        )
        assert row["total"] == (
            sum(v for t, v in values_by_time.items() if t <= row["time"]) or None
        )
        assert row["low"] == min(
            (v for t, v in values_by_time.items() if t >= row["time"]), default=None
        )


def reference_runs(rows, state_fn):
    for (key, value), run in groupby(
        rows, lambda row: (row["key"], state_fn(row["value"]))
    ):
        times = [row["time"] for row in run]
        yield value, (key, times[0], times[-1], len(times))


@pytest.mark.parametrize("seed", range(5))
def test_streaks_match_reference(spark, seed):
    rows, df, ordering = make_random_case(spark, seed)
    aggregations = {"first": (F.min, "time"), "last": (F.max, "time")}
    streaks_df = find_streaks(
        df, ordering, col("value").eqNullSafe(5), aggregations, min_length=2
    )

    runs = reference_runs(rows, lambda value: value == 5)
    expected = [run for is_match, run in runs if is_match and run[3] >= 2]
    assert Counter(
        collect_tuples(streaks_df, "key", "first", "last", "readings")
    ) == Counter(expected)


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_match_reference(spark, seed, min_length):
    rows, df, ordering = make_random_case(spark, seed)
    runs_df = find_runs(
        df,
        ordering,
        ["value"],
        lambda a, b: ~a["value"].eqNullSafe(b["value"]),
        min_length,
    )

    expected = [
        run
        for _, run in reference_runs(rows, lambda value: value)
        if run[3] >= min_length
    ]
    assert Counter(
        collect_tuples(runs_df, "key", "first_time", "last_time", "readings")
    ) == Counter(expected)


def test_skewed_key_is_split_into_chunks_even_with_tied_timestamps(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'hub', string(id % 1000)) AS sensor",
        "timestamp_micros(0) AS time",
        "id",
    )
    ordering = Ordering.fit(df, ["sensor"], ["time", "id"])

    chunk_sizes_df = ordering.chunked(df).groupBy(*ordering.group).count()
    assert {boundary["sensor"] for boundary in ordering.cuts} == {"hub"}
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 30_000
    assert not ordering.heavy_ties


def test_heavily_duplicated_rows_are_aggregated_before_window(spark):
    df = spark.range(300_000).selectExpr(
        "'hub' AS sensor", "if(id % 3 = 0, -1, id) AS time"
    )
    ordering = Ordering.fit(df, ["sensor"], ["time"])

    aggregated_df = ordering.weighted(df, "copies").filter("time = -1")
    assert collect_tuples(aggregated_df, "copies") == [(100_000,)]


def test_evenly_distributed_keys_are_not_split(spark):
    df = spark.range(600_000).selectExpr("id % 5000 AS sensor", "id")
    assert not Ordering.fit(df, ["sensor"], ["id"]).cuts
