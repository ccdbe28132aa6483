"""Tests for joining nurse spot checks to a much larger history. All readings are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.builders import timestamp_at, history, make_reading, collect_tuples
from wardlight.operators import broadcasts
from wardlight.operators.spot_checks import compare_with_spot_checks


def make_heart_rate_readings(session, step: int):
    ts_col = timestamp_seconds(col("seq") + int(timestamp_at(0).timestamp()))
    columns = {
        name: lit(value) for name, value in make_reading(0, 70.0, modality="hr").items()
    }
    seq_df = session.range(0, 20_000, step).toDF("seq")
    return seq_df.withColumns(columns | {"ts_smp": ts_col, "ts_ing": ts_col})


def test_history_is_prefiltered_before_shuffle_even_when_spot_checks_are_large(
    strained, capsys
):
    compare_with_spot_checks(
        make_heart_rate_readings(strained, 1), make_heart_rate_readings(strained, 50)
    ).explain("formatted")
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)

    history_operators = operators[: operators.index("Range", 1)]
    assert "BroadcastHashJoin" in operators and "Exchange" not in history_operators


@pytest.mark.parametrize(("limit", "most"), [(2**20, 600), (720, 4000), (-1, 20_000)])
def test_bloom_prefilter_has_no_false_negatives_at_any_broadcast_limit(
    spark, limit, most
):
    session = spark.newSession()
    session.conf.set(broadcasts.MAX_BROADCAST_BYTES_SETTING, limit)

    filtered_df = broadcasts.bloom_prefilter(
        make_heart_rate_readings(session, 1),
        make_heart_rate_readings(session, 50),
        ["ts_smp"],
    )

    assert (
        filtered_df.filter("seq % 50 = 0").count() == 400 <= filtered_df.count() <= most
    )


def test_compares_only_latest_valid_transmission_per_checked_timestamp(either_session):
    readings = [
        make_reading(0, 36.0),
        *[make_reading(0, 38.0, ts_ing=timestamp_at(1), seq=7)] * 2,
        make_reading(5, 37.0),
    ]
    readings.append(make_reading(0, 99.0, ts_ing=timestamp_at(2), flag_type_code=1))
    spot_checks_df = history(
        either_session,
        [make_reading(0, 36.5), make_reading(0, 37.5), make_reading(9, 37.0)],
    )

    comparison_df = compare_with_spot_checks(
        history(either_session, readings), spot_checks_df
    )

    assert collect_tuples(comparison_df, "ts_smp", "error", "disagrees") == [
        (timestamp_at(0), 1.0, True)
    ]
