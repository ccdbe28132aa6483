"""Tests for applying the promotion gate to every model in a registry."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.builders import timestamp_at, collect_tuples
from wardlight.models import gate
from wardlight.models.linear import LOGISTIC
from wardlight.models.registry import deployed
from wardlight.plans.monitoring.jobs import compare_with_registry
from wardlight.session import records_to_df
from wardlight.sources.schemas import MODEL_VERSIONS

DAY = 86_400


def test_column_expression_matches_scalar_implementation(spark):
    cases = list(product([None, math.nan, 0.0, 0.48, 0.49, 0.5, 0.51, 0.52], repeat=3))
    records = [dict(zip("nabc", (i, *case))) for i, case in enumerate(cases)]
    cases_df = records_to_df(spark, records, "n long, a double, b double, c double")

    decisions_df = cases_df.withColumn("decision", gate.decision(*map(col, "abc")))

    assert collect_tuples(decisions_df, "n", "decision") == list(
        enumerate(gate.evaluate_candidate(*case) for case in cases)
    )


def test_large_registry_is_compared_on_each_models_test_period(either_session):
    long_period = (0, 3 * DAY)
    short_period = (0, DAY)
    reversed_period = (DAY, 0)
    open_period = (0, None)
    versions = [
        dict(
            model_version=version,
            kind=LOGISTIC,
            auprc=0.6,
            test_start_ts=timestamp_at(start),
        )
        | dict(test_end_ts=None if end is None else timestamp_at(end))
        | dict(intercept=0.0, w_hr=0.01, w_temp=0.0, w_spo2=0.0)
        for version, (start, end) in enumerate(
            [short_period, reversed_period, open_period, long_period] * 3000
        )
    ]
    versions = records_to_df(either_session, versions, MODEL_VERSIONS.toNullable())
    rows = [
        dict(ts_ing=timestamp_at(day * DAY), hr=hr, temp=37.0, spo2=97.0, label=label)
        for day, hr, label in [(0, 60.0, 1), (1, 70.0, 0), (3, 90.0, 1), (4, 99.0, 0)]
    ]
    schema = "ts_ing timestamp, hr double, temp double, spo2 double, label int"
    labelled_df = records_to_df(either_session, rows, schema)

    decisions_df = compare_with_registry(
        labelled_df, deployed(versions, LOGISTIC), versions
    )

    counts_df = decisions_df.groupBy("decision", "auprc", "auprc_legacy").count()
    expected_auprc = pytest.approx(5 / 6)
    assert collect_tuples(counts_df, *counts_df.columns) == [
        (gate.ACCEPT, expected_auprc, expected_auprc, 2999),
        (gate.LEGACY_LOSS, expected_auprc, 0.5, 3000),
        (gate.NO_METRIC, expected_auprc, None, 6000),
    ]
