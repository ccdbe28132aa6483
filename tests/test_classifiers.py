"""Tests for the shock classifiers, evaluated on held-out data."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests import by_hand
from wardlight.plans.training import classifiers, queries
from wardlight.plans.training.inputs import read_history_and_labels

TRAIN_BEFORE, SCORE_FROM, LATER = (
    datetime(2026, 2, day, tzinfo=UTC) for day in (20, 21, 24)
)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("seq", ignore_index=True)


@pytest.mark.parametrize(
    ("training_rows", "label", "risk"), [(0, 0, None), (1, 1, 1), (9, 0, 0)]
)
def test_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, training_rows, label, risk
):
    dataset_df = spark.range(10).selectExpr(
        f"if(id < {training_rows}, 'TRAIN', 'TEST_1') AS split",
        "timestamp_seconds(id) AS ts_ing",
        *("70d + id AS hr", "37d AS temp", "97d AS spo2", f"{label} AS label"),
    )
    scored_df = classifiers.train_shock_classifier(dataset_df, str(tmp_path))
    risks = [row.risk for row in scored_df.collect()]

    assert risks == pytest.approx([risk] * (10 - training_rows), abs=0.001)


@pytest.fixture(scope="module")
def warnings(spark, medium_data) -> pd.DataFrame:
    return to_sorted_pandas(queries.shock_early_warning(spark, medium_data))


def test_early_warning_target_is_shock_within_two_hours(warnings, medium_data):
    labels = by_hand.run_sql_definition("late_label_merge", medium_data)
    cases = by_hand.run_sql_definition("complete_cases", medium_data).merge(
        labels[labels.label == 0]
    )
    cases = cases[cases.ts_ing >= SCORE_FROM].sort_values("seq")
    pairs = cases.merge(
        labels[labels.label == 1], on="sensor_id", suffixes=("", "_shock")
    )
    seconds_to_shock = (pairs.ts_smp_shock - pairs.ts_smp).dt.total_seconds()

    assert list(warnings.seq) == list(cases.seq)
    assert set(warnings.seq[warnings.target == 1]) == set(
        pairs.seq[(seconds_to_shock > 0) & (seconds_to_shock <= 7200)]
    )


def test_early_warning_average_precision_exceeds_five_times_base_rate(warnings):
    assert (
        by_hand.average_precision(warnings.target, warnings.risk)
        > 5 * warnings.target.mean()
    )


def test_early_warning_does_not_leak_future_readings_or_labels(
    spark, warnings, medium_data, tmp_path
):
    history_df, labels_df = read_history_and_labels(spark, medium_data)
    cutoff = warnings.ts_ing[warnings.ts_ing >= LATER].min().to_pydatetime()
    masked_label = when(col("ts_smp") >= SCORE_FROM, 0).otherwise(col("label"))
    rerun_df = classifiers.train_early_warning(
        history_df.where(col("ts_ing") <= cutoff),
        labels_df.withColumn("label", masked_label),
        TRAIN_BEFORE,
        SCORE_FROM,
        str(tmp_path),
    )

    joined = warnings[warnings.ts_ing <= cutoff].merge(
        to_sorted_pandas(rerun_df), on="seq", how="left"
    )
    assert len(joined) > 100
    np.testing.assert_allclose(joined.risk_x, joined.risk_y, rtol=1e-6)
