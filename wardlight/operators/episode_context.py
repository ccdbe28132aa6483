"""Enrich episodes with context: vital sign summaries and clinical outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlight.domain import HEART_RATE, OXYGEN, TEMPERATURE, VITALS, Modality
from wardlight.functions.quality import is_valid_reading, has_modality
from wardlight.functions.times import DAY, MICROSECOND, SECOND, elapsed, shift_time
from wardlight.operators.episodes import EPISODE_KEY
from wardlight.operators.intervals import aggregate_spans
from wardlight.session import materialize


def _span_struct(start: Column, end: Column, *extra_fields: Column) -> Column:
    return struct(start.alias("span_start"), end.alias("span_end"), *extra_fields)


def summarize_episode_vitals(
    episodes: DataFrame, history: DataFrame, lookback: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Aggregate vitals during each distinct episode and heart rate in the preceding ``lookback``."""
    start = col("start_ts")
    phases = array(
        _span_struct(shift_time(start, -lookback), start, lit(False).alias("during")),
        _span_struct(
            start, shift_time("end_ts", MICROSECOND), lit(True).alias("during")
        ),
    )
    spans = materialize(episodes.select(*EPISODE_KEY).distinct()).select(
        *EPISODE_KEY, inline(phases)
    )

    def modality_value(modality: Modality) -> Column:
        return when(has_modality(modality), col("value"))

    def max_during_episode(value: Column) -> Column:
        return F.max(when(col("during"), value))

    measures = {
        "peak_temp": (F.max, modality_value(TEMPERATURE)),
        "hr_readings": (F.sum, has_modality(HEART_RATE).cast("long")),
        "hr_sum": (F.sum, modality_value(HEART_RATE)),
        "spo2_min": (F.min, modality_value(OXYGEN)),
    }
    readings = history.filter(is_valid_reading() & has_modality(*VITALS))
    hr_mean = try_divide("hr_sum", "hr_readings")
    return (
        aggregate_spans(spans, readings, "ts_smp", measures)
        .groupBy(*EPISODE_KEY)
        .agg(
            max_during_episode(col("peak_temp")).alias("peak_temp"),
            zeroifnull(max_during_episode(col("hr_readings"))).alias("hr_readings"),
            max_during_episode(hr_mean).alias("hr_mean"),
            max_during_episode(col("spo2_min")).alias("spo2_min"),
            F.max(when(~col("during"), hr_mean)).alias("hr_before"),
        )
    )


def with_shock_outcomes(
    episodes: DataFrame, labels: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """Report whether the current ``labels`` show shock within ``horizon`` of each episode's start."""
    spans = materialize(episodes.select(*EPISODE_KEY).distinct()).withColumns(
        {
            "span_start": col("start_ts"),
            "span_end": shift_time("start_ts", horizon + MICROSECOND),
        }
    )
    measures = {
        "label_count": (F.sum, lit(1)),
        "first_shock_ts": (F.min, when(col("label") == 1, col("ts_smp"))),
    }
    outcome = (
        when(col("first_shock_ts").isNotNull(), "shock")
        .when(col("label_count") > 0, "no_shock")
        .otherwise("unlabelled")
    )
    points = materialize(labels.select("sensor_id", "ts_smp", "label"))
    return aggregate_spans(spans, points, "ts_smp", measures).select(
        *EPISODE_KEY,
        zeroifnull("label_count").alias("label_count"),
        outcome.alias("outcome"),
        "first_shock_ts",
        elapsed("start_ts", "first_shock_ts", SECOND).alias("lead_s"),
    )
