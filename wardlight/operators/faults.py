"""Rule-based detection of device faults where individual values look plausible."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, try_divide, when

from wardlight.domain import (
    ARRIVAL_ORDER,
    BATTERY,
    HEART_RATE,
    OXYGEN,
    SERIES_KEY,
    TEMPERATURE,
    Modality,
)
from wardlight.functions.quality import in_range, is_valid_reading, has_modality
from wardlight.functions.times import HOUR, elapsed, to_micros, micros_between, utc_date
from wardlight.operators.ordered import Ordering
from wardlight.operators.runs import ColumnMap, find_runs

# Minimum run of identical readings to count as stuck. Coarser signals repeat more often by chance.
MIN_STUCK_READINGS = {HEART_RATE: 6, TEMPERATURE: 10, OXYGEN: 15}


def build_time_series(
    history: DataFrame, *modalities: Modality
) -> tuple[DataFrame, Ordering]:
    """Return the latest valid reading per series and timestamp, along with their time ordering."""
    valid_readings = history.filter(is_valid_reading() & has_modality(*modalities))
    ordering = Ordering.fit(valid_readings, SERIES_KEY, ["ts_smp"])
    return ordering.last_of_ties(valid_readings, ARRIVAL_ORDER), ordering


def _run_bounds() -> tuple[Column, Column]:
    return col("first_ts_smp").alias("start_ts"), col("last_ts_smp").alias("end_ts")


def find_stuck_runs(
    history: DataFrame, min_lengths: Mapping[Modality, int] = MIN_STUCK_READINGS
) -> DataFrame:
    """Find constant-value runs that reach the minimum number of readings for their modality."""
    min_length = coalesce(
        *(
            when(has_modality(modality), count)
            for modality, count in min_lengths.items()
        )
    )

    def value_changed(previous: ColumnMap, current: ColumnMap) -> Column:
        return previous["value"] != current["value"]

    runs = find_runs(
        *build_time_series(history, *min_lengths),
        ["value"],
        value_changed,
        min_length=min_length,
    )
    return runs.select(
        *SERIES_KEY, *_run_bounds(), col("first_value").alias("value"), "readings"
    )


def find_discharge_cycles(
    history: DataFrame,
    recharge_threshold: float = 5.0,
    gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find battery discharge cycles and their drain rates.

    A new cycle starts when the level rises by more than ``recharge_threshold`` or consecutive
    readings are more than ``gap`` apart.
    """

    def starts_cycle(previous: ColumnMap, current: ColumnMap) -> Column:
        exceeds_gap = micros_between(previous["ts_smp"], current["ts_smp"]) > to_micros(
            gap
        )
        return exceeds_gap | (current["value"] - previous["value"] > recharge_threshold)

    cycles = find_runs(*build_time_series(history, BATTERY), ["value"], starts_cycle)
    level_drop = col("first_value") - col("last_value")
    return cycles.select(
        "sensor_id",
        *_run_bounds(),
        "readings",
        col("first_value").alias("start_level"),
        col("last_value").alias("end_level"),
        try_divide(level_drop, elapsed("first_ts_smp", "last_ts_smp", HOUR)).alias(
            "drain_per_hour"
        ),
    )


def find_misplaced_probes(history: DataFrame) -> DataFrame:
    """Find sensor-days with samples where temperature is in range but heart rate and SpO2 are not.

    Heart rate and SpO2 share an optical probe, so this pattern means the monitor is worn but the
    probe is detached. Values are revalidated because the stored quality codes of old oxygen
    readings are unreliable.
    """

    def has_in_range_value(modality: Modality) -> Column:
        return count_if(has_modality(modality) & in_range(modality, "value")) > 0

    is_suspect = (
        has_in_range_value(TEMPERATURE)
        & ~has_in_range_value(HEART_RATE)
        & ~has_in_range_value(OXYGEN)
    )
    return (
        history.groupBy("sensor_id", *ARRIVAL_ORDER)
        .agg(when(is_suspect, col("ts_ing")).alias("suspect_at"))
        .groupBy("sensor_id", utc_date("ts_ing").alias("ing_date"))
        .agg(
            F.count("*").alias("samples"),
            F.count("suspect_at").alias("suspect_samples"),
            F.min("suspect_at").alias("first_ts"),
            F.max("suspect_at").alias("last_ts"),
        )
        .filter(col("suspect_samples") > 0)
    )
