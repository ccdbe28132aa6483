"""Detect sustained alert episodes: runs of consecutive readings that breach a threshold.

Episode length is measured in readings, not elapsed time. Any non-breaching reading of the same
modality ends an episode. This includes flagged readings, since the patient's true value is unknown.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    isnan,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wardlight.domain import (
    ARRIVAL_ORDER,
    CODE_VALID,
    FEVER_TEMPERATURE,
    HEART_RATE,
    OXYGEN,
    TEMPERATURE,
    Modality,
)
from wardlight.functions.quality import has_code, is_valid_reading, has_modality
from wardlight.functions.times import HOUR, floor_time
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.ordered import Ordering, running_exclusive, running_inclusive
from wardlight.operators.patients import with_patient
from wardlight.operators.runs import find_streaks
from wardlight.session import materialize

READING_ORDER = ("ts_smp", *ARRIVAL_ORDER)
EPISODE_KEY = ("sensor_id", "start_ts", "end_ts")
MIN_READINGS = 3

_NULL_HOUR_SENTINEL = -sys.maxsize


@dataclass(frozen=True)
class Threshold:
    """An alert rule for values of ``modality`` strictly above or strictly below ``limit``."""

    name: str
    modality: Modality
    limit: float
    above: bool

    def crossed_by(self, column: str) -> Column:
        """Return whether ``column`` crosses the limit. False for NaN."""
        value = col(column)
        return ~isnan(value) & (
            value > self.limit if self.above else value < self.limit
        )

    def breached(self) -> Column:
        """Return whether a history row of this modality is valid and crosses the limit. Never null."""
        return (has_code(CODE_VALID) & self.crossed_by("value")).eqNullSafe(True)


FEVER = Threshold("fever", TEMPERATURE, FEVER_TEMPERATURE, above=True)
WARD_THRESHOLDS = (
    Threshold("tachycardia", HEART_RATE, 130.0, above=True),
    Threshold("hypoxia", OXYGEN, 90.0, above=False),
    Threshold("hypothermia", TEMPERATURE, 35.0, above=False),
)


def flag_breaches(history: DataFrame, threshold: Threshold = FEVER) -> DataFrame:
    """Filter to the threshold's modality and set ``breach`` on valid rows that cross the limit."""
    return history.filter(has_modality(threshold.modality)).withColumn(
        "breach", threshold.breached()
    )


def _find_breach_runs(
    readings: DataFrame, keys: list[str], min_readings: int, **measures
) -> DataFrame:
    measures |= {"start_ts": (F.min, "ts_smp"), "end_ts": (F.max, "ts_smp")}
    ordering = Ordering.fit(readings, keys, READING_ORDER)
    return find_streaks(readings, ordering, col("breach"), measures, min_readings)


def sustained_episodes(
    history: DataFrame, threshold: Threshold = FEVER, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Find each sensor's runs of at least ``min_readings`` valid readings breaching the threshold."""
    runs = _find_breach_runs(
        flag_breaches(history, threshold), ["sensor_id"], min_readings
    )
    return runs.select(*EPISODE_KEY, "readings")


def find_episodes_by_rule(
    history: DataFrame,
    thresholds: Sequence[Threshold] = WARD_THRESHOLDS,
    min_readings: int = MIN_READINGS,
) -> DataFrame:
    """Find episodes for multiple thresholds in one pass, including each episode's worst value.

    Here a breach also requires a finite value and a sample time, since both appear in the output.
    """
    modalities = list(dict.fromkeys(threshold.modality for threshold in thresholds))
    rule_name = col("rule_name")

    def rule_names_for(modality: Modality) -> Column:
        names = [
            threshold.name for threshold in thresholds if threshold.modality == modality
        ]
        return when(has_modality(modality), lit(names))

    limit_checks = [
        when(rule_name == threshold.name, threshold.crossed_by("value"))
        for threshold in thresholds
    ]
    readings = (
        history.filter(has_modality(*modalities))
        .withColumn("rule_name", explode(coalesce(*map(rule_names_for, modalities))))
        .withColumn(
            "breach", (is_valid_reading() & coalesce(*limit_checks)).eqNullSafe(True)
        )
    )
    extremes = {"highest": (F.max, "value"), "lowest": (F.min, "value")}
    is_upper_limit = rule_name.isin(
        [threshold.name for threshold in thresholds if threshold.above]
    )
    worst_value = when(is_upper_limit, col("highest")).otherwise(col("lowest"))
    runs = _find_breach_runs(
        readings, ["sensor_id", "rule_name"], min_readings, **extremes
    )
    return runs.select(
        "rule_name", *EPISODE_KEY, "readings", worst_value.alias("worst_value")
    )


def find_patient_fever_episodes(
    history: DataFrame, assignments: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Find fever episodes per patient. An episode can span monitor swaps but never two patients."""
    patient_readings = with_patient(flag_breaches(history), assignments)
    readings = materialize(
        patient_readings.filter(col("patient_id").isNotNull()).select(
            "patient_id", "sensor_id", *READING_ORDER, "value", "breach"
        )
    )
    ordering = Ordering.fit(readings, ["patient_id"], READING_ORDER)
    # Gaps and islands: the running count of non-breaching readings is constant within a run.
    run_id = running_inclusive(F.sum, (~col("breach")).cast("long"))
    return (
        ordering.running(ordering.weighted(readings, "copies"), run=run_id)
        .filter("breach")
        .groupBy("patient_id", "run")
        .agg(
            F.min("ts_smp").alias("start_ts"),
            F.max("ts_smp").alias("end_ts"),
            F.sum("copies").alias("readings"),
            count_distinct("sensor_id").alias("sensor_count"),
            F.max("value").alias("peak_temp"),
        )
        .filter(col("readings") >= min_readings)
        .drop("run")
    )


def with_breach_transitions(readings: DataFrame) -> DataFrame:
    """Add ``new_block``: 1 where ``breach`` differs from the sensor's previous reading, else 0."""
    ordering = Ordering.fit(readings, ["sensor_id"], READING_ORDER)
    previous = running_exclusive(F.max, struct(*READING_ORDER, "breach"))
    lagged = ordering.running(ordering.weighted(readings, "copy"), previous=previous)
    is_transition = (col("copy") == 1) & (col("previous.breach") != col("breach"))
    new_block = zeroifnull(is_transition.cast("int")).alias("new_block")
    return ordering.unweighted(lagged, "copy").select(*readings.columns, new_block)


def with_run_ids(readings: DataFrame) -> DataFrame:
    """Return the breaching readings with ``block_id``, a sequential run number per sensor.

    Numbering starts at 1, or at 0 if the sensor's first reading is a breach.
    """
    breaches = materialize(with_breach_transitions(readings).filter("breach"))
    ordering = Ordering.fit(breaches, ["sensor_id"], READING_ORDER)
    block_id = running_inclusive(F.sum, "new_block")
    numbered = ordering.running(ordering.weighted(breaches, "copy"), block_id=block_id)
    return ordering.unweighted(numbered, "copy").select(*readings.columns, "block_id")


def _tagged_union(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def compare_episodes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct episodes of both tables, with ``change`` set to kept, added or removed."""
    combined = _tagged_union(old, new)
    change = when(bool_and("is_new"), "added").when(bool_or("is_new"), "kept")
    return combined.groupBy(*EPISODE_KEY, "readings").agg(
        change.otherwise("removed").alias("change")
    )


def epoch_hour(time_col: str) -> Column:
    """Floor ``time_col`` to the hour, in epoch seconds. Nulls map to a sentinel that sorts first."""
    return coalesce(unix_seconds(floor_time(time_col, HOUR)), lit(_NULL_HOUR_SENTINEL))


def _find_refresh_start_hours(readings: DataFrame) -> DataFrame:
    """Find ``from_hour``, the lower bound for recomputing each affected sensor's episodes.

    New readings can only affect episodes from the sensor's first breach onward. No episode, old or
    new, can span an hour that has old readings and no breach, so recomputation starts at the last
    such hour before the first change.
    """
    hour = col("hour")
    sensor_window = Window.partitionBy("sensor_id")
    affects_episodes = col("has_new") & (hour >= col("first_breach"))
    is_safe_boundary = (
        col("has_old") & ~col("has_breach") & (hour < col("first_change"))
    )
    return (
        readings.groupBy("sensor_id", epoch_hour("ts_smp").alias("hour"))
        .agg(
            bool_or("breach").alias("has_breach"),
            bool_or("is_new").alias("has_new"),
            bool_or(~col("is_new")).alias("has_old"),
        )
        .withColumn(
            "first_breach", F.min(when(col("has_breach"), hour)).over(sensor_window)
        )
        .withColumn(
            "first_change", F.min(when(affects_episodes, hour)).over(sensor_window)
        )
        .filter(col("first_change").isNotNull())
        .groupBy(col("sensor_id").alias("changed_sensor"))
        .agg(
            F.max(when(is_safe_boundary, hour).otherwise(_NULL_HOUR_SENTINEL)).alias(
                "from_hour"
            )
        )
    )


def select_fever_readings(df: DataFrame, is_new: bool) -> DataFrame:
    """Select temperature readings with the columns a refresh needs, tagged with ``is_new``."""
    readings = flag_breaches(df).select("sensor_id", *READING_ORDER, "breach")
    return readings.withColumn("is_new", lit(is_new))


def diff_episodes_in_bounds(
    stored_episodes: DataFrame, readings: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Recompute episodes from ``readings`` within ``bounds`` and diff against ``stored_episodes``.

    ``bounds`` holds a ``from_hour`` and ``to_hour`` per ``changed_sensor``. No episode may cross
    either bound. A null leaves that side unbounded.
    """
    bounds = broadcast_if_small(bounds)

    def filter_to_bounds(df: DataFrame, time_col: str) -> DataFrame:
        hour = epoch_hour(time_col)
        same_sensor = col("sensor_id") == col("changed_sensor")
        in_bounds = hour.between(coalesce("from_hour", hour), coalesce("to_hour", hour))
        return df.join(bounds, same_sensor & in_bounds, "left_semi")

    recomputed = _find_breach_runs(
        filter_to_bounds(readings, "ts_smp"), ["sensor_id"], MIN_READINGS
    )
    return compare_episodes(
        filter_to_bounds(stored_episodes, "start_ts"), recomputed
    ).filter(col("change") != "kept")


def episode_changes(
    stored_episodes: DataFrame, history: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return the fever episodes that ``new_rows`` add to or remove from ``stored_episodes``.

    ``stored_episodes`` holds the episodes of ``history``. Only sensors in ``new_rows`` with a new
    breach or a stored episode are processed. Late-arriving rows can split an episode of any age,
    but only the affected part of a sensor's history is re-sorted. ``history`` is scanned once.
    """
    old = select_fever_readings(history, is_new=False)
    new = select_fever_readings(new_rows, is_new=True)
    fever_sensors = (
        new.filter("breach")
        .select("sensor_id")
        .union(stored_episodes.select("sensor_id"))
    )
    affected_sensors = broadcast_if_small(
        materialize(new.select("sensor_id").intersect(fever_sensors))
    )
    readings = materialize(
        old.union(new).join(affected_sensors, "sensor_id", "left_semi")
    )
    bounds = _find_refresh_start_hours(readings).withColumn(
        "to_hour", lit(None).cast("long")
    )
    return diff_episodes_in_bounds(stored_episodes, readings, materialize(bounds))
