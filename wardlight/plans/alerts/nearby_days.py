"""Find the fever episodes that a load changes, reading only nearby warehouse date partitions.

Episodes are defined by reading count rather than duration, so no fixed time margin is sufficient.
The search starts with the affected partitions and expands to adjacent ones until each sensor's
changes lie between two boundary hours: hours with stored readings and no threshold breach (the
``calm`` column). No existing or new episode can span such an hour.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    size,
    unix_date,
    when,
)

from wardlight.functions.times import utc_date
from wardlight.operators import episodes
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.session import materialize
from wardlight.sources.tables import Table

# Days are counted from the Unix epoch. Null sample times sort first, so they get the minimum value.
_NULL_DAY_SENTINEL = -(2**31)
_SEARCH_GROWTH_FACTOR = 4


def _to_epoch_day(day: date | None) -> int:
    return _NULL_DAY_SENTINEL if day is None else (day - date(1970, 1, 1)).days


def _epoch_day_column(time_col: str) -> Column:
    return coalesce(unix_date(utc_date(time_col)), lit(_NULL_DAY_SENTINEL))


def _find_affected_days(
    episodes_df: DataFrame, warehouse: Table, new_readings_df: DataFrame
) -> DataFrame:
    """Return each sensor's days with a new breach or a new reading that may split an episode."""
    days_df = new_readings_df.groupBy(
        "sensor_id", _epoch_day_column("ts_smp").alias("day")
    ).agg(bool_or("breach").alias("breach"))
    spans_df = episodes_df.select(
        "sensor_id",
        _epoch_day_column("start_ts").alias("from"),
        _epoch_day_column("end_ts").alias("to"),
    )
    # An episode's start_ts does not show whether readings with null timestamps preceded it.
    undated_breaches_df = episodes.flag_breaches(
        warehouse.read(lambda day: day is None)
    ).filter("breach")
    extended_spans_df = spans_df.join(
        undated_breaches_df, "sensor_id", "left_semi"
    ).withColumn("from", lit(_NULL_DAY_SENTINEL))
    is_within_span = col("day").between(col("from"), col("to"))
    spans_df = (
        spans_df.union(extended_spans_df)
        .withColumnRenamed("sensor_id", "feverish")
        .distinct()
    )
    overlapping_days_df = days_df.join(
        spans_df, (col("sensor_id") == col("feverish")) & is_within_span, "left_semi"
    )
    return (
        overlapping_days_df.union(days_df.filter("breach"))
        .select("sensor_id", "day")
        .distinct()
    )


def _find_boundary_hours(
    readings_df: DataFrame, affected_days_df: DataFrame, unscanned_days: Sequence[int]
) -> DataFrame:
    """Return the nearest boundary hours around each sensor's changes per segment, or null if none.

    Segment ``n`` (the ``stretch`` column) contains the days preceded by ``n`` of ``unscanned_days``.
    """
    hour, day = col("hour"), col("day")
    segment_id = size(
        F.filter(
            lit(unscanned_days).cast("array<int>"),
            lambda unscanned_day: unscanned_day < day,
        )
    )
    changed_hour = when(col("touched"), hour)
    segment_window = Window.partitionBy("sensor_id", "stretch")
    is_before_changes = hour < col("first_change")
    is_after_changes = hour > col("last_change")
    return (
        readings_df.groupBy(
            "sensor_id",
            _epoch_day_column("ts_smp").alias("day"),
            episodes.epoch_hour("ts_smp").alias("hour"),
        )
        .agg(
            bool_or("is_new").alias("has_new"),
            (~bool_and("is_new") & ~bool_or("breach")).alias("calm"),
        )
        .join(
            affected_days_df.withColumn("touched", lit(True)),
            ["sensor_id", "day"],
            "left",
        )
        .withColumns(
            {"stretch": segment_id, "touched": col("touched") & col("has_new")}
        )
        .withColumn("first_change", F.min(changed_hour).over(segment_window))
        .withColumn("last_change", F.max(changed_hour).over(segment_window))
        .filter(col("first_change").isNotNull())
        .groupBy(col("sensor_id").alias("changed_sensor"), "stretch")
        .agg(
            F.max(when(col("calm") & is_before_changes, hour)).alias("from_hour"),
            F.min(when(col("calm") & is_after_changes, hour)).alias("to_hour"),
        )
    )


def _next_days_to_scan(
    bounds_df: DataFrame, unscanned_days: Sequence[int], step: int
) -> set[int]:
    """Return up to ``step`` unscanned days on each side of a segment missing a boundary hour."""
    missing_bound_exprs = (
        bool_or(isnull(bound_col)) for bound_col in ("from_hour", "to_hour")
    )
    return {
        day
        for segment_id, open_before, open_after in bounds_df.groupBy("stretch")
        .agg(*missing_bound_exprs)
        .collect()
        for day in unscanned_days[
            max(segment_id - step * open_before, 0) : segment_id + step * open_after
        ]
    }


def changes_near(
    episodes_df: DataFrame, warehouse: Table, new_rows: DataFrame
) -> DataFrame:
    """Return the episodes that ``new_rows`` add to or remove from the stored ``episodes_df``.

    ``warehouse`` must not contain ``new_rows`` yet. Late rows only require scanning the partitions
    around their own dates, not those between them and the rest of the load.
    """
    readings_df = episodes.select_fever_readings(new_rows, is_new=True)
    affected_days_df = materialize(
        _find_affected_days(episodes_df, warehouse, readings_df)
    )
    sensors_df = broadcast_if_small(affected_days_df.select("sensor_id"))
    days_to_scan = {
        day for (day,) in affected_days_df.select("day").distinct().collect()
    }
    unscanned_days, step = list(map(_to_epoch_day, warehouse.days())), 1
    while True:
        stored_readings_df = episodes.select_fever_readings(
            warehouse.read(lambda day: _to_epoch_day(day) in days_to_scan), False
        )
        readings_df = readings_df.union(
            materialize(stored_readings_df.join(sensors_df, "sensor_id", "left_semi"))
        )
        unscanned_days = [day for day in unscanned_days if day not in days_to_scan]
        bounds_df = materialize(
            _find_boundary_hours(readings_df, affected_days_df, unscanned_days)
        )
        days_to_scan, step = (
            _next_days_to_scan(bounds_df, unscanned_days, step),
            step * _SEARCH_GROWTH_FACTOR,
        )
        if not days_to_scan:
            return episodes.diff_episodes_in_bounds(episodes_df, readings_df, bounds_df)
