"""Dashboard views over the hot table and the health log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    substring_index,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from wardlight.domain import (
    BATTERY,
    MEASUREMENT_COLUMNS,
    MODALITIES,
    PLACEHOLDER_TIME,
    VITALS,
)
from wardlight.functions.quality import in_range, is_valid_reading, nan_to_null
from wardlight.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    elapsed,
    to_micros,
    shift_time,
    in_time_range,
)
from wardlight.operators.validation import last_seen


def _measurement_columns() -> list[Column]:
    return [nan_to_null(column).alias(column) for column in MEASUREMENT_COLUMNS]


def _latest_ingest_time(df: DataFrame) -> Column:
    """Return the maximum ``ts_ing`` as a literal to enable predicate pushdown."""
    (latest_micros,) = df.agg(unix_micros(F.max("ts_ing"))).first()
    return timestamp_micros(lit(latest_micros).cast("long"))


def filter_by_sensors(df: DataFrame, sensor_ids: Sequence[str] | None) -> DataFrame:
    """Filter to the given sensors, or return all rows if ``sensor_ids`` is None."""
    return (
        df if sensor_ids is None else df.filter(col("sensor_id").isin(list(sensor_ids)))
    )


def fleet_last_seen(hot: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the latest sample time of every sensor that is registered or appears in the hot table."""
    combined = hot.unionByName(sensors.select("sensor_id"), allowMissingColumns=True)
    return last_seen(combined).select(
        "sensor_id",
        coalesce("last_seen", lit(PLACEHOLDER_TIME)).alias("last_seen"),
        col("last_seen").isNotNull().alias("has_data"),
    )


def get_latest_rows(hot: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows per sensor. Spark limits each partition before the shuffle."""
    recency = row_number().over(Window.partitionBy("sensor_id").orderBy(desc("ts_smp")))
    ranked = hot.select(
        "sensor_id",
        recency.alias("recency"),
        "ts_smp",
        "ts_ing",
        *_measurement_columns(),
    )
    return ranked.filter(col("recency") <= limit)


def get_recent_rows(
    hot: DataFrame,
    period: timedelta = HOUR,
    sensor_ids: Sequence[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return rows sampled in the ``period`` ending at ``now``, which defaults to the latest ingest time."""
    end = lit(now) if now else _latest_ingest_time(hot)
    is_recent = (col("ts_smp") > shift_time(end, -period)) & (col("ts_smp") <= end)
    age_ms = floor(elapsed("ts_smp", end, MILLISECOND)).alias("age_ms")
    recent_rows = filter_by_sensors(hot, sensor_ids).filter(is_recent)
    return recent_rows.select("sensor_id", "ts_smp", *_measurement_columns(), age_ms)


def get_health_events(health: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row per sample and flag for samples ingested from ``start`` up to ``end``."""
    prefix = substring_index("flag", "_", 1)
    modality_names = [modality.name for modality in MODALITIES]
    values = [
        when(col("modality") == modality.name, col(modality.column))
        for modality in MODALITIES
    ]
    return (
        health.filter(in_time_range("ts_ing", start, end))
        .withColumn("flag", explode(array_distinct("flags")))
        .filter(col("flag").isNotNull())
        .withColumn(
            "modality",
            when(col("flag").contains("_") & prefix.isin(modality_names), prefix),
        )
        .withColumn("value", nan_to_null(coalesce(*values)))
        .select("seq", "flag", "sensor_id", "ts_ing", "ts_smp", "modality", "value")
    )


def mask_invalid_values(hot: DataFrame) -> DataFrame:
    """Null out invalid measurements and add a status column (ok, missing or invalid) for each modality."""
    masked_cols, status_cols = [], []
    for modality in MODALITIES:
        column = modality.column
        is_valid = in_range(modality)
        status = when(nan_to_null(column).isNull(), "missing").when(is_valid, "ok")
        masked_cols.append(when(is_valid, col(column)).alias(column))
        status_cols.append(status.otherwise("invalid").alias(f"{column}_status"))
    return hot.select("sensor_id", "ts_smp", *masked_cols, *status_cols)


def resample_vitals(
    hot: DataFrame,
    health: DataFrame,
    start: datetime,
    duration: timedelta = DAY,
    step: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Resample vitals to their mean per fixed time slot, for each sensor active in the period.

    Gaps are not interpolated: each slot's ``state`` is ``no_data``, ``degraded`` or ``ok``.
    """

    def assign_slots(df: DataFrame, time_col: str, *columns: Column) -> DataFrame:
        slot = floor(elapsed(lit(start), time_col, step)).cast("int").alias("slot")
        return df.filter(in_time_range(time_col, start, start + duration)).select(
            "sensor_id", slot, *columns
        )

    mean_inputs = {
        f"{vital.column}_mean": when(in_range(vital), col(vital.column))
        for vital in VITALS
    }
    value_cols = [value.alias(name) for name, value in mean_inputs.items()]
    slotted_rows = assign_slots(
        hot, "ts_smp", lit(1).alias("sample"), *value_cols
    ).unionByName(
        assign_slots(health, "ts_ing", lit(1).alias("event")), allowMissingColumns=True
    )
    statistics = struct(
        count("sample").alias("samples"),
        count("event").alias("events"),
        *(avg(name).alias(name) for name in mean_inputs),
    )
    # Each sensor's map is bounded in size, with at most one entry per slot.
    dense_grid = (
        slotted_rows.groupBy("sensor_id", "slot")
        .agg(statistics.alias("statistics"))
        .groupBy("sensor_id")
        .agg(
            map_from_entries(collect_list(struct("slot", "statistics"))).alias("slots")
        )
        .withColumn("slot", explode(sequence(lit(0), lit(-(-duration // step) - 1))))
    )
    slot_stats = try_element_at("slots", col("slot"))
    sample_count = zeroifnull(slot_stats["samples"])
    event_count = zeroifnull(slot_stats["events"])
    slot_start = unix_micros(lit(start)) + col("slot").cast("long") * to_micros(step)
    return dense_grid.select(
        "sensor_id",
        timestamp_micros(slot_start).alias("slot_start"),
        sample_count.alias("samples"),
        event_count.alias("health_events"),
        *(slot_stats[name].alias(name) for name in mean_inputs),
        when(event_count > 0, "degraded")
        .when(sample_count > 0, "ok")
        .otherwise("no_data")
        .alias("state"),
    )


def build_status_board(
    hot: DataFrame,
    health: DataFrame,
    sensors: DataFrame,
    online_within: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Report connectivity, battery and last-hour health events per sensor, as of the latest ingest time."""
    battery_reading = when(in_range(BATTERY), struct("ts_smp", BATTERY.column)).alias(
        "charge"
    )
    contacts = hot.select("sensor_id", "ts_ing", battery_reading).unionByName(
        health.select("sensor_id", "ts_ing", col("ts_ing").alias("event_at")),
        allowMissingColumns=True,
    )
    now = _latest_ingest_time(contacts)
    registered_sensors = sensors.select("sensor_id", lit(1).alias("listed"))
    status = (
        when(F.max("ts_ing").isNull(), "silent")
        .when(F.max("ts_ing") >= shift_time(now, -online_within), "online")
        .otherwise("offline")
    )
    return (
        contacts.unionByName(registered_sensors, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            (count("listed") > 0).alias("registered"),
            F.max("ts_ing").alias("last_contact"),
            status.alias("status"),
            F.max("charge")[BATTERY.column].alias("battery"),
            count_if(col("event_at") > shift_time(now, -HOUR)).alias(
                "events_last_hour"
            ),
        )
    )


def to_live_entries(readings: DataFrame) -> DataFrame:
    """Convert long-format readings to live view entries, with the sort keys first in each struct."""
    return readings.select(
        "sensor_id",
        "modality",
        when(is_valid_reading(), struct("ts_smp", "ts_ing", "seq", "value")).alias(
            "valid"
        ),
        struct("ts_ing", "seq", "flag_type_code").alias("report"),
    )


def newest_live_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid reading and latest report per sensor and modality, for any input order."""
    return entries.groupBy("sensor_id", "modality").agg(
        F.max("valid").alias("valid"), F.max("report").alias("report")
    )
