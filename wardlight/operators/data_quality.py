"""Data quality metrics by sensor and firmware: invalid readings, ingest latency and unit mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from wardlight import domain
from wardlight.domain import FEVER_TEMPERATURE, TEMPERATURE
from wardlight.functions.quality import (
    has_accepted_time,
    has_code,
    in_range,
    has_modality,
)
from wardlight.functions.times import MILLISECOND, elapsed, utc_date
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.summaries import approx_percentile_columns

UNKNOWN_FIRMWARE = "unknown"
FAHRENHEIT = "°F"


def with_firmware(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add a ``firmware`` column. If the lookup is too large to broadcast, Spark's skew join splits hot keys."""
    firmware_lookup = broadcast_if_small(sensors.select("sensor_id", "firmware"))
    joined = df.join(firmware_lookup, "sensor_id", "left")
    return joined.fillna(UNKNOWN_FIRMWARE, "firmware")


def summarize_data_loss(history: DataFrame) -> DataFrame:
    """Summarize the rate and causes of data loss, by ingest date so that bad sample times are included."""
    return history.groupBy(
        "sensor_id", utc_date("ts_ing").alias("ing_date"), "modality"
    ).agg(
        count("*").alias("total"),
        count_if(has_code(domain.CODE_OUT_OF_RANGE)).alias("out_of_range"),
        count_if(has_code(domain.CODE_MISSING)).alias("missing"),
        count_if(has_code(domain.CODE_INVALID_TIME)).alias("invalid_time"),
        count_if(has_code(domain.CODE_IMPOSSIBLE_TIME)).alias("impossible_time"),
        (100.0 * count_if(~has_code(domain.CODE_VALID)) / count("*")).alias("loss_pct"),
    )


def flag_rates_by_firmware(history: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute bad value and bad timestamp rates by firmware and modality. Null keys mark subtotals."""
    sensor_counts = history.groupBy("sensor_id", "modality").agg(
        count("*").alias("rows"),
        count_if(has_code(*domain.BAD_VALUE_CODES)).alias("bad_value"),
        count_if(has_code(*domain.BAD_TIME_CODES)).alias("bad_time"),
    )

    def flag_rate(column: str) -> Column:
        return (F.sum(column) / F.sum("rows")).alias(f"{column}_share")

    return (
        with_firmware(sensor_counts, sensors)
        .cube("firmware", "modality")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            flag_rate("bad_value"),
            flag_rate("bad_time"),
        )
    )


def compute_ingest_delays(history: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute sample-to-ingest latency percentiles in milliseconds, per day and firmware."""
    samples = history.filter(has_accepted_time()).select(
        "sensor_id", "seq", "ts_smp", "ts_ing"
    )
    return (
        with_firmware(samples.distinct(), sensors)
        .withColumn("delay", elapsed("ts_smp", "ts_ing", MILLISECOND))
        .groupBy(utc_date("ts_ing").alias("ing_date"), "firmware")
        .agg(
            count("*").alias("samples"),
            F.max("delay").alias("max_ms"),
            *approx_percentile_columns(
                "delay", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
            ),
        )
    )


def _to_fahrenheit(celsius: float) -> float:
    return celsius * 9 / 5 + 32


def find_fahrenheit_sensors(history: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find sensors that declare Fahrenheit or have more readings plausible in Fahrenheit than in Celsius.

    Validation flags such readings as out of range, so they never trigger the fever alert.
    ``hidden_fever_readings`` counts those that would exceed the fever threshold once converted.
    """
    value = col("value")
    low = _to_fahrenheit(TEMPERATURE.min_value)
    high = _to_fahrenheit(TEMPERATURE.max_value)
    is_fever = value > _to_fahrenheit(FEVER_TEMPERATURE)
    counts = (
        history.filter(has_modality(TEMPERATURE) & has_accepted_time())
        .groupBy("sensor_id")
        .agg(
            count_if(in_range(TEMPERATURE, "value")).alias("celsius_readings"),
            count_if(value.between(low, high)).alias("fahrenheit_readings"),
            count_if(value.between(low, high) & is_fever).alias(
                "hidden_fever_readings"
            ),
        )
    )
    declared_units = sensors.select(
        "sensor_id", col("units.temp").alias("declared_unit")
    )
    is_mostly_fahrenheit = col("fahrenheit_readings") > col("celsius_readings")
    return counts.join(declared_units, "sensor_id", "left").filter(
        is_mostly_fahrenheit | (col("declared_unit") == FAHRENHEIT)
    )
