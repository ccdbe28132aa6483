"""Report on a period of the warehouse without truncating fever episodes at its boundaries."""

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from wardlight.domain import CODE_VALID, TEMPERATURE
from wardlight.functions.quality import has_code, has_modality
from wardlight.models.linear import LOGISTIC
from wardlight.models.registry import ModelRegistry
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.episodes import FEVER, READING_ORDER, sustained_episodes
from wardlight.operators.features import build_complete_features
from wardlight.session import materialize
from wardlight.sources.history import Period, open_warehouse, read_period
from wardlight.sources.tables import Table


def _find_open_boundaries(df: DataFrame, period: Period) -> DataFrame:
    """For each sensor with rows in ``period``, flag whether a fever may extend before or after ``df``."""
    is_temperature = has_modality(TEMPERATURE)
    sample_time = col("ts_smp")
    is_non_breach = is_temperature & ~FEVER.breached()
    reading = when(is_temperature, struct(*READING_ORDER, is_non_breach.alias("calm")))
    is_bounded_before = (
        bool_or(is_non_breach & (sample_time < period.start)) | F.min(reading)["calm"]
    )
    is_bounded_after = (
        bool_or(is_non_breach & (sample_time >= period.end)) | F.max(reading)["calm"]
    )
    boundaries_df = df.groupBy("sensor_id").agg(
        bool_or(period.holds()).alias("in_period"),
        (~is_bounded_before.eqNullSafe(True)).alias("open_before"),
        (~is_bounded_after.eqNullSafe(True)).alias("open_after"),
    )
    return boundaries_df.filter("in_period")


def _scan_adjacent_days(
    warehouse: Table, sensors_df: DataFrame, days: list[date | None]
) -> Iterator[DataFrame]:
    """Yield temperatures from growing batches of ``days`` until each sensor has a non-breach reading."""
    batch_size = 1
    while days and not sensors_df.isEmpty():
        batch_days = set(days[:batch_size])
        days = days[batch_size:]
        batch_size = batch_size * 4
        temperatures_df = warehouse.read(batch_days.__contains__).filter(
            has_modality(TEMPERATURE)
        )
        batch_df = materialize(
            temperatures_df.join(
                broadcast_if_small(sensors_df), "sensor_id", "left_semi"
            )
        )
        yield batch_df
        bounded_sensors_df = (
            batch_df.filter(~FEVER.breached()).select("sensor_id").distinct()
        )
        sensors_df = materialize(
            sensors_df.join(bounded_sensors_df, "sensor_id", "left_anti")
        )


def find_episodes_in_period(warehouse: Table, period: Period) -> DataFrame:
    """Return the complete fever episodes overlapping ``period``, for sensors with rows in it."""
    period_df = warehouse.read(period.touches)
    stored_days = warehouse.days()
    boundaries_df = materialize(_find_open_boundaries(period_df, period))
    earlier_days = [
        day for day in reversed(stored_days) if day is None or day < period.first_day
    ]
    later_days = [
        day for day in stored_days if day is not None and day > period.last_day
    ]
    adjacent_dfs = [
        *_scan_adjacent_days(
            warehouse,
            boundaries_df.filter("open_before").select("sensor_id"),
            earlier_days,
        ),
        *_scan_adjacent_days(
            warehouse,
            boundaries_df.filter("open_after").select("sensor_id"),
            later_days,
        ),
    ]
    episodes_df = sustained_episodes(
        reduce(DataFrame.unionByName, adjacent_dfs, period_df)
    )
    overlaps_period = (col("start_ts") < period.end) & (col("end_ts") >= period.start)
    return episodes_df.filter(overlaps_period).join(
        boundaries_df, "sensor_id", "left_semi"
    )


def build_period_report(
    spark: SparkSession, warehouse_path: str, registry_path: str, period: Period
) -> DataFrame:
    """Summarize data quality, peak risk and fever episodes per sensor with rows in ``period``."""
    warehouse = open_warehouse(spark, warehouse_path)
    period_df = read_period(warehouse, period)
    model = ModelRegistry(spark, registry_path).deployed(LOGISTIC)
    flagged_count = count_if(~has_code(CODE_VALID)).alias("flagged_rows")
    quality_df = period_df.groupBy("sensor_id").agg(
        count("*").alias("row_count"), flagged_count
    )
    risk_df = (
        model.score(build_complete_features(period_df))
        .groupBy("sensor_id")
        .agg(count("*").alias("scored"), F.max("risk").alias("peak_risk"))
    )
    fever_df = (
        find_episodes_in_period(warehouse, period)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("episodes"),
            F.sum("readings").alias("fever_readings"),
            F.min("start_ts").alias("fever_from"),
            F.max("end_ts").alias("fever_to"),
        )
    )
    report_df = quality_df.join(risk_df, "sensor_id", "left").join(
        fever_df, "sensor_id", "left"
    )
    return report_df.fillna(0, ["scored", "episodes", "fever_readings"])
