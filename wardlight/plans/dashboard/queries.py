"""Queries on the hot tables. The default dates assume the data runs through February 2026."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.functions.quality import format_flags
from wardlight.functions.times import DAY, HOUR
from wardlight.operators import bedside
from wardlight.operators.cells import CELL_KEY, filter_cells_by_sensors, decode_cells
from wardlight.operators.patients import (
    filter_relevant_assignments,
    attribute_samples_to_patients,
)
from wardlight.plans.dashboard.cell_export import export_cells
from wardlight.plans.ingest.inputs import create_seeded_stores
from wardlight.session import create_scratch_dir
from wardlight.sources.catalog import read_parquet, read_table
from wardlight.sources.stores import Stores


def hot_table_scan(
    spark: SparkSession, data_dir: str, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Decode the cell export of both hot tables into typed rows of vitals, timestamps and flags."""
    cells_df = filter_cells_by_sensors(
        read_table(spark, data_dir, "hot_cells"), sensors
    )
    return decode_cells(cells_df).withColumn("flags", format_flags())


def hot_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both hot tables as keyed cells, newest first, and return the written cells."""
    path = f"{create_scratch_dir(spark, 'export')}/cells"
    hot_df = read_table(spark, data_dir, "stream_data")
    export_cells(hot_df, read_table(spark, data_dir, "health_check"), path)
    cells_df = read_parquet(spark, path, "hot_cells")
    return cells_df.select(*CELL_KEY, F.hex("cell_value").alias("value_hex"))


def last_seen_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest stored sample time, the watermark that ingestion resumes from."""
    hot_df = read_table(spark, data_dir, "stream_data")
    return bedside.fleet_last_seen(hot_df, read_table(spark, data_dir, "sensors"))


def latest_readings(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest ``count`` rows per sensor, for the bedside trend display."""
    hot_df = bedside.filter_by_sensors(
        read_table(spark, data_dir, "stream_data"), sensors
    )
    return bedside.get_latest_rows(hot_df, count)


def recent_vitals(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last ``period`` of vitals for the given sensors, or for all sensors by default."""
    return bedside.get_recent_rows(
        read_table(spark, data_dir, "stream_data"), period, sensors
    )


def patient_recent_vitals(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = HOUR,
    patients: Sequence[int] | None = None,
) -> DataFrame:
    """Return the last ``period`` of vitals by patient, across all their assigned sensors."""
    recent_df = recent_vitals(spark, data_dir, period)
    assignments_df = filter_relevant_assignments(
        recent_df, read_table(spark, data_dir, "patient_sensors"), patients
    )
    vitals_df = attribute_samples_to_patients(recent_df, assignments_df)
    return (
        vitals_df
        if patients is None
        else vitals_df.filter(col("patient_id").isin(list(patients)))
    )


def health_events_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 2, 27, 12, tzinfo=UTC),
    end: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return one row per flag for the flagged samples ingested from ``start`` up to ``end``."""
    return bedside.get_health_events(
        read_table(spark, data_dir, "health_check"), start, end
    )


def masked_vitals_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hot table rows for plotting, with bad values masked as missing or invalid."""
    return bedside.mask_invalid_values(read_table(spark, data_dir, "stream_data"))


def vitals_plot_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 2, 28, tzinfo=UTC),
) -> DataFrame:
    """Resample a day of vitals into 15-minute buckets, marking gaps and data quality issues."""
    hot_df = read_table(spark, data_dir, "stream_data")
    return bedside.resample_vitals(
        hot_df, read_table(spark, data_dir, "health_check"), start
    )


def sensor_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every sensor, including non-reporting and unregistered ones."""
    return bedside.build_status_board(
        read_table(spark, data_dir, "stream_data"),
        read_table(spark, data_dir, "health_check"),
        read_table(spark, data_dir, "sensors"),
    )


def _get_retention_times(stores: Stores) -> DataFrame:
    """Return every row of both hot tables with the timestamp that retention is based on."""
    hot_df = stores.hot.read().select(lit("stream_data"), "sensor_id", "ts_smp")
    health_df = stores.health.read().select(lit("health_check"), "sensor_id", "ts_ing")
    return hot_df.union(health_df).toDF("store", "sensor_id", "time")


def hot_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    keep: timedelta = DAY,
) -> DataFrame:
    """Expire rows older than ``keep`` from both hot tables and report the counts per sensor."""
    stores = create_seeded_stores(spark, data_dir)
    stores.import_health(read_table(spark, data_dir, "health_check"))
    before_df = _get_retention_times(stores).withColumnRenamed("time", "held")
    stores.expire(now - keep)
    return (
        before_df.unionByName(_get_retention_times(stores), allowMissingColumns=True)
        .groupBy("store", "sensor_id")
        .agg(
            F.count("time").alias("kept"),
            (F.count("held") - F.count("time")).alias("removed"),
            F.min("time").alias("oldest_kept"),
        )
    )
