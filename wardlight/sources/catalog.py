"""Readers for the input tables, each stored as ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, Row, SparkSession

from wardlight.domain import MODALITIES, Modality
from wardlight.sources import schemas
from wardlight.sources.history import open_warehouse
from wardlight.sources.packet_files import read_packets
from wardlight.sources.tables import is_table

TABLE_SCHEMAS = {
    "health_check": schemas.HEALTH_LOG,
    "hot_cells": schemas.HOT_CELLS,
    "modality_ranges": schemas.MODALITY_RANGES,
    "model_versions": schemas.MODEL_VERSIONS,
    "packets": schemas.PACKETS,
    "patient_sensors": schemas.PATIENT_SENSORS,
    "patients": schemas.PATIENTS,
    "prediction_log": schemas.PREDICTION_LOG,
    "sensors": schemas.SENSORS,
    "shock_labels": schemas.SHOCK_LABELS,
    "stream_data": schemas.HOT_VITALS,
    "vitals_history": schemas.WAREHOUSE,
    "loaner_vitals": schemas.WAREHOUSE,
    "spot_checks": schemas.SPOT_CHECKS,
}

MAX_SETTINGS_ROWS = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if table_name == "packets":
        return read_packets(spark, table_path(data_dir, table_name))
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files or warehouse table at ``path`` with the schema of ``table_name``."""
    if table_name == "vitals_history" and is_table(spark, path):
        return (
            open_warehouse(spark, path).read().select(*TABLE_SCHEMAS[table_name].names)
        )
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
        .select(*TABLE_SCHEMAS[table_name].names)
    )


def collect_settings(settings_df: DataFrame) -> list[Row]:
    """Collect a settings table to the driver. Raises if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"A table of settings may have at most {MAX_SETTINGS_ROWS} rows."
        )
    return rows


def get_configured_modalities(ranges_df: DataFrame) -> tuple[Modality, ...]:
    """Return the listed modalities. Unknown ones get numbered columns, so any name is safe."""
    column_by_modality = {modality.name: modality.column for modality in MODALITIES}
    range_rows = collect_settings(ranges_df.select(*schemas.MODALITY_RANGES.names))
    return tuple(
        Modality(
            name,
            column_by_modality.get(name, f"value_{index}"),
            packet_field,
            min_value,
            max_value,
        )
        for index, (name, packet_field, min_value, max_value) in enumerate(
            sorted(range_rows)
        )
    )
