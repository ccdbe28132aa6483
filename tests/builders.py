"""Builders for small test inputs. All sensors, patients and measurements are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import records_to_df
from wardlight.sources import schemas

START = datetime(2026, 2, 10, tzinfo=UTC)
ABSENT = object()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_packet_line(offset_seconds: float = 0, **overrides) -> str:
    """Build a JSON packet from valid defaults and ``overrides``. ``ABSENT`` omits a field."""
    packet = {
        "sensor_id": "bed-1",
        "event_timestamp": timestamp_at(offset_seconds).isoformat(),
        "heart_rate": 72,
        "body_temperature": 36.9,
        "spO2": 97,
        "battery_level": 64,
    } | overrides
    return json.dumps(
        {key: value for key, value in packet.items() if value is not ABSENT}
    )


def packets(spark: SparkSession, lines: Iterable[str], first_seq: int = 0) -> DataFrame:
    """Build a DataFrame of ``lines`` in arrival order, all ingested 1000 seconds after ``START``."""
    rows = (
        {"seq": seq, "ts_ing": timestamp_at(1000), "line": line}
        for seq, line in enumerate(lines, first_seq)
    )
    return records_to_df(spark, rows, schemas.PACKETS)


def make_hot_table(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {"sensor_id": "bed-1", "ts_smp": START, "ts_ing": START, "seq": -1}
    return records_to_df(spark, [defaults | row for row in rows], schemas.HOT_VITALS)


def make_reading(seconds: float, value: float | None, **overrides) -> dict:
    """Build a valid temperature reading with no ingestion lag, then apply ``overrides``."""
    return {
        "modality": "temp",
        "sensor_id": "bed-1",
        "ts_smp": timestamp_at(seconds),
        "ts_ing": timestamp_at(seconds),
        "value": value,
        "flag_type_code": 0,
    } | overrides


def history(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    records = ({"seq": seq} | row for seq, row in enumerate(readings))
    return records_to_df(spark, records, schemas.WAREHOUSE)


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(df: DataFrame, name: str, order_by: str = "seq") -> list:
    return [record[name] for record in collect_dicts(df, order_by)]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by those columns."""
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns), *columns)
    ]
