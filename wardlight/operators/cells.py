"""Encode the hot table and health log as key-value store cells, and decode cells back to rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring_index,
    transform,
    unix_millis,
    when,
)

from wardlight.domain import MEASUREMENT_COLUMNS, MODALITIES
from wardlight.functions.binary import (
    encode_big_endian_long,
    decode_big_endian_long,
    double_to_bits,
    bits_to_double,
    millis_to_timestamp,
)

CELL_KEY = ["table_id", "row_key", "family", "qualifier"]

# Row keys are "<sensor_id>#<reversed_ts>", where reversed_ts is this value minus epoch milliseconds.
REVERSED_TIME_BASE = 9_999_999_999_999

# The exported hot table is keyed by sample time. All other tables are keyed by ingest time.
HOT_TABLE_ID = "stream_data"
HEALTH_TABLE_ID = "health_check"


def _parse_row_key() -> tuple[Column, Column]:
    """Split ``row_key`` into its sensor id and reversed timestamp."""
    key = when(col("row_key").contains("#"), col("row_key"))
    suffix = substring_index(key, "#", -1)
    sensor_id = left(key, length(key) - length(suffix) - 1)
    return sensor_id, when(suffix.rlike(r"\A-?\d{1,18}\z"), suffix.cast("long"))


def filter_cells_by_sensors(
    cells: DataFrame, sensor_ids: Sequence[str] | None
) -> DataFrame:
    """Filter cells by exact sensor id, or return all if None. Key prefix filters are pushed down."""
    if sensor_ids is None:
        return cells
    prefix_filters = (
        col("row_key").startswith(f"{sensor_id}#") for sensor_id in sensor_ids
    )
    return cells.filter(
        reduce(or_, prefix_filters, lit(False))
        & _parse_row_key()[0].isin(list(sensor_ids))
    )


def _latest_cell_value(family: str, qualifier: str) -> Column:
    is_target_cell = (col("family") == family) & (col("qualifier") == qualifier)
    return max_by("bits", when(is_target_cell, col("cell_ts")))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Decode cells into one typed row per table and row key, using the latest version of each cell.

    Missing or undecodable values become null. Sensor ids may contain ``#``.
    """
    flags = collect_set(when(col("family") == "flag", col("qualifier")))
    pivoted = (
        cells.withColumn("bits", decode_big_endian_long("cell_value"))
        .groupBy("table_id", "row_key")
        .agg(
            *(
                _latest_cell_value("meta", time_col).alias(time_col)
                for time_col in ("ts_smp", "ts_ing")
            ),
            *(
                _latest_cell_value("vitals", modality.name).alias(modality.column)
                for modality in MODALITIES
            ),
            sort_array(flags).alias("flags"),
        )
    )
    sensor_id, reversed_ts = _parse_row_key()
    key_millis = REVERSED_TIME_BASE - reversed_ts
    is_hot_table = col("table_id") == HOT_TABLE_ID
    return pivoted.select(
        "table_id",
        "row_key",
        sensor_id.alias("sensor_id"),
        millis_to_timestamp(
            when(is_hot_table, key_millis).otherwise(col("ts_smp"))
        ).alias("ts_smp"),
        millis_to_timestamp(
            when(is_hot_table, col("ts_ing")).otherwise(key_millis)
        ).alias("ts_ing"),
        *(bits_to_double(col(column)).alias(column) for column in MEASUREMENT_COLUMNS),
        "flags",
    )


def get_latest_row(cells: DataFrame, sensor_id: str) -> DataFrame:
    """Return the sensor's latest decoded row, if any. ``cells`` must come from a single table."""
    sensor_cells = filter_cells_by_sensors(cells, [sensor_id])
    (latest_key,) = sensor_cells.agg(min_by("row_key", _parse_row_key()[1])).first()
    return decode_cells(sensor_cells.filter(col("row_key") == latest_key))


def _to_cells(
    df: DataFrame, table_id: str, key_time_col: str, meta_time_col: str
) -> DataFrame:
    def make_cell(family: str, qualifier: Column | str, value: Column) -> Column:
        fields = {
            "family": lit(family),
            "qualifier": lit(qualifier),
            "cell_value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    numeric_cells = array(
        make_cell(
            "meta", meta_time_col, encode_big_endian_long(unix_millis(meta_time_col))
        ),
        *(
            make_cell("vitals", m.name, encode_big_endian_long(col(m.column)))
            for m in MODALITIES
        ),
    )
    flag_cells = transform("flags", lambda flag: make_cell("flag", flag, lit(b"1")))
    row_key = concat_ws(
        "#", "sensor_id", REVERSED_TIME_BASE - unix_millis(key_time_col)
    )
    key_cols = lit(table_id).alias("table_id"), row_key.alias("row_key")
    return (
        df.withColumns(
            {name: double_to_bits(col(name)) for name in MEASUREMENT_COLUMNS}
        )
        .select(*key_cols, "seq", "ts_ing", inline(concat(numeric_cells, flag_cells)))
        .dropna(subset=["qualifier", "cell_value"])
    )


def encode_cells(hot: DataFrame, health: DataFrame) -> DataFrame:
    """Encode both tables as cells, deduplicating by cell key and keeping the value with the highest ``seq``.

    A missing vital is stored as NaN in the hot table and has no cell in the health log.
    """
    nan_filled = {name: coalesce(name, lit(math.nan)) for name in MEASUREMENT_COLUMNS}
    hot = hot.withColumns(nan_filled | {"flags": array().cast("array<string>")})
    return (
        _to_cells(hot, HOT_TABLE_ID, "ts_smp", "ts_ing")
        .union(_to_cells(health, HEALTH_TABLE_ID, "ts_ing", "ts_smp"))
        .groupBy(*CELL_KEY)
        .agg(
            F.max("ts_ing").alias("cell_ts"),
            max_by("cell_value", "seq").alias("cell_value"),
        )
    )
