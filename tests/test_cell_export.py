"""Tests for exporting the hot tables as key-value cells."""

import math
import struct
from datetime import timedelta

import pyarrow.parquet as pq

from tests.builders import timestamp_at, make_hot_table, collect_dicts, collect_tuples
from wardlight.domain import MODALITIES, PLACEHOLDER_TIME
from wardlight.plans.dashboard.cell_export import export_cells, look_up_latest_row
from wardlight.plans.dashboard.queries import hot_cells_export
from wardlight.session import records_to_df
from wardlight.sources.catalog import read_table
from wardlight.sources.schemas import HEALTH_LOG


def to_epoch_millis(timestamp) -> int:
    return (timestamp - PLACEHOLDER_TIME) // timedelta(milliseconds=1)


def test_exported_cells_match_sequential_upserts(strained, awkward_data):
    cells, timestamp_cols = {}, ["ts_smp", "ts_ing"]
    for table, ts_cols in {
        "stream_data": timestamp_cols,
        "health_check": timestamp_cols[::-1],
    }.items():
        for row in collect_dicts(read_table(strained, awkward_data, table), "seq"):
            key = (
                table,
                f"{row['sensor_id']}#{9_999_999_999_999 - to_epoch_millis(row[ts_cols[0]])}",
            )
            cells[*key, "meta", ts_cols[1]] = struct.pack(
                ">q", to_epoch_millis(row[ts_cols[1]])
            )
            cells |= {
                (*key, "flag", flag): b"1" for flag in row.get("flags", ()) if flag
            }
            for modality in MODALITIES:
                if (
                    value := row[modality.column]
                ) is not None or table == "stream_data":
                    value = math.nan if value is None or math.isnan(value) else value
                    cells[*key, "vitals", modality.name] = struct.pack(">d", value)

    exported_df = hot_cells_export(strained, awkward_data)

    assert collect_tuples(exported_df, *exported_df.columns) == sorted(
        (*key, value.hex().upper()) for key, value in cells.items()
    )


def test_files_are_sorted_by_row_key_and_lookup_matches_exact_sensor_id(
    spark, tmp_path
):
    samples = [("a", 1, 60.0), ("a", 2, -0.5), ("a#1", 3, 62.0), ("ab", 4, 63.0)]
    hot_df = make_hot_table(
        spark,
        *(
            {"sensor_id": s, "ts_smp": timestamp_at(t), "hr": hr}
            for s, t, hr in samples
        ),
    )
    path = tmp_path / "cells"

    export_cells(hot_df, records_to_df(spark, [], HEALTH_LOG), str(path))

    files = sorted(path.rglob("*.parquet"))
    keys = [
        key
        for file in files
        for key in pq.ParquetFile(file).read()["row_key"].to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == 20
    assert collect_tuples(
        look_up_latest_row(spark, str(path), "a"), "ts_smp", "hr"
    ) == [(timestamp_at(2), -0.5)]
    assert look_up_latest_row(spark, str(path), "b").isEmpty()
