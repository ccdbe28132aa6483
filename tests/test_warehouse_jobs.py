"""Tests for jobs that rewrite the vitals history or maintain tables derived from it."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import timestamp_at, history, make_reading, collect_tuples
from tests.comparison import assert_same_table
from wardlight.plans.warehouse import jobs, upkeep
from wardlight.sources.catalog import get_configured_modalities, read_table
from wardlight.sources.stores import Stores


def test_relayout_preserves_rows_and_sorts_within_files(spark, awkward_data, tmp_path):
    history_df = read_table(spark, awkward_data, "vitals_history")
    jobs.relayout(history_df, str(tmp_path))
    warehouse = jobs.relayout(history_df, str(tmp_path))

    assert_same_table(warehouse.read().drop("smp_date").toArrow(), history_df.toArrow())
    for file in Path(tmp_path).rglob("*.parquet"):
        arrow_table = pq.ParquetFile(file).read(["modality", "flag_type_code"])
        assert file.parent.name.startswith("smp_date=")
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in arrow_table.column_names]
        )


def test_revalidation_changes_only_flag_codes_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    history_df = read_table(spark, awkward_data, "vitals_history")
    modalities = get_configured_modalities(
        read_table(spark, awkward_data, "modality_ranges")
    )
    corrected, audit = jobs.revalidate(history_df, modalities, str(tmp_path / "first"))
    _, second_audit = jobs.revalidate(
        corrected.read(), modalities, str(tmp_path / "second")
    )

    unchanged_columns_df = corrected.read().drop("smp_date", "flag_type_code")
    assert_same_table(
        unchanged_columns_df.toArrow(), history_df.drop("flag_type_code").toArrow()
    )
    assert audit.read().count() > 0
    assert second_audit.read().count() == 0


def test_daily_summary_includes_late_readings_and_skips_replayed_load(spark, tmp_path):
    first_df = history(spark, [make_reading(0, 36.0), make_reading(9, 37.0)])
    second_df = history(
        spark,
        [
            make_reading(5, 41.0, ts_ing=timestamp_at(90_000)),
            make_reading(90_000, 38.0),
        ],
    )
    summary = jobs.DailySummary(spark, str(tmp_path))
    for batch_id, batch_df in [(0, first_df), (1, second_df), (1, second_df)]:
        summary.add(batch_df, batch_id)

    columns = ("readings", "value_min", "value_mean", "value_max", "last_load")
    statistics = collect_tuples(summary.read(), *columns)
    assert statistics == [(1, 38.0, 38.0, 38.0, 1), (3, 36.0, 38.0, 41.0, 1)]


def test_partition_stats_count_files_and_distinct_packets_across_int64_range(
    spark, tmp_path
):
    sequence_numbers = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    stores = Stores(spark, str(tmp_path))
    for _ in range(2):
        stores.warehouse.append(
            history(spark, [make_reading(0, 37.0, seq=seq) for seq in sequence_numbers])
        )

    assert collect_tuples(
        upkeep.get_partition_stats(stores), "row_count", "packet_count", "files"
    ) == [(22, 11, 2)]
