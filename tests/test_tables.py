"""Tests for table idempotency, write failures, retention and compaction."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.builders import timestamp_at, make_hot_table, collect_tuples
from wardlight.session import CHECKPOINT_DIR, records_to_df, create_scratch_dir
from wardlight.sources import files
from wardlight.sources.files import Location
from wardlight.sources.journal import CommitLog
from wardlight.sources.schemas import LONG, STRING, TIME, schema
from wardlight.sources.stores import HotTable
from wardlight.sources.tables import Layout, Load, Table

DAY = 86_400
LAYOUT = Layout(
    schema(key=STRING, time=TIME, value=LONG, optional=("time",)), "day", "time"
)


def rows(spark, *triples):
    records = [
        {
            "key": key,
            "time": None if seconds is None else timestamp_at(seconds),
            "value": value,
        }
        for key, seconds, value in triples
    ]
    return records_to_df(spark, records, LAYOUT.schema.toNullable())


def test_append_is_idempotent_and_keeps_duplicates_within_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    assert table.read().count() == 0

    for load in (Load("a/b=c"), Load("other"), Load("a/b=c")):
        table.append(rows(spark, ("x", 0, 1), ("x", 0, 1), ("y", None, 2)), load)

    reopened_df = Table(spark, str(tmp_path), LAYOUT).read()
    assert (
        collect_tuples(reopened_df, "key", "day")
        == [("x", date(2026, 2, 10))] * 4 + [("y", None)] * 2
    )


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)

    with pytest.raises(Exception, match="Null in required column key"):
        table.append(rows(spark, ("x", 0, 1), (None, DAY, 2)).repartition(2), Load("a"))
    assert table.read().count() == 0

    table.append(rows(spark, ("x", 0, 1)), Load("a"))
    assert table.read().count() == 1


def test_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, str(tmp_path), LAYOUT)

    with pytest.raises(ValueError, match="another schema"):
        Table(spark, str(tmp_path), Layout(schema(key=STRING)))


def total(combined_df):
    return combined_df.groupBy("key", "time").agg(F.sum("value").alias("value"))


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.append(rows(spark, ("x", 0, 1), ("x", DAY, 2), ("y", DAY, 3)), Load("a"))
    snapshot_df = table.read()

    table.fold(rows(spark, ("x", DAY, 20), ("z", DAY, 40)), total, Load("b"))

    assert collect_tuples(table.read(), "value") == [(1,), (3,), (22,), (40,)]
    assert collect_tuples(snapshot_df, "value") == [(1,), (2,), (3,)]
    (shared_file,) = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    (superseded_dir,) = table.superseded_folders()
    assert "day=2026-02-10" in shared_file and superseded_dir.endswith("day=2026-02-11")


def test_replayed_batches_are_not_counted_twice(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        table.fold(
            rows(spark, ("x", None, 10**batch_id)), total, Load("stream", batch_id)
        )

    assert collect_tuples(table.read(), "value") == [(11111,)]


def test_expire_keeps_row_at_cutoff(either_session, tmp_path):
    table = Table(either_session, str(tmp_path), LAYOUT)
    offsets = [0, DAY + 99.999, DAY + 100, 2 * DAY]
    table.append(
        rows(either_session, *(("x", seconds, i) for i, seconds in enumerate(offsets))),
        Load("a"),
    )

    for _ in range(2):
        table.expire("time", timestamp_at(DAY + 100))
        assert collect_tuples(table.read(), "value") == [(2,), (3,)]
    table.expire("time", timestamp_at(9 * DAY))
    assert table.read().count() == 0


def read_values_from_disk(directory: Path) -> list[int]:
    tables = (pq.ParquetFile(file).read() for file in directory.rglob("*.parquet"))
    return sorted(value for table in tables for value in table["value"].to_pylist())


def test_uncommitted_load_is_rewritten_on_retry(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "write", lambda *_: 1 / 0)
        table.append(rows(spark, ("x", 0, 1)), Load("a"))
    assert not table.has(Load("a")) and table.read().count() == 0

    table.append(rows(spark, ("x", 0, 1)), Load("a"))
    assert table.read().count() == 1 and len(table.superseded_folders()) == 1


def test_vacuum_deletes_expired_rows_only_after_grace_period(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.append(
        rows(spark, ("x", 0, 1), ("x", DAY, 2), ("x", DAY + 9, 3), ("x", 2 * DAY, 4))
    )
    table.expire("time", timestamp_at(DAY + 5))

    table.remove_superseded(timedelta(hours=1))
    assert read_values_from_disk(tmp_path) == [1, 2, 3, 3, 4]
    table.remove_superseded()
    assert read_values_from_disk(tmp_path) == [3, 4]


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as previous_run:
        previous_run.setattr(files, "_made_in_this_run", set())
        Table(spark, str(tmp_path), LAYOUT).append(rows(spark, ("x", 0, 1)))
    table = Table(spark, str(tmp_path), LAYOUT, grace=timedelta(0))

    table.expire("time", timestamp_at(DAY))

    assert (
        read_values_from_disk(tmp_path) == [1] and len(table.superseded_folders()) == 1
    )
    with pytest.raises(PermissionError):
        table.root.remove_own()


def test_auto_compaction_limits_file_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MERGE_AT", 3)
    table = Table(spark, str(tmp_path), LAYOUT)
    file_counts = []
    for batch_id in range(27):
        table.append(rows(spark, ("x", batch_id, batch_id)), Load("stream", batch_id))
        file_counts.append(len(table.read().inputFiles()))

    assert max(file_counts) == 6
    assert read_values_from_disk(tmp_path) == sorted([*range(27)] * 4)
    table.remove_superseded()
    assert read_values_from_disk(tmp_path) == [
        value for (value,) in collect_tuples(table.read(), "value")
    ]
    assert (
        len([*tmp_path.glob("write=*")]) == 1
        and len([*tmp_path.glob("_versions/*.json")]) < 9
    )
    assert table.has(Load("stream", 26)) and not table.has(Load("stream", 27))


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_load_history(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.append(rows(spark, ("x", DAY, 9)))
    for load_name in "abc":
        table.append(
            rows(spark, ("x", 0, 1), ("x", 0, 1), ("y", None, 2)), Load(load_name)
        )
    rows_before = collect_tuples(table.read(), "value", "day")
    unfragmented_files = table.read(lambda day: day == date(2026, 2, 11)).inputFiles()

    table.compact(rows_per_file=4)
    table.append(rows(spark, ("x", 0, 1)), Load("c"))

    assert collect_tuples(table.read(), "value", "day") == rows_before
    assert len(unfragmented_files) == 1 and set(unfragmented_files) < set(
        table.read().inputFiles()
    )
    assert len(table.read().inputFiles()) <= 4


def test_compaction_splits_large_partition_by_rows_per_file(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    for key in "abcdefg":
        table.append(rows(spark, *((key, 0, value) for value in range(100))))

    table.compact(rows_per_file=120)

    assert (len(table.read().inputFiles()), table.read().count()) == (6, 700)


def test_append_each_writes_loads_separately_and_exactly_once(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    loads = [
        (rows(spark, ("x", 0, batch_id)), Load("feed", batch_id))
        for batch_id in range(10)
    ]
    table.append(*loads[0])

    table.append_each([*loads[:3], *loads[1:]])
    table.append_each(loads)

    assert collect_tuples(table.read(), "value") == [
        (batch_id,) for batch_id in range(10)
    ]
    assert len(table.read().inputFiles()) == 10


def test_append_each_does_not_commit_past_failed_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    next_load = rows(spark, ("x", 0, 1)), Load("feed", 1)

    with pytest.raises(Exception, match="Null in required column key"):
        table.append_each([(rows(spark, (None, 0, 0)), Load("feed", 0)), next_load])
    table.append_each([(rows(spark, ("x", 0, 0)), Load("feed", 0)), next_load])

    assert collect_tuples(table.read(), "value") == [(0,), (1,)]


def test_late_rows_are_compacted_without_rewriting_large_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    columns = {"key": lit("x"), "time": lit(timestamp_at(0)), "value": xxhash64("id")}
    table.append(spark.range(200_000).withColumns(columns))
    large_files = set(table.read().inputFiles())

    for value in range(Table.MERGE_AT - 1):
        table.append(rows(spark, ("late", 0, value)))

    assert large_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) == len(large_files) + 1
    assert table.read().count() == 200_000 + Table.MERGE_AT - 1


def make_hot_rows(spark, *pairs):
    return make_hot_table(
        spark,
        *({"ts_smp": timestamp_at(seconds), "seq": seq} for seconds, seq in pairs),
    )


def test_in_order_upsert_does_not_rewrite_historical_files(spark, tmp_path):
    hot_table = HotTable(spark, str(tmp_path))
    hot_table.upsert(make_hot_rows(spark, (0, 1), (10, 2)), Load("a"))
    historical_files = {
        file for file in hot_table.read().inputFiles() if "2026-02-10" in file
    }

    hot_table.upsert(make_hot_rows(spark, (10, 3), (20, 4), (DAY, 5)), Load("b"))

    assert collect_tuples(hot_table.read(), "seq") == [(1,), (3,), (4,), (5,)]
    assert collect_tuples(hot_table.read(since=timestamp_at(20)), "seq") == [(4,), (5,)]
    assert collect_tuples(hot_table.newest(), "seq") == [(5,)]
    assert len(hot_table.newest().inputFiles()) == 1
    assert historical_files and historical_files < set(hot_table.read().inputFiles())


def test_upsert_can_replace_historical_row(spark, tmp_path):
    hot_table = HotTable(spark, str(tmp_path))
    hot_table.upsert(make_hot_rows(spark, (0, 1), (DAY, 2), (2 * DAY, 3)), Load("a"))
    hot_table.upsert(make_hot_rows(spark, (DAY, 4)), Load("b"))

    assert collect_tuples(hot_table.read(), "seq") == [(1,), (3,), (4,)]
    assert collect_tuples(hot_table.newest(), "seq") == [(3,)]


def test_publish_never_overwrites_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "result.json"
    assert (
        location.compute_once(lambda: {"a": 1})
        == location.compute_once(lambda: 2)
        == {"a": 1}
    )

    with pytest.raises(FileExistsError):
        location.publish_json(3)


def test_scratch_dirs_are_unique_and_under_session_checkpoint_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    scratch_dir = create_scratch_dir(spark, "test")

    assert scratch_dir.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir != create_scratch_dir(spark, "test")
