"""Tests for batch ingestion from files to stores, including idempotency and failure recovery."""

from contextlib import contextmanager

import pytest

from tests.builders import (
    timestamp_at,
    column,
    make_hot_table,
    make_packet_line,
    packets,
    collect_tuples,
)
from wardlight.domain import HEART_RATE, Modality
from wardlight.plans.ingest import audit, jobs
from wardlight.plans.warehouse.upkeep import rebuild_hot_stores
from wardlight.sources.packet_files import read_dump
from wardlight.sources.stores import HotTable, Stores
from wardlight.sources.tables import Load

# The last line is deliberately corrupted.
LINES = [
    make_packet_line(10),
    make_packet_line(20, heart_rate=None),
    make_packet_line(15),
    make_packet_line(20),
    make_packet_line(30),
    "{cut off",
]
EXPECTED_TRACE = [
    (0, True, None, 4, "0,0,0,0", False),
    (1, False, "hr_NAN", 4, "2,0,0,0", False),
    (2, False, "TS_IMP", 4, "4,4,4,4", False),
    (3, True, None, 4, "0,0,0,0", False),
    (4, True, None, 4, "0,0,0,0", False),
    (5, False, None, 0, None, True),
]


def collect_trace(spark, stores):
    trace_df = audit.trace_packets(packets(spark, LINES), stores)
    return collect_tuples(trace_df, *trace_df.columns)


@contextmanager
def crash_before_the_hot_write(error=ConnectionError):
    def fail(*_):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(HotTable, "upsert", fail)
        yield


def test_ingest_is_idempotent_across_file_formats_and_partitioning(spark, tmp_path):
    packets(spark, LINES).coalesce(1).write.parquet(str(tmp_path / "one"))
    packets(spark, LINES).repartition(3).write.json(str(tmp_path / "three"))
    stores_path = str(tmp_path / "stores")

    assert jobs.ingest_files(spark, str(tmp_path / "one"), stores_path).count() == len(
        LINES
    )
    assert (
        jobs.ingest_files(spark, str(tmp_path / "three"), stores_path, "json") is None
    )
    assert collect_trace(spark, Stores(spark, stores_path)) == EXPECTED_TRACE


@pytest.mark.parametrize(
    ("store", "write"), [("warehouse", "append"), ("hot", "upsert")]
)
def test_ingest_can_be_retried_after_failure_between_writes(
    spark, tmp_path, store, write
):
    def fail(*_):
        raise ConnectionError

    failing_stores = Stores(spark, str(tmp_path))
    setattr(getattr(failing_stores, store), write, fail)
    with pytest.raises(ConnectionError):
        jobs.ingest(packets(spark, LINES), failing_stores, Load("monday"))

    stores = Stores(spark, str(tmp_path))
    jobs.ingest(packets(spark, LINES), stores, Load("monday"))
    assert collect_trace(spark, stores) == EXPECTED_TRACE
    assert stores.quarantine.read().count() == 1


def test_restores_watermarks_from_hot_table_at_millisecond_precision(spark, tmp_path):
    jobs.ingest(
        packets(spark, [make_packet_line(10.0009)]),
        Stores(spark, str(tmp_path)),
        Load("monday"),
    )
    next_batch_df = packets(
        spark,
        [make_packet_line(9.9999), make_packet_line(10.0001, heart_rate=99)],
        first_seq=1,
    )

    stores = Stores(spark, str(tmp_path))
    assert column(jobs.ingest(next_batch_df, stores, Load("tuesday")), "flags") == [
        ["TS_IMP"],
        [],
    ]
    assert collect_tuples(stores.hot.read(), "ts_smp", "hr") == [(timestamp_at(10), 99)]


def test_new_modality_is_written_to_warehouse_without_schema_change(spark, tmp_path):
    modalities = [HEART_RATE, Modality("resp", "value_1", "resp_rate", 2, 80)]
    stores = Stores(spark, str(tmp_path))
    jobs.ingest(
        packets(spark, [make_packet_line(resp_rate=99)]),
        stores,
        Load("monday"),
        modalities,
    )

    stored_rows = collect_tuples(
        stores.warehouse.read(), "modality", "value", "flag_type_code"
    )
    assert stored_rows == [("hr", 72, 0), ("resp", 99, 1)]
    assert column(stores.health.read(), "flags") == [["resp_INV"]]
    assert collect_tuples(stores.hot.read(), "hr", "temp") == [(72, None)]


@pytest.mark.parametrize("newest_first", [True, False])
def test_read_dump_numbers_lines_across_files_and_splits(
    strained, tmp_path, newest_first
):
    lines = ["" if i % 7 == 0 else f"é {i % 50}" for i in range(300)]
    for name, file_lines in {
        "b": lines[40:41],
        "a": lines[:40],
        "c": lines[41:],
    }.items():
        (tmp_path / f"{name}.txt").write_text(
            "".join(f"{line}\n" for line in file_lines), "utf-8"
        )
    session = strained.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")

    numbered_lines = collect_tuples(
        read_dump(session, str(tmp_path), newest_first), "arrival", "line"
    )
    assert numbered_lines == list(enumerate(lines[::-1] if newest_first else lines, 1))


def test_ingest_dump_validates_oldest_first_and_is_idempotent(spark, tmp_path):
    dump_path = tmp_path / "dump.txt"
    stores_path = str(tmp_path / "stores")
    dump_path.write_text(
        "\n".join(
            [
                make_packet_line(99),
                make_packet_line(15),
                make_packet_line(20),
                make_packet_line(10),
            ]
        )
    )

    samples_df = jobs.ingest_dump(
        spark, str(dump_path), stores_path, clock=timestamp_at(50)
    )
    assert column(samples_df, "flags") == [[], [], ["TS_IMP"], ["TS_IMP"]]
    assert (
        jobs.ingest_dump(spark, str(dump_path), stores_path, clock=timestamp_at(500))
        is None
    )


def test_backlog_is_split_by_utc_day(strained):
    backlog_df = packets(strained, ["a", "b", "c"]).selectExpr(
        "seq", "timestamp_seconds(86399 + seq) AS ts_ing", "line"
    )
    loads = list(jobs.iter_daily_loads(backlog_df))

    lines_by_day = [(day.day, column(df, "line")) for day, df, _ in loads]
    assert lines_by_day == [(1, ["a"]), (2, ["b", "c"])]
    assert [load for _, _, load in loads] == [Load.of(df) for _, df, _ in loads]


def test_incremental_ingest_loads_only_new_packets_even_after_crash(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    stores_path = str(tmp_path / "stores")

    def append_and_ingest(start: int, stop: int):
        packets(spark, LINES[start:stop], start).write.mode("append").parquet(
            input_path
        )
        return jobs.ingest_files(spark, input_path, stores_path)

    append_and_ingest(0, 1)
    with crash_before_the_hot_write():
        append_and_ingest(1, 3)

    assert column(append_and_ingest(3, 6), "seq") == [1, 2, 3, 4, 5]
    assert collect_trace(spark, Stores(spark, stores_path)) == EXPECTED_TRACE

    packets(spark, [make_packet_line(99)], 5).write.mode("append").parquet(input_path)
    with pytest.raises(ValueError, match="number 5"):
        jobs.ingest_files(spark, input_path, stores_path)


def test_ingest_dump_continues_sequence_numbers_and_reuses_them_on_retry(
    spark, tmp_path
):
    stores = Stores(spark, str(tmp_path / "stores"))
    stores.import_hot(make_hot_table(spark, {"seq": 40}))
    for sensor_id in ("bed-1", "bed-2"):
        (tmp_path / sensor_id).write_text(
            f"{make_packet_line(2, sensor_id=sensor_id)}\n{make_packet_line(1, sensor_id=sensor_id)}"
        )

    with crash_before_the_hot_write():
        jobs.ingest_dump(
            spark, str(tmp_path / "bed-1"), stores.path, clock=timestamp_at(50)
        )
    jobs.ingest_dump(
        spark, str(tmp_path / "bed-1"), stores.path, clock=timestamp_at(60)
    )
    second_dump_df = jobs.ingest_dump(
        spark, str(tmp_path / "bed-2"), stores.path, clock=timestamp_at(70)
    )

    assert column(second_dump_df, "arrival") == [1, 2]
    assert collect_tuples(
        audit.get_stored_packets(stores), "seq", "ts_ing", "warehouse_rows", "in_hot"
    ) == [(seq, timestamp_at(50 if seq < 43 else 70), 4, True) for seq in range(41, 45)]


def test_ingest_resumes_from_rebuilt_hot_table_and_builds_run_report(spark, tmp_path):
    original_stores = Stores(spark, str(tmp_path / "lost"))
    jobs.ingest(packets(spark, LINES), original_stores, Load("monday"))
    for _ in range(2):
        stores = rebuild_hot_stores(
            spark, f"{original_stores.path}/warehouse", str(tmp_path / "new")
        )
    latest_before_run = stores.hot.newest()
    assert column(stores.health.read(), "flags") == [["hr_NAN"], ["TS_IMP"]]

    next_batch_df = packets(
        spark,
        [
            make_packet_line(25),
            make_packet_line(40),
            make_packet_line(event_timestamp="noon"),
            "{}",
        ],
        first_seq=9,
    )
    report_df = audit.build_run_report(
        timestamp_at(0).date(),
        jobs.ingest(next_batch_df, stores, Load("b")),
        latest_before_run,
        stores,
    )

    assert collect_tuples(report_df, *report_df.columns) == [
        (timestamp_at(0).date(), "bed-1", timestamp_at(30), 1, 1, 1, 12, 4)
    ]
