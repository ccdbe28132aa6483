"""Tests for streaming jobs across micro-batch boundaries, restarts and failures."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    timestamp_at,
    column,
    history,
    make_hot_table,
    make_packet_line,
    packets,
    make_reading,
    collect_tuples,
)
from tests.test_ingest_jobs import (
    LINES,
    EXPECTED_TRACE,
    crash_before_the_hot_write,
    collect_trace,
)
from tests.test_retraining import (
    INITIAL_MODEL,
    make_registry,
    make_model_versions,
    make_labelled_samples,
)
from wardlight.models.linear import LOGISTIC
from wardlight.models.registry import ModelRegistry
from wardlight.operators import validation
from wardlight.plans.ingest.audit import get_stored_packets
from wardlight.plans.monitoring.jobs import SCORE_LAYOUT
from wardlight.session import records_to_df
from wardlight.sources import schemas
from wardlight.sources.packet_files import read_packet_stream
from wardlight.sources.stores import Stores
from wardlight.sources.tables import Load, Table
from wardlight.streaming import feedback, readings, rollout
from wardlight.streaming import packets as jobs
from wardlight.streaming.batches import StreamConfig
from wardlight.streaming.text import start_text_ingest


class PacketInputDir:
    """A directory of packet files used as a streaming source."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.sent = 0
        self.stream = read_packet_stream(spark, self.path)

    def deliver(self, lines):
        packets(self.spark, lines, self.sent).coalesce(1).write.mode("append").parquet(
            self.path
        )
        self.sent += len(lines)


@pytest.fixture
def inbox(spark, tmp_path):
    return PacketInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


def test_batch_replay_is_idempotent_after_failure_following_last_write(
    spark, tmp_path, inbox, run
):
    failing_stores = Stores(spark, str(tmp_path / "stores"))
    original_upsert = failing_stores.hot.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise ConnectionError

    failing_stores.hot.upsert = upsert_and_fail
    inbox.deliver(LINES[:2])
    with pytest.raises(StreamingQueryException):
        jobs.start_ingest(inbox.stream, failing_stores, run).awaitTermination()

    stores = Stores(spark, str(tmp_path / "stores"))
    inbox.deliver(LINES[2:])
    jobs.start_ingest(inbox.stream, stores, run).awaitTermination()
    assert collect_trace(spark, stores) == EXPECTED_TRACE


def test_streaming_ingest_picks_up_batch_load_made_while_stopped(
    spark, tmp_path, inbox, run
):
    stores = Stores(spark, str(tmp_path / "stores"))
    jobs.start_ingest(inbox.stream, stores, run).awaitTermination()
    stores.import_hot(make_hot_table(spark, {"ts_smp": timestamp_at(50)}))

    inbox.deliver([make_packet_line(49), make_packet_line(51)])
    jobs.start_ingest(inbox.stream, stores, run).awaitTermination()
    assert collect_tuples(stores.health.read(), "ts_smp") == [(timestamp_at(49),)]


def test_high_water_marks_keep_microsecond_precision_across_batches(
    spark, tmp_path, inbox
):
    samples_table = Table(spark, str(tmp_path / "samples"), jobs.SAMPLE_LAYOUT)
    config = StreamConfig(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = jobs.start_validation(
        inbox.stream,
        make_hot_table(spark, {"ts_smp": timestamp_at(5)}),
        samples_table,
        config,
    )
    try:
        for lines in (
            [make_packet_line(4), make_packet_line(10.0009)],
            [make_packet_line(10.0001), make_packet_line(10.0009)],
        ):
            inbox.deliver(lines)
            query.processAllAvailable()
    finally:
        query.stop()

    assert column(samples_table.read(), "flags") == [["TS_IMP"], [], ["TS_IMP"], []]


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    samples_table = Table(spark, str(tmp_path / "samples"), jobs.SAMPLE_LAYOUT)
    for name in ("first", "second"):
        input_dir = PacketInputDir(spark, tmp_path / name)
        input_dir.deliver([make_packet_line()])
        config = StreamConfig(str(tmp_path / f"{name}-checkpoint"))
        jobs.start_validation(
            input_dir.stream, make_hot_table(spark), samples_table, config
        ).awaitTermination()

    assert samples_table.read().count() == 2


def test_fever_alert_is_emitted_once_in_triggering_batch(spark, tmp_path, inbox, run):
    alerts_table = Table(spark, str(tmp_path / "alerts"), jobs.ALERT_LAYOUT)
    first_alert = (timestamp_at(1), timestamp_at(3), 42)
    second_alert = (timestamp_at(7), timestamp_at(9), 41)
    batches = [
        ([(1, 41), (2, 42), (0, 37)], []),
        ([(3, 41), (4, 44)], [first_alert]),
        ([(5, 41), (6, 50), (7, 41), (8, 41), (9, 41)], [first_alert, second_alert]),
    ]
    for temperatures, expected in batches:
        inbox.deliver(
            [
                make_packet_line(seconds, body_temperature=value)
                for seconds, value in temperatures
            ]
        )
        jobs.start_fever_alerts(
            inbox.stream, make_hot_table(spark), alerts_table, run
        ).awaitTermination()
        assert (
            collect_tuples(alerts_table.read(), "start_ts", "ts_smp", "peak_temp")
            == expected
        )


def test_reading_arriving_days_late_updates_sliding_windows(spark, tmp_path):
    view = readings.SlidingVitals(
        spark, str(tmp_path), timedelta(minutes=2), timedelta(minutes=1)
    )
    view.add(history(spark, [make_reading(0, 36.0)]), Load("stream", 0))
    view.add(
        history(spark, [make_reading(60, 38.0, ts_ing=timestamp_at(10**6))]),
        Load("stream", 1),
    )

    means = collect_tuples(view.read(), "period_start", "value_mean")
    assert means == [
        (timestamp_at(-60), 36),
        (timestamp_at(0), 37),
        (timestamp_at(60), 38),
    ]


def test_late_batch_merges_sessions_across_midnight(spark, tmp_path):
    sessions = readings.ConnectivitySessions(spark, str(tmp_path))
    for batch_id, offsets in enumerate([[-1800], [1800, 3600.001], [], [0]]):
        batch_df = history(spark, [make_reading(seconds, 37.0) for seconds in offsets])
        sessions.add(batch_df, Load("stream", batch_id))

    assert collect_tuples(sessions.read(), "start_ing", "row_count") == [
        (timestamp_at(-1800), 3),
        (timestamp_at(3600.001), 1),
    ]


@pytest.mark.parametrize("faster", ["predictions", "labels"])
def test_feedback_join_handles_out_of_order_and_duplicate_records(
    spark, tmp_path, faster
):
    config = StreamConfig(str(tmp_path / "checkpoint"), state_partitions=1)
    samples = [
        {"sensor_id": "bed-1", "ts_smp": timestamp_at(0) + timedelta(days=days)}
        for days in (0, 30)
    ]
    prediction_fields = {"model_version": 1, "score": 0.5}
    predictions = [
        row | prediction_fields | {"request_id": request_id, "scored_at": row["ts_smp"]}
        for request_id, row in enumerate(samples)
    ]
    label_delay = timedelta(days=7)
    labels = [
        row | {"label": 1, "labelled_at": row["ts_smp"] + label_delay}
        for row in samples
    ]
    source_dfs = {
        "predictions": records_to_df(spark, predictions, schemas.PREDICTION_LOG),
        "labels": records_to_df(spark, labels, schemas.SHOCK_LABELS),
    }
    for name in source_dfs:
        (tmp_path / name).mkdir()
    streams = [
        spark.readStream.schema(df.schema).parquet(str(tmp_path / name))
        for name, df in source_dfs.items()
    ]

    feedback_table = Table(spark, str(tmp_path / "feedback"), feedback.FEEDBACK_LAYOUT)

    # The second pass duplicates the newer sample and delivers the older one a month out of order.
    for since in (timestamp_at(1), timestamp_at(0)):
        for name in sorted(source_dfs, key=lambda name: name != faster):
            batch_df = source_dfs[name].filter(source_dfs[name].ts_smp >= since)
            batch_df.write.mode("append").parquet(str(tmp_path / name))
            feedback.start_feedback(*streams, feedback_table, config).awaitTermination()

    assert collect_tuples(feedback_table.read(), "request_id") == [(0,), (1,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_text_ingest_preserves_sequence_numbers_and_timestamps_after_crash(
    spark, tmp_path, run
):
    stores = Stores(spark, str(tmp_path / "stores"))
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "b.txt").write_text(f"{make_packet_line(15)}\n")
    (input_dir / "a.txt").write_text(f"{make_packet_line(20)}\n\n")
    with crash_before_the_hot_write(StreamingQueryException):
        start_text_ingest(
            str(input_dir), stores, run, lambda: timestamp_at(100)
        ).awaitTermination()

    (input_dir / "c.txt").write_text(f"{make_packet_line(20)}\n{make_packet_line(19)}")
    start_text_ingest(
        str(input_dir), stores, run, lambda: timestamp_at(200)
    ).awaitTermination()

    assert collect_tuples(
        get_stored_packets(stores), "seq", "ts_ing", "warehouse_rows", "in_hot"
    ) == [
        (1, timestamp_at(100), 4, False),
        (2, timestamp_at(100), 0, False),
        (3, timestamp_at(100), 4, False),
        (4, timestamp_at(200), 4, True),
        (5, timestamp_at(200), 4, False),
    ]
    assert column(stores.health.read(), "seq") == [3, 5]


def test_interrupted_batch_resumes_without_reparsing(spark, tmp_path, run):
    stores = Stores(spark, str(tmp_path / "stores"))
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        f"{make_packet_line(20)}\n{make_packet_line(15)}\n"
    )

    with patch.object(validation, "decode", wraps=validation.decode) as decode_spy:
        with crash_before_the_hot_write(StreamingQueryException):
            start_text_ingest(
                str(input_dir), stores, run, lambda: timestamp_at(100)
            ).awaitTermination()
        start_text_ingest(
            str(input_dir), stores, run, lambda: timestamp_at(200)
        ).awaitTermination()

    assert decode_spy.call_count == 1
    stored_packets = collect_tuples(
        get_stored_packets(stores), "seq", "ts_ing", "warehouse_rows", "in_hot"
    )
    assert stored_packets == [
        (1, timestamp_at(100), 4, True),
        (2, timestamp_at(100), 4, False),
    ]
    assert not list(Path(run.checkpoint, "pending").rglob("*.parquet"))


def test_running_query_uses_promoted_model_in_next_batch(spark, tmp_path, inbox):
    registry = make_registry(spark, tmp_path, kind=LOGISTIC)
    scores_table = Table(spark, str(tmp_path / "scores"), SCORE_LAYOUT)
    config = StreamConfig(str(tmp_path / "checkpoint"), interval="500 milliseconds")
    inbox.deliver([make_packet_line(1)])
    query = jobs.start_scoring(
        inbox.stream, make_hot_table(spark), registry, scores_table, config
    )
    try:
        query.processAllAvailable()
        registry.register(replace(INITIAL_MODEL, version=5, kind=LOGISTIC))
        inbox.deliver([make_packet_line(2)])
        while scores_table.read().count() < 2:
            query.processAllAvailable()
    finally:
        query.stop()

    assert column(scores_table.read(), "model_version") == [4, 5]


def test_rollout_scores_each_sample_with_model_deployed_at_ingest_time(
    spark, tmp_path, run
):
    samples_path, models_path, output_path = (
        str(tmp_path / name) for name in ("rows", "models", "output")
    )
    make_labelled_samples(spark)[0].write.parquet(samples_path)
    registration_times = {
        1: timestamp_at(10),
        2: timestamp_at(35),
        3: timestamp_at(30),
        4: timestamp_at(99),
    }
    ModelRegistry(spark, models_path).import_versions(
        make_model_versions(spark, registration_times)
    )

    rollout.start_rollout(
        spark, samples_path, models_path, output_path, run
    ).awaitTermination()

    scored_df = Table(spark, output_path, rollout.PREDICTION_LAYOUT).read()
    assert column(scored_df, "model_version") == [None] * 10 + [1] * 20 + [3] * 10
