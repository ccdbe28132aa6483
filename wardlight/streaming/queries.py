"""Queries that replay a stored table through a streaming job and return the job's output.

The table is replayed in several chunks, and the job is restarted between them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardlight.models.linear import MEAN
from wardlight.plans.ingest.audit import trace_packets, build_sample_report
from wardlight.plans.ingest.inputs import create_seeded_stores
from wardlight.plans.monitoring.jobs import SCORE_LAYOUT
from wardlight.plans.training.inputs import get_deployed_model, create_seeded_registry
from wardlight.session import create_scratch_dir
from wardlight.sources.catalog import read_table
from wardlight.sources.replay import replay
from wardlight.sources.tables import Table
from wardlight.streaming import feedback, packets, readings
from wardlight.streaming.batches import StreamConfig


def _create_stream_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(create_scratch_dir(spark, "stream"))


def _create_stateful_stream_config(spark: SparkSession) -> StreamConfig:
    return replace(
        _create_stream_config(spark),
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def _read_replay_feed(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, name), "ts_ing"


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every packet with its streaming validation flags. Late packets are not dropped."""
    hot_df = read_table(spark, data_dir, "stream_data")
    config = _create_stream_config(spark)
    samples_table = Table(
        spark, create_scratch_dir(spark, "samples"), packets.SAMPLE_LAYOUT
    )
    replay(
        lambda stream_df: packets.start_validation(
            stream_df, hot_df, samples_table, config
        ),
        _read_replay_feed(spark, data_dir, "packets"),
    )
    return build_sample_report(samples_table.read())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest and trace every packet through the resulting stores."""
    stores = create_seeded_stores(spark, data_dir)
    config = _create_stream_config(spark)
    replay(
        lambda stream_df: packets.start_ingest(stream_df, stores, config),
        _read_replay_feed(spark, data_dir, "packets"),
    )
    return trace_packets(read_table(spark, data_dir, "packets"), stores)


def stream_fever_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised on a sensor's third consecutive valid temperature above 40 C."""
    hot_df = read_table(spark, data_dir, "stream_data")
    config = _create_stream_config(spark)
    alerts_table = Table(
        spark, create_scratch_dir(spark, "alerts"), packets.ALERT_LAYOUT
    )
    replay(
        lambda stream_df: packets.start_fever_alerts(
            stream_df, hot_df, alerts_table, config
        ),
        _read_replay_feed(spark, data_dir, "packets"),
    )
    return alerts_table.read()


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk scores that the deployed logistic model assigns to incoming packets."""
    hot_df = read_table(spark, data_dir, "stream_data")
    config = _create_stream_config(spark)
    registry = create_seeded_registry(spark, data_dir)
    scores_table = Table(spark, create_scratch_dir(spark, "scores"), SCORE_LAYOUT)
    replay(
        lambda stream_df: packets.start_scoring(
            stream_df, hot_df, registry, scores_table, config
        ),
        _read_replay_feed(spark, data_dir, "packets"),
    )
    return scores_table.read().select(
        "seq", "sensor_id", "ts_smp", "model_version", "risk"
    )


def _replay_history_into_view(
    spark: SparkSession, data_dir: str, view_class: type[readings.IncrementalView]
) -> DataFrame:
    view = view_class(spark, create_scratch_dir(spark, "view"))
    config = _create_stream_config(spark)
    replay(
        lambda stream_df: view.follow(stream_df, config),
        _read_replay_feed(spark, data_dir, "vitals_history"),
    )
    return view.read()


def stream_rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard statistics for one-hour windows sliding by 15 minutes, updated per batch."""
    return _replay_history_into_view(spark, data_dir, readings.SlidingVitals).drop(
        "value_min"
    )


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live bedside view: the latest valid value and last report for each signal."""
    return _replay_history_into_view(spark, data_dir, readings.LatestVitals)


def stream_connectivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's connectivity sessions and the data loss within them."""
    return _replay_history_into_view(spark, data_dir, readings.ConnectivitySessions)


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily drift from the training distribution, which can trigger retraining."""
    history_df = read_table(spark, data_dir, "vitals_history")
    config = _create_stateful_stream_config(spark)
    periods = get_deployed_model(spark, data_dir, MEAN).periods
    monitor = readings.DriftMonitor(spark, create_scratch_dir(spark, "drift"))
    replay(
        lambda stream_df: monitor.follow(stream_df, history_df, periods, config),
        (history_df, "ts_ing"),
    )
    return monitor.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join served predictions with the outcome labels that arrived within the following week."""
    feedback_table = Table(
        spark, create_scratch_dir(spark, "feedback"), feedback.FEEDBACK_LAYOUT
    )
    config = _create_stream_config(spark)
    replay(
        lambda predictions_df, labels_df: feedback.start_feedback(
            predictions_df, labels_df, feedback_table, config
        ),
        (read_table(spark, data_dir, "prediction_log"), "scored_at"),
        (read_table(spark, data_dir, "shock_labels"), "labelled_at"),
    )
    return feedback_table.read()
