"""Streaming jobs on the live packet feed: validation, ingest, fever alerts and risk scoring.

Validation cannot use a Spark watermark, which is global and drops late data: each sensor needs its
own high-water mark, and late packets must be kept. Keyed state would work, but it sends all of a
sensor's packets in a batch to one Python task. Per-sensor state is therefore stored in small tables
in the checkpoint directory, and each micro-batch uses the same operators as a batch load.

Batches must be in arrival order. Rows within a batch may be in any order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.domain import SAMPLE_KEY, VITALS
from wardlight.functions.quality import has_flag
from wardlight.functions.times import truncate_to_millis
from wardlight.models.linear import LOGISTIC
from wardlight.models.registry import ModelRegistry
from wardlight.operators import live_alerts, validation
from wardlight.plans.ingest.jobs import write_samples
from wardlight.session import cached
from wardlight.sources import schemas
from wardlight.sources.schemas import DOUBLE, LONG, STRING, TIME, schema
from wardlight.sources.stores import HotTable, Stores
from wardlight.sources.tables import Layout, Load, Table, every_day
from wardlight.streaming.batches import BatchHandler, StreamConfig

SAMPLE_LAYOUT = Layout(schemas.SAMPLES, "ing_date", "ts_ing")
ALERT_LAYOUT = Layout(
    schema(
        seq=LONG,
        sensor_id=STRING,
        ts_smp=TIME,
        ts_ing=TIME,
        start_ts=TIME,
        peak_temp=DOUBLE,
    )
)

# High-water marks keep microsecond precision, which the hot table would truncate.
_LAST_SEEN_LAYOUT = Layout(schema(sensor_id=STRING, last_seen=TIME))
_FEVER_STATE_LAYOUT = Layout(
    schema(seq=LONG, sensor_id=STRING, ts_smp=TIME, ts_ing=TIME, temp=DOUBLE)
)

BatchDecoder = Callable[[DataFrame, Load], DataFrame]


def _identity_decoder(batch_df: DataFrame, _: Load) -> DataFrame:
    return batch_df


def _make_validation_handler(
    spark: SparkSession,
    hot_source: DataFrame | HotTable,
    sample_handler: BatchHandler,
    config: StreamConfig,
    decoder: BatchDecoder = _identity_decoder,
) -> BatchHandler:
    """Build a handler that decodes and validates a batch, then calls ``sample_handler`` on it.

    Samples are staged in the checkpoint directory, so a replay skips decoding and validation.

    High-water marks advance only after ``sample_handler`` succeeds, so a replayed batch gets the
    same flags. If ``hot_source`` is a DataFrame of hot rows, it seeds the marks for a new
    checkpoint. If it is the hot table that ``sample_handler`` writes to, it is read for every
    batch, to account for batch loads made while the stream was stopped.
    """
    last_seen_table = config.state_table(
        spark, "marks", _LAST_SEEN_LAYOUT, reduce=validation.latest_marks
    )
    is_hot_table = isinstance(hot_source, HotTable)
    if not is_hot_table:
        last_seen_table.append(validation.last_seen(hot_source), Load("seed"))

    def validate_and_stage(batch_df: DataFrame, load: Load, path: str) -> None:
        last_seen_df = last_seen_table.read()
        if is_hot_table:
            last_seen_df = last_seen_df.union(hot_source.newest().select(*SAMPLE_KEY))
        with cached(decoder(batch_df, load)) as decoded_df:
            validation.validate(decoded_df, last_seen_df).write.parquet(path)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if last_seen_table.has(load):
            return
        with config.pending(
            batch_df.sparkSession, load, partial(validate_and_stage, batch_df, load)
        ) as samples_df:
            sample_handler(samples_df, load)
            last_seen_table.append(
                validation.last_seen(validation.accepted(samples_df)), load
            )

    return process_batch


def for_each_validated_batch(
    packets_df: DataFrame,
    hot_df: DataFrame,
    sample_handler: BatchHandler,
    config: StreamConfig,
) -> StreamingQuery:
    """Validate a packet stream, seeded from ``hot_df``, and pass each batch to ``sample_handler``."""
    handler = _make_validation_handler(
        packets_df.sparkSession, hot_df, sample_handler, config
    )
    return config.for_each_batch(validation.decode(packets_df), handler)


def start_validation(
    packets_df: DataFrame, hot_df: DataFrame, samples_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Validate every packet and append it to a table that uses ``SAMPLE_LAYOUT``."""
    return for_each_validated_batch(packets_df, hot_df, samples_table.append, config)


def make_ingest_handler(
    stores: Stores, config: StreamConfig, decoder: BatchDecoder = _identity_decoder
) -> BatchHandler:
    """Build a handler that validates a batch's decoded packets and fans them out to the stores."""

    def write_batch(samples_df: DataFrame, load: Load) -> None:
        write_samples(samples_df, stores, load)

    return _make_validation_handler(
        stores.spark, stores.hot, write_batch, config, decoder
    )


def start_ingest(
    packets_df: DataFrame, stores: Stores, config: StreamConfig
) -> StreamingQuery:
    """Validate every packet and fan it out to the stores."""
    return config.for_each_batch(
        validation.decode(packets_df), make_ingest_handler(stores, config)
    )


def start_fever_alerts(
    packets_df: DataFrame, hot_df: DataFrame, alerts_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append an alert, using ``ALERT_LAYOUT``, on a sensor's third consecutive high temperature.

    Alerts cannot be retracted, so packets with a rejected timestamp are skipped and do not
    interrupt a run of high readings.
    """
    open_runs_table = config.state_table(
        packets_df.sparkSession, "open_runs", _FEVER_STATE_LAYOUT
    )

    def emit_alerts(samples_df: DataFrame, load: Load) -> None:
        run_prefixes_df = live_alerts.get_fever_run_prefixes(
            open_runs_table.read(), validation.accepted(samples_df)
        )
        with cached(run_prefixes_df):
            alerts_table.append(live_alerts.build_fever_alerts(run_prefixes_df), load)
            open_runs_table.rewrite(
                every_day, lambda _: run_prefixes_df.filter("run = 0"), load
            )

    return for_each_validated_batch(packets_df, hot_df, emit_alerts, config)


def start_scoring(
    packets_df: DataFrame,
    hot_df: DataFrame,
    registry: ModelRegistry,
    scores_table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Append a risk score to ``scores_table`` for every accepted sample whose vitals are all valid.

    Each batch is scored by the logistic model that is deployed when the batch begins.
    """
    flags = [
        flag for vital in VITALS for flag in (vital.invalid_flag, vital.missing_flag)
    ]
    has_bad_vital = has_flag(*flags)

    def score_batch(samples_df: DataFrame, load: Load) -> None:
        valid_df = validation.accepted(samples_df).filter(~has_bad_vital)
        model = registry.deployed(LOGISTIC)
        scores_table.append(
            model.score(valid_df.withColumn("ts_smp", truncate_to_millis("ts_smp"))),
            load,
        )

    return for_each_validated_batch(packets_df, hot_df, score_batch, config)
