"""Streaming materialized views over long-format warehouse rows.

Readings can arrive days late and must still be counted, so windows cannot be closed with a
watermark. Views that grow with the number of sensors therefore avoid Spark state: each micro-batch
is reduced to partial aggregates and appended, and these are merged on read and during compaction.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardlight.domain import SERIES_KEY, VITALS
from wardlight.functions.quality import has_modality
from wardlight.functions.times import HOUR
from wardlight.operators import availability, bedside, drift, summaries
from wardlight.operators.splits import Periods
from wardlight.sources.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIME, schema
from wardlight.sources.tables import Transform, Layout, Load, Table, every_day
from wardlight.streaming.batches import StreamConfig

# How long superseded files are retained so that in-progress reads of a view can finish.
_READER_GRACE_PERIOD = HOUR


class IncrementalView(ABC):
    """A materialized view updated per micro-batch. ``merge`` combines its partial aggregates."""

    LAYOUT: Layout

    def __init__(self, spark: SparkSession, path: str, merge: Transform):
        self._table = Table(spark, path, self.LAYOUT, merge, _READER_GRACE_PERIOD)

    @abstractmethod
    def _partials(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    def add(self, batch_df: DataFrame, load: Load) -> None:
        """Append a micro-batch's partial aggregates, unless ``load`` is already committed."""
        self._table.append(self._partials(batch_df), load)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def follow(self, stream_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that adds each micro-batch of ``stream_df`` to the view."""
        return config.for_each_batch(stream_df, self.add)


class SlidingVitals(IncrementalView):
    """Sliding-window statistics of each sensor's vitals."""

    LAYOUT = Layout(
        schema(
            sensor_id=STRING,
            modality=STRING,
            period_start=TIME,
            readings=LONG,
            value_sum=DOUBLE,
            value_min=DOUBLE,
            value_max=DOUBLE,
        ),
        partition="period_date",
        partition_time="period_start",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: timedelta = HOUR,
        slide_duration: timedelta = timedelta(minutes=15),
    ):
        super().__init__(
            spark, path, partial(summaries.merge_summaries, period="period_start")
        )
        self._length = window_duration
        self._slide = slide_duration

    def _partials(self, batch_df: DataFrame) -> DataFrame:
        vitals_df = batch_df.filter(has_modality(*VITALS))
        return summaries.compute_sliding_partials(vitals_df, self._length, self._slide)

    def read(self) -> DataFrame:
        return summaries.finalize_summary(self._table.read(), "period_start")


class LatestVitals(IncrementalView):
    """The latest valid value and last reported quality code for each sensor and modality."""

    LAYOUT = Layout(
        schema(
            sensor_id=STRING,
            modality=STRING,
            valid=schema(ts_smp=TIME, ts_ing=TIME, seq=LONG, value=DOUBLE).toNullable(),
            report=schema(ts_ing=TIME, seq=LONG, flag_type_code=LONG).toNullable(),
            optional=("valid",),
        )
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, bedside.newest_live_entries)

    def _partials(self, batch_df: DataFrame) -> DataFrame:
        return bedside.to_live_entries(batch_df)

    def read(self) -> DataFrame:
        return self._table.read().select(
            *SERIES_KEY,
            "valid.value",
            col("valid.ts_smp").alias("value_ts"),
            col("report.flag_type_code").alias("last_code"),
            col("report.ts_ing").alias("last_ing"),
        )


class ConnectivitySessions(IncrementalView):
    """Sessions of continuous connectivity for each sensor, including open sessions."""

    LAYOUT = Layout(
        schema(
            sensor_id=STRING,
            start_ing=TIME,
            end_ing=TIME,
            row_count=LONG,
            flagged_rows=LONG,
        ),
        partition="end_date",
        partition_time="end_ing",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = availability.OUTAGE_THRESHOLD,
    ):
        super().__init__(spark, path, partial(availability.join_sessions, gap=gap))
        self._gap = gap

    def _partials(self, batch_df: DataFrame) -> DataFrame:
        return availability.aggregate_contact_slots(batch_df, self._gap)

    def read(self) -> DataFrame:
        return self._table.read().drop("end_date")


class DriftMonitor:
    """Daily population stability index (PSI) of each vital against a model's training period."""

    LAYOUT = Layout(
        schema(
            ing_date=DATE,
            modality=STRING,
            readings=LONG,
            psi=DOUBLE,
            drifted=BOOLEAN,
            optional=("psi",),
        )
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.LAYOUT, grace=_READER_GRACE_PERIOD)

    def follow(
        self,
        stream_df: DataFrame,
        history_df: DataFrame,
        periods: Periods,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Store a baseline from ``history_df`` once, then monitor the stream for drift from it.

        Streaming state is one counter per day, vital and bin, regardless of the number of sensors.
        """
        histograms_df = drift.baseline_histograms(history_df, periods)
        layout = Layout(histograms_df.schema.toNullable())
        baseline = config.state_table(stream_df.sparkSession, "baseline", layout)
        baseline.append(histograms_df, Load("training"))

        def write_drift(counts_df: DataFrame, _: Load) -> None:
            self._table.rewrite(
                every_day,
                lambda _: drift.compute_daily_drift(counts_df, baseline.read()),
            )

        return config.for_each_batch(
            drift.daily_bin_counts(stream_df, periods), write_drift, "complete"
        )

    def read(self) -> DataFrame:
        return self._table.read()
