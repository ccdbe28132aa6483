"""Helpers for starting streams and giving micro-batches IDs that are stable across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.sources.files import Location
from wardlight.sources.journal import CommitLog
from wardlight.sources.tables import Layout, Load, Table

BatchHandler = Callable[[DataFrame, Load], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = Lock()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-stream option for this, but a stream copies the session config when it starts.
    """
    with _STREAM_START_LOCK:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming job.

    ``checkpoint`` must be on shared storage and exclusive to this job. With a trigger ``interval``
    such as ``"10 seconds"``, the job runs until it is stopped. Without one, it processes the data
    available at startup and then terminates.

    ``state_partitions`` overrides the session's shuffle partition count. Every partition of a
    stateful job commits files in every batch, so about one per core is best.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def state_table(
        self, spark: SparkSession, name: str, layout: Layout, **options
    ) -> Table:
        """Open a state table. Only this job reads it, so superseded data needs no grace period."""
        return Table(
            spark, f"{self.checkpoint}/{name}", layout, grace=timedelta(0), **options
        )

    @contextmanager
    def pending(
        self, spark: SparkSession, load: Load, write_fn: Callable[[str], None]
    ) -> Iterator[DataFrame]:
        """Stage the Parquet output of ``write_fn`` and yield it, keeping it until the block succeeds.

        A replay of ``load`` reuses the staged data without calling ``write_fn`` again. The data is
        deleted on success, unless an earlier run wrote it.
        """
        staging_root = Location(spark, self.checkpoint) / "pending"
        commit_log = CommitLog(staging_root / "_versions")
        version, record = commit_log.read()
        superseded = []
        if (
            record
            and Load(*record["load"]) == load
            and (staging_root / record["folder"]).exists()
        ):
            staging_dir = staging_root / record["folder"]
        else:
            staging_dir = staging_root.new_folder("batch-")
            write_fn(staging_dir.path)
            record = {"load": load, "folder": staging_dir.path.rpartition("/")[2]}
            superseded = commit_log.write(version, record)
        yield spark.read.parquet(staging_dir.path)
        for location in (staging_dir, *superseded):
            if location.is_own:
                location.remove_own()

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start writing ``stream_df`` to the sink that ``configure_sink`` sets on its writer."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = configure_sink(stream_df.writeStream).trigger(**trigger)
        with _override_shuffle_partitions(
            stream_df.sparkSession, self.state_partitions
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint}/progress")

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``. A replayed batch gets the same ``Load``.

        The load source is an ID unique to the checkpoint, because a new checkpoint restarts batch
        IDs at zero and its batches must not be mistaken for replays.
        """
        stream_id_file = (
            Location(stream_df.sparkSession, self.checkpoint) / "stream.json"
        )
        stream_id = stream_id_file.compute_once(lambda: f"stream-{uuid4().hex}")

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, Load(stream_id, batch_id))

        return self.start(
            stream_df,
            lambda writer: writer.outputMode(output_mode).foreachBatch(on_batch),
        )
