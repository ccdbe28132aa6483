"""Streaming ingestion of raw monitor JSON lines, which lack sequence numbers and ingestion times."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators import validation
from wardlight.sources.packet_files import number_lines, read_line_stream
from wardlight.sources.stores import Stores
from wardlight.sources.tables import Load
from wardlight.streaming.batches import StreamConfig
from wardlight.streaming.packets import make_ingest_handler


def start_text_ingest(
    input_dir: str,
    stores: Stores,
    config: StreamConfig,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Stream text files from ``input_dir`` and sequence, timestamp, validate and store each line.

    Files within a micro-batch are processed in filename order. The batch's sequence numbers and
    ``clock`` timestamp are persisted before any row is written, so a replay reuses the same values.
    """

    def decode_batch(lines_df: DataFrame, load: Load) -> DataFrame:
        packets_df = stores.stamp(
            number_lines(lines_df, newest_first=False), load, clock()
        )
        return validation.decode(packets_df)

    batch_handler = make_ingest_handler(stores, config, decode_batch)
    return config.for_each_batch(
        read_line_stream(stores.spark, input_dir), batch_handler
    )
