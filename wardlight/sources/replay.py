"""Replay stored rows in arrival order to backfill an incremental job."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wardlight.session import run_concurrently, create_scratch_dir
from wardlight.sources.files import Location

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    rows: DataFrame, time: str, count: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``rows`` into ``count`` consecutive ranges of ``time`` with similar row counts."""
    fractions = [i / count for i in range(1, count)]
    quantiles_df = rows.agg(
        percentile_approx(unix_micros(time), fractions or [1.0], 100)
    )
    cutoffs = quantiles_df.first()[0] or [0] * count
    cutoff_conditions = [
        col(time) >= timestamp_micros(lit(cutoff)) for cutoff in cutoffs[: count - 1]
    ]
    bound_conditions = [lit(True), *cutoff_conditions, lit(False)]
    return [
        rows.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(bound_conditions)
    ]


class _ReplaySource:
    """A streaming file source whose staged batches are moved into its input directory in turn."""

    def __init__(self, rows: DataFrame, time: str, count: int):
        spark = rows.sparkSession
        self._waiting = Location(spark, create_scratch_dir(spark, "deliveries"))
        self._watched = Location(spark, create_scratch_dir(spark, "inbox"))
        write_actions = (
            partial(batch_df.write.parquet, f"{self._waiting.path}/{batch_index}")
            for batch_index, batch_df in enumerate(
                split_into_batches(rows, time, count)
            )
        )
        run_concurrently(spark, *write_actions)
        self.stream = spark.readStream.schema(rows.schema).parquet(
            f"{self._watched.path}/*"
        )

    def receive(self, batch_index: int) -> None:
        (self._waiting / str(batch_index)).rename(self._watched / str(batch_index))


def replay(
    start_query: Callable[..., StreamingQuery],
    *inputs: tuple[DataFrame, str],
    count: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a streaming job over stored tables, each paired with its arrival-time column.

    ``start_query`` receives one stream per table and must run until its input is drained. It is
    restarted from its checkpoint for every batch, as a scheduled incremental job would be.
    """
    spark = inputs[0][0].sparkSession
    sources = run_concurrently(
        spark, *(partial(_ReplaySource, df, time_col, count) for df, time_col in inputs)
    )
    for batch_index in range(count):
        for source in sources:
            source.receive(batch_index)
        start_query(*(source.stream for source in sources)).awaitTermination()
