"""Readers for packets as ``(seq, ts_ing, line)``. Arrival order is ``ts_ing, seq``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.ordered import Ordering, onward, running_inclusive
from wardlight.session import materialize
from wardlight.sources import schemas


def _repartition_for_parsing(
    packets: DataFrame, partition_key: str, source_df: DataFrame
) -> DataFrame:
    """Repartition if there are fewer splits than cores, as parsing costs far more than reading."""
    num_cores = packets.sparkSession.sparkContext.defaultParallelism
    return (
        packets.repartition(num_cores, partition_key)
        if source_df.rdd.getNumPartitions() < num_cores
        else packets
    )


def read_packets(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON packet files that include sequence number and ingest time."""
    packets = spark.read.format(file_format).schema(schemas.PACKETS).load(path)
    return _repartition_for_parsing(
        packets.select(*schemas.PACKETS.names), "seq", packets
    )


def read_packet_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream packet files as they arrive in a directory. Files are processed oldest first."""
    reader = spark.readStream.format(file_format).schema(schemas.PACKETS)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.load(path)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line"),
    )


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a directory, with the file metadata that ``number_lines`` needs."""
    return _with_file_metadata(spark.readStream.text(path))


def read_dump(spark: SparkSession, path: str, newest_first: bool = True) -> DataFrame:
    """Read and number the lines of a text dump: one file, or several ordered by file name."""
    return number_lines(_with_file_metadata(spark.read.text(path)), newest_first)


def number_lines(source_df: DataFrame, newest_first: bool) -> DataFrame:
    """Assign each ``line`` an ``arrival`` number, starting at 1 for the oldest.

    Each task numbers the lines of its own file split, so only the per-split counts are sorted.
    """
    split_keys = ["file", "offset"]
    lines_df = materialize(
        source_df.withColumn("position", monotonically_increasing_id())
    )
    split_sizes_df = materialize(
        lines_df.groupBy(*split_keys).agg(
            count("*").alias("size"), F.min("position").alias("first")
        )
    )
    index_in_split = col("position") - col("first")
    if newest_first:
        cumulative_size = onward(F.sum, "size")
        newer_line_count = index_in_split
    else:
        cumulative_size = running_inclusive(F.sum, "size")
        newer_line_count = col("size") - 1 - index_in_split
    split_offsets_df = Ordering.fit(split_sizes_df, [], split_keys).running(
        split_sizes_df, last_arrival=cumulative_size
    )
    arrival = (col("last_arrival") - newer_line_count).alias("arrival")
    numbered_df = lines_df.join(
        broadcast_if_small(split_offsets_df), split_keys
    ).select(arrival, "line")
    return _repartition_for_parsing(numbered_df, "arrival", lines_df)
