"""Store maintenance: compacting small files and rebuilding the hot stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_if, expr, lit, shiftright

from wardlight.operators import routing
from wardlight.operators.history import reconstruct_samples
from wardlight.session import cached, run_concurrently, materialize
from wardlight.sources.catalog import read_parquet
from wardlight.sources.stores import Stores
from wardlight.sources.tables import Load, Table

_DAYS_PER_COMMIT = 16
_REBUILD_LOAD = Load("rebuild")


def compact_stores(
    spark: SparkSession, stores_path: str, remove_superseded: bool = False
) -> Stores:
    """Compact each date partition's small files in place. Readers see the same rows throughout.

    Partitions are committed in small batches, so an interrupted run loses little work and the next
    run resumes with the rest. See ``Table.remove_superseded`` for what may be deleted afterwards.
    """
    stores = Stores(spark, stores_path)
    for table in stores.tables:
        partition_dates = table.days()
        for start in range(0, len(partition_dates), _DAYS_PER_COMMIT):
            table.compact(
                set(partition_dates[start : start + _DAYS_PER_COMMIT]).__contains__
            )
        if remove_superseded:
            table.remove_superseded()
    return stores


def get_partition_stats(stores: Stores) -> DataFrame:
    """Summarize rows, packets, ingest times and live files per warehouse and health partition."""

    def read_store_rows(store_name: str, table: Table) -> DataFrame:
        partition_date = col(table.layout.partition).alias("store_date")
        df = table.read_as_filed()
        return df.select(
            lit(store_name).alias("store"),
            partition_date,
            "seq",
            "ts_ing",
            "starts_file",
        )

    combined_df = read_store_rows("warehouse", stores.warehouse).union(
        read_store_rows("health", stores.health)
    )
    # Each seq is one bit of a 64-bit bitmap, so up to 64 distinct packets are shuffled as one row.
    bitmaps_df = combined_df.groupBy("store", "store_date", shiftright("seq", 6)).agg(
        count("*").alias("row_count"),
        expr("bit_or(shiftleft(1L, int(seq & 63)))").alias("packets"),
        F.min("ts_ing").alias("first_ing"),
        F.max("ts_ing").alias("last_ing"),
        count_if("starts_file").alias("files"),
    )
    return bitmaps_df.groupBy("store", "store_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(bit_count("packets")).alias("packet_count"),
        F.min("first_ing").alias("first_ing"),
        F.max("last_ing").alias("last_ing"),
        F.sum("files").alias("files"),
    )


def build_compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the post-compaction ``get_partition_stats``, with file counts before and after."""
    files_before_df = before_df.select("store", "store_date", "files").toDF(
        "was", "was_date", "files_before"
    )
    join_condition = expr("store = was AND store_date <=> was_date")
    passthrough_columns = after_df.drop("files").columns
    return after_df.join(files_before_df, join_condition, "left").select(
        *passthrough_columns, "files_before", col("files").alias("files_after")
    )


def rebuild_hot_stores(
    spark: SparkSession, warehouse_path: str, stores_path: str
) -> Stores:
    """Backfill the empty hot table and health log at ``stores_path`` from a warehouse, once."""
    stores = Stores(spark, stores_path)
    if not (stores.hot.has(_REBUILD_LOAD) and stores.health.has(_REBUILD_LOAD)):
        samples = materialize(
            reconstruct_samples(read_parquet(spark, warehouse_path, "vitals_history"))
        )
        with cached(routing.to_hot_rows(samples)) as hot_df:
            run_concurrently(
                spark,
                lambda: stores.hot.upsert(hot_df, _REBUILD_LOAD),
                lambda: stores.health.append(
                    routing.to_health_rows(samples), _REBUILD_LOAD
                ),
            )
    return stores
