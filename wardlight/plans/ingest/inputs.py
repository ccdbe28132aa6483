"""Inputs for the ingest queries: pending packets and the target stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import MODALITIES, Modality
from wardlight.plans.ingest.jobs import validate_packets
from wardlight.session import create_scratch_dir
from wardlight.sources.catalog import read_table
from wardlight.sources.stores import Stores


def validate_pending_packets(
    spark: SparkSession, data_dir: str, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Validate the ``packets`` table, initializing each sensor's watermark from ``stream_data``."""
    packets_df = read_table(spark, data_dir, "packets")
    return validate_packets(
        packets_df, read_table(spark, data_dir, "stream_data"), modalities
    )


def create_empty_stores(spark: SparkSession) -> Stores:
    """Create empty stores in the session's shared scratch directory."""
    return Stores(spark, create_scratch_dir(spark, "stores"))


def create_seeded_stores(spark: SparkSession, data_dir: str) -> Stores:
    """Create stores with the hot table seeded from ``stream_data``."""
    stores = create_empty_stores(spark)
    stores.import_hot(read_table(spark, data_dir, "stream_data"))
    return stores
