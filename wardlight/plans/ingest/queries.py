"""Queries that validate the pending ``packets`` and load them into the stores."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import MEASUREMENT_COLUMNS
from wardlight.functions.quality import format_flags
from wardlight.operators import routing, validation
from wardlight.plans.ingest import audit, jobs
from wardlight.plans.ingest.inputs import (
    create_empty_stores,
    create_seeded_stores,
    validate_pending_packets,
)
from wardlight.session import materialize
from wardlight.sources.catalog import get_configured_modalities, read_table, table_path
from wardlight.sources.tables import Load

_PACKETS_LOAD = Load("packets")


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse packets into typed columns, distinguishing malformed lines from incomplete ones."""
    parsed = validation.parse_lines(read_table(spark, data_dir, "packets"))
    return parsed.select(
        "seq", "malformed", "sensor_id", "event_timestamp", *MEASUREMENT_COLUMNS
    )


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each packet's event time to UTC, using the placeholder if it cannot be parsed."""
    decoded = validation.decode(read_table(spark, data_dir, "packets"), modalities=())
    return decoded.select("seq", "ts_smp", "ts_invalid")


def validated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packet with its flags for missing, out-of-range, future and out-of-order data."""
    return audit.build_sample_report(validate_pending_packets(spark, data_dir))


def impossible_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future-dated and out-of-order packets, for diagnosing clock and network faults."""
    return validation.find_clock_faults(validate_pending_packets(spark, data_dir))


def packet_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types that devices send, to find fields ingest ignores."""
    return validation.profile_json_keys(read_table(spark, data_dir, "packets"))


def run_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job and return each store's totals per sensor and day."""
    stores = create_seeded_stores(spark, data_dir)
    jobs.ingest_files(spark, table_path(data_dir, "packets"), stores.path)
    return audit.compute_store_totals(stores)


def upsert_hot_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the packets into the hot table, keeping the latest retransmission, and return it."""
    hot_store = create_seeded_stores(spark, data_dir).hot
    samples = jobs.validate_packets(
        read_table(spark, data_dir, "packets"), hot_store.newest()
    )
    hot_store.upsert(materialize(routing.to_hot_rows(samples)), _PACKETS_LOAD)
    return hot_store.read()


def write_health_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all flagged samples to the device health log and return the log."""
    health = create_empty_stores(spark).health
    health.append(
        routing.to_health_rows(validate_pending_packets(spark, data_dir)), _PACKETS_LOAD
    )
    return health.read().drop("ing_date").withColumn("flags", format_flags())


def append_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per packet and modality to the long-format warehouse table and return it."""
    warehouse = create_empty_stores(spark).warehouse
    warehouse.append(
        routing.warehouse_rows(validate_pending_packets(spark, data_dir)), _PACKETS_LOAD
    )
    return warehouse.read().drop("smp_date")


def quarantine_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return packets that are malformed or lack a sensor ID, with their raw text."""
    quarantine = create_empty_stores(spark).quarantine
    decoded = validation.decode(read_table(spark, data_dir, "packets"))
    quarantine.append(
        routing.to_quarantine_rows(validation.validate_sensorless(decoded)),
        _PACKETS_LOAD,
    )
    return quarantine.read().drop("ing_date").withColumn("flags", format_flags())


def ingest_configured_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the warehouse, using the modalities and ranges in ``modality_ranges``."""
    modalities = get_configured_modalities(
        read_table(spark, data_dir, "modality_ranges")
    )
    samples = validate_pending_packets(spark, data_dir, modalities)
    warehouse = create_empty_stores(spark).warehouse
    warehouse.append(routing.warehouse_rows(samples, modalities), _PACKETS_LOAD)
    return warehouse.read().drop("smp_date")
