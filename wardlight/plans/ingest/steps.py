"""Queries that expose individual ingest steps, for debugging how a packet was processed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    substring_index,
)

from wardlight.domain import (
    ARRIVAL_ORDER,
    MEASUREMENT_COLUMNS,
    MODALITIES,
    PLACEHOLDER_TIME,
    Modality,
)
from wardlight.functions.quality import flag_code, format_flags, value_flag
from wardlight.operators import routing, validation
from wardlight.operators.ordered import Ordering, running_inclusive
from wardlight.plans.ingest import jobs
from wardlight.plans.ingest.inputs import create_empty_stores, validate_pending_packets
from wardlight.session import materialize
from wardlight.sources.catalog import read_parquet, read_table, table_path
from wardlight.sources.tables import Load


def scan_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw packets with a 1-based row number in arrival order."""
    packets = read_parquet(spark, table_path(data_dir, "packets"), "packets")
    ordering = Ordering.fit(packets, [], ARRIVAL_ORDER)
    numbered = ordering.running(packets, arrival=running_inclusive(F.sum, lit(1)))
    return numbered.select("arrival", *packets.columns)


def malformed_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that do not parse as a single JSON object, with their quality flags."""
    decoded = validation.decode(read_table(spark, data_dir, "packets"))
    malformed = validation.validate_sensorless(decoded).filter("malformed")
    return malformed.select("seq", "ts_ing", "line", "ts_smp", format_flags())


def flag_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag packets whose event time is later than their ingestion time."""
    decoded = validation.decode(read_table(spark, data_dir, "packets"), modalities=())
    return decoded.select(
        "seq", "ts_smp", "ts_ing", validation.is_future().alias("future")
    )


def flag_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packet with its sensor's high-water mark on arrival and an out-of-order flag."""
    return validate_pending_packets(spark, data_dir).select(
        "seq",
        "sensor_id",
        "ts_smp",
        "last_accepted",
        validation.is_late().alias("out_of_order"),
    )


def seed_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sending sensor's initial last-seen timestamp, or the placeholder if it is new."""
    parsed = validation.parse_lines(
        read_table(spark, data_dir, "packets"), modalities=()
    )
    sensor_ids = parsed.select("sensor_id").dropna().distinct()
    last_seen = validation.last_seen(read_table(spark, data_dir, "stream_data"))
    return sensor_ids.join(last_seen, "sensor_id", "left").select(
        "sensor_id", coalesce("last_seen", lit(PLACEHOLDER_TIME)).alias("last_seen")
    )


def validate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with status ``OK``, ``NAN`` (missing) or ``INV`` (out of range)."""

    def build_status_struct(modality: Modality) -> Column:
        status = coalesce(substring_index(value_flag(modality), "_", -1), lit("OK"))
        name = lit(modality.name)
        value = col(modality.column)
        return struct(
            name.alias("modality"), value.alias("value"), status.alias("status")
        )

    status_structs = map(build_status_struct, MODALITIES)
    parsed = validation.parse_lines(read_table(spark, data_dir, "packets"))
    return parsed.select("seq", inline(array(*status_structs)))


def route_hot_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples routed to the hot table, before retransmissions are deduplicated."""
    accepted = validation.accepted(validate_pending_packets(spark, data_dir))
    return accepted.select("seq", "sensor_id", "ts_smp", "ts_ing", *MEASUREMENT_COLUMNS)


def route_health_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be appended to the health log, without writing them."""
    return routing.to_health_rows(validate_pending_packets(spark, data_dir)).withColumn(
        "flags", format_flags()
    )


def unpivot_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per sample and modality, keeping all of the sample's flags on each."""
    return routing.to_long_rows(validate_pending_packets(spark, data_dir)).withColumn(
        "flags", format_flags()
    )


def resolve_flag_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by flag combination, modality and resolved flag code."""
    code = flag_code(col("modality")).alias("flag_type_code")
    long_rows = routing.to_long_rows(validate_pending_packets(spark, data_dir))
    return long_rows.groupBy(format_flags(), "modality", code).agg(
        count("*").alias("row_count")
    )


def write_hot_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot table after an initial load, with no prior rows or last-seen timestamps."""
    hot_store = create_empty_stores(spark).hot
    samples = jobs.validate_packets(
        read_table(spark, data_dir, "packets"), hot_store.newest()
    )
    hot_store.upsert(materialize(routing.to_hot_rows(samples)), Load("first"))
    return hot_store.read()
