"""Idempotent batch ingest job, safe to rerun after a failed or successful run."""

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.domain import MEASUREMENT_COLUMNS, MODALITIES, Modality
from wardlight.functions.times import DAY, utc_date, in_time_range
from wardlight.operators import routing, validation
from wardlight.session import cached, run_concurrently, materialize
from wardlight.sources.packet_files import read_dump, read_packets
from wardlight.sources.stores import Stores
from wardlight.sources.tables import Load


def validate_packets(
    packets: DataFrame, hot_rows: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Validate ``packets`` against a hot table's last-seen timestamps, parsing each line once."""
    decoded = materialize(validation.decode(packets, modalities))
    return validation.validate(decoded, validation.last_seen(hot_rows), modalities)


def write_samples(
    samples: DataFrame,
    stores: Stores,
    load: Load,
    modalities: Sequence[Modality] = MODALITIES,
) -> None:
    """Write validated samples to each store that has not yet committed this load.

    Receipts are written first so that a retry can identify the packets of an incomplete load.
    The hot table is written last because it holds the last-seen timestamps. Until it is updated,
    a retry validates against the same timestamps as the first attempt and gets the same results.
    The warehouse supports any ``modalities``; the hot tables only have columns for the defaults.
    """
    missing_columns = set(MEASUREMENT_COLUMNS).difference(samples.columns)
    samples = samples.withColumns(
        {column: lit(None).cast("double") for column in missing_columns}
    )
    stores.receipts.append(samples.withColumn("source", lit(load.source)), load)
    with cached(routing.to_hot_rows(samples)) as hot_rows:
        run_concurrently(
            samples.sparkSession,
            lambda: stores.warehouse.append(
                routing.warehouse_rows(samples, modalities), load
            ),
            lambda: stores.health.append(routing.to_health_rows(samples), load),
            lambda: stores.quarantine.append(routing.to_quarantine_rows(samples), load),
            hot_rows.count,
        )
        stores.hot.upsert(hot_rows, load)


def ingest(
    packets: DataFrame,
    stores: Stores,
    load: Load,
    modalities: Sequence[Modality] = MODALITIES,
) -> DataFrame | None:
    """Validate and write one load. Return its samples, or None if it was already committed."""
    if stores.hot.has(load):
        return None
    with cached(validation.decode(packets, modalities)) as decoded:
        last_seen = validation.last_seen(stores.hot.newest())
        samples = materialize(validation.validate(decoded, last_seen, modalities))
    write_samples(samples, stores, load, modalities)
    return samples


def _with_receipts(packets: DataFrame, stores: Stores) -> DataFrame:
    """Add the ``source`` of the load that previously delivered each packet, or null if new."""
    min_seq, max_seq = packets.agg(F.min("seq"), F.max("seq")).first()
    receipts = stores.receipts.read().filter(col("seq").between(min_seq, max_seq))
    joined = packets.join(
        receipts.select("seq", "digest", "source").distinct(), "seq", "left"
    )
    if conflict := joined.filter(col("digest") != validation.packet_hash()).first():
        raise ValueError(
            f"Another packet with the number {conflict.seq} has been stored before."
        )
    return joined.drop("digest")


def _iter_pending_loads(
    packets: DataFrame, stores: Stores
) -> Iterator[tuple[DataFrame, Load]]:
    """Yield any load in ``packets`` that an earlier run left incomplete, then the new packets."""
    if started_sources := stores.receipts.sources():
        with_source = _with_receipts(packets, stores)
        for source in started_sources - stores.hot.table.sources():
            retry_packets = with_source.filter(col("source") == source).select(
                *packets.columns
            )
            if Load.of(retry_packets) != Load(source):
                raise RuntimeError(
                    f"The load {source} is unfinished. Deliver it again first."
                )
            yield retry_packets, Load(source)
        packets = with_source.filter(col("source").isNull()).select(*packets.columns)
        if packets.isEmpty():
            return
    yield packets, Load.of(packets)


def ingest_files(
    spark: SparkSession,
    packets_path: str,
    stores_path: str,
    file_format: str = "parquet",
    modalities: Sequence[Modality] = MODALITIES,
) -> DataFrame | None:
    """Incrementally ingest the packets at ``packets_path`` into the stores at ``stores_path``.

    Return the ingested samples, or None if there are none. If a packet differs from a stored
    packet with the same ``seq``, raise ``ValueError`` without writing anything.
    """
    stores = Stores(spark, stores_path)
    loads = _iter_pending_loads(read_packets(spark, packets_path, file_format), stores)
    samples = [ingest(packets, stores, load, modalities) for packets, load in loads]
    return reduce(DataFrame.unionByName, samples) if samples else None


def ingest_dump(
    spark: SparkSession,
    dump_path: str,
    stores_path: str,
    clock: datetime | None = None,
    newest_first: bool = True,
) -> DataFrame | None:
    """Ingest a raw text dump, using ``clock`` (default: now) as every line's ingestion time.

    ``arrival`` numbers the dump's lines from 1, and ``seq`` continues the stores' sequence.
    """
    stores = Stores(spark, stores_path)
    lines = read_dump(spark, dump_path, newest_first)
    load = Load.of(lines)
    return ingest(stores.stamp(lines, load, clock or datetime.now(UTC)), stores, load)


def iter_daily_loads(packets: DataFrame) -> Iterator[tuple[date, DataFrame, Load]]:
    """Split a packet backlog into one load per UTC ingestion date, oldest first."""
    days = (
        packets.groupBy(utc_date("ts_ing"))
        .agg(Load.fingerprint(*packets.columns))
        .collect()
    )
    for day, fingerprint in sorted(days):
        midnight = datetime.combine(day, time(), UTC)
        yield day, packets.filter(
            in_time_range("ts_ing", midnight, midnight + DAY)
        ), Load(fingerprint)
