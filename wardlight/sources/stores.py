"""Storage tables populated by the ingest pipeline."""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField, StructType

from wardlight.domain import MEASUREMENT_COLUMNS, SAMPLE_KEY
from wardlight.functions.quality import nan_to_null
from wardlight.functions.times import utc_date
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.session import run_concurrently, materialize
from wardlight.sources import schemas
from wardlight.sources.files import Location
from wardlight.sources.journal import CommitLog
from wardlight.sources.tables import Layout, Load, Table

HEALTH_LAYOUT = Layout(
    schemas.HEALTH_LOG, "ing_date", "ts_ing", ("sensor_id", "ts_ing")
)
WAREHOUSE_LAYOUT = Layout(
    schemas.WAREHOUSE, "smp_date", "ts_smp", ("modality", "flag_type_code")
)
QUARANTINE_LAYOUT = Layout(schemas.QUARANTINE, "ing_date", "ts_ing")
RECEIPT_LAYOUT = Layout(schemas.RECEIPTS, "ing_date", "ts_ing", ("seq",))

IMPORT_LOAD = Load("import")

_SETTLED_DATE_COLUMN = "settled_date"
_HOT_LAYOUT = Layout(
    StructType([*schemas.HOT_VITALS, StructField(_SETTLED_DATE_COLUMN, schemas.DATE)]),
    partition=_SETTLED_DATE_COLUMN,
    cluster_by=SAMPLE_KEY,
)


class HotTable:
    """Recent vitals, with one row per sensor and sample time.

    Validation rejects timestamps older than a sensor's latest row, so a retransmission can only
    replace that row. The latest rows are kept in the null partition and move to their sample date
    partition when a newer row arrives. A load therefore rewrites one row per sensor instead of
    whole date partitions, and reads the per-sensor high-water marks without a full table scan.
    """

    def __init__(self, spark: SparkSession, path: str, grace: timedelta | None = None):
        self.table = Table(spark, path, _HOT_LAYOUT, grace=grace)

    def has(self, load: Load) -> bool:
        return self.table.has(load)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or only those sampled at or after ``since``, pruning older partitions."""
        if not since:
            return self.table.read().drop(_SETTLED_DATE_COLUMN)
        start_date = since.astimezone(UTC).date()
        df = self.table.read(lambda day: day is None or day >= start_date)
        return df.filter(col("ts_smp") >= since).drop(_SETTLED_DATE_COLUMN)

    def newest(self) -> DataFrame:
        """Return the latest row for each sensor."""
        return self.table.read(lambda day: day is None).drop(_SETTLED_DATE_COLUMN)

    def upsert(self, df: DataFrame, load: Load) -> None:
        """Upsert ``df`` by sample key. The input is scanned more than once.

        Rows older than their sensor's latest row trigger a backfill, which rewrites all date
        partitions from the earliest backfilled date onward. Validated rows never trigger one.
        """
        if self.has(load):
            return
        time_ranges_df = materialize(
            df.groupBy("sensor_id")
            .agg(F.min("ts_smp").alias("first"), F.max("ts_smp").alias("last"))
            .join(
                self.newest().selectExpr("sensor_id", "ts_smp AS stored"),
                "sensor_id",
                "full",
            )
        )
        (backfill_start,) = (
            time_ranges_df.filter("first < stored")
            .agg(utc_date(F.min("first")))
            .first()
        )
        upsert_keys_df = (
            df
            if backfill_start
            else time_ranges_df.selectExpr("sensor_id", "first AS ts_smp")
        )
        latest_keys_df = broadcast_if_small(
            time_ranges_df.selectExpr(
                "sensor_id", "greatest(last, stored) AS ts_smp", "true AS is_newest"
            )
        )

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.join(upsert_keys_df, SAMPLE_KEY, "left_anti")
                .drop(_SETTLED_DATE_COLUMN)
                .unionByName(df)
                .join(latest_keys_df, SAMPLE_KEY, "left")
                .withColumn(
                    _SETTLED_DATE_COLUMN,
                    when(col("is_newest").isNull(), utc_date("ts_smp")),
                )
            )

        self.table.rewrite(
            lambda day: day is None or day >= (backfill_start or date.max),
            merge_with_existing,
            load,
        )


class Stores:
    """The ingest tables under one root path. Missing tables are created and existing ones reused.

    ``hot`` serves the dashboards. ``health`` logs flagged samples by ingestion time, so they can
    be found even if the sensor's clock is wrong. ``warehouse`` retains every reading permanently,
    and ``quarantine`` holds packets without a sensor ID. ``receipts`` stores a digest of every
    packet to detect duplicate deliveries. ``grace`` is passed to each ``Table``.
    """

    def __init__(self, spark: SparkSession, path: str, grace: timedelta | None = None):
        self.spark, self.path = spark, path
        self.hot = HotTable(spark, f"{path}/hot", grace)
        self.health = Table(spark, f"{path}/health", HEALTH_LAYOUT, grace=grace)
        self.warehouse = Table(
            spark, f"{path}/warehouse", WAREHOUSE_LAYOUT, grace=grace
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", QUARANTINE_LAYOUT, grace=grace
        )
        self.receipts = Table(spark, f"{path}/receipts", RECEIPT_LAYOUT, grace=grace)
        self.tables = [
            self.hot.table,
            self.health,
            self.warehouse,
            self.quarantine,
            self.receipts,
        ]
        self._stamps = CommitLog(Location(spark, path) / "_stamps")

    def _last_seq(self, lower_bound: int | None) -> int:
        """Return the highest ``seq`` in use, skipping files with none above ``lower_bound``."""
        tables = (self.receipts, self.hot.table, self.health)
        seq_df = reduce(
            DataFrame.union, (table.read().select("seq") for table in tables)
        )
        if lower_bound is not None:
            seq_df = seq_df.filter(col("seq") > lower_bound)
        return seq_df.agg(coalesce(F.max("seq"), lit(lower_bound or 0))).first()[0]

    def stamp(
        self, lines_df: DataFrame, load: Load, ingest_time: datetime
    ) -> DataFrame:
        """Add ``seq`` and ``ts_ing`` to raw lines whose ``arrival`` column starts at 1.

        ``seq`` continues from the highest value in the stores, and ``ts_ing`` is ``ingest_time``.
        Both are persisted first, so a retried ``load`` is assigned the same values.
        """
        version, state = self._stamps.read()
        state = state or {"last_seq": None, "sources": {}}
        allocation = state["sources"].get(load.source)
        if not allocation or allocation["number"] != load.number:
            seq_offset = self._last_seq(state["last_seq"])
            allocation = {
                "number": load.number,
                "after": seq_offset,
                "clock": ingest_time.isoformat(),
            }
            sources = state["sources"] | {load.source: allocation}
            self._stamps.write(
                version, {"last_seq": seq_offset + lines_df.count(), "sources": sources}
            )
        ingest_ts_col = lit(datetime.fromisoformat(allocation["clock"]))
        return lines_df.withColumns(
            {"seq": col("arrival") + allocation["after"], "ts_ing": ingest_ts_col}
        )

    def import_hot(self, df: DataFrame) -> None:
        """Import an exported hot table. Later imports are skipped."""
        self.hot.upsert(_measurement_nans_to_null(df), IMPORT_LOAD)

    def import_health(self, df: DataFrame) -> None:
        """Import an exported health log. Later imports are skipped."""
        self.health.append(_measurement_nans_to_null(df), IMPORT_LOAD)

    def expire(self, cutoff: datetime) -> None:
        """Delete hot rows sampled before ``cutoff`` and health log rows ingested before it."""
        run_concurrently(
            self.spark,
            lambda: self.hot.table.expire("ts_smp", cutoff),
            lambda: self.health.expire("ts_ing", cutoff),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that contain only replaced or expired rows."""
        return [
            folder for table in self.tables for folder in table.superseded_folders()
        ]


def _measurement_nans_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: nan_to_null(column) for column in MEASUREMENT_COLUMNS}
    )
