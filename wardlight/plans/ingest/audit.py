"""Reconciliation reports that read back the stores to account for every packet in a load."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from wardlight import domain
from wardlight.functions.quality import (
    format_flags,
    has_flag,
    has_time_flag,
    nan_to_null,
)
from wardlight.functions.times import utc_date
from wardlight.sources.stores import Stores


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_sample_report(samples_df: DataFrame) -> DataFrame:
    """Select the report columns from validated samples, with flags formatted as a string."""
    value_cols = domain.MEASUREMENT_COLUMNS
    return samples_df.select(
        "seq", "sensor_id", "ts_smp", "ts_ing", *value_cols, format_flags()
    )


def compute_store_totals(stores: Stores) -> DataFrame:
    """Compute row count, value count and latest sample time per store, sensor and ingest date."""

    def with_audit_columns(
        store_name: str, df: DataFrame, value_cols: tuple[str, ...]
    ) -> DataFrame:
        value_count = sum(
            (nan_to_null(name).isNotNull().cast("int") for name in value_cols), lit(0)
        )
        return df.withColumns({"store": lit(store_name), "values": value_count})

    combined_df = _union_by_name(
        with_audit_columns("hot", stores.hot.read(), domain.MEASUREMENT_COLUMNS),
        with_audit_columns("health", stores.health.read(), domain.MEASUREMENT_COLUMNS),
        with_audit_columns("warehouse", stores.warehouse.read(), ("value",)),
        with_audit_columns("quarantine", stores.quarantine.read(), ()),
    )
    return combined_df.groupBy(
        "store", "sensor_id", utc_date("ts_ing").alias("ing_date")
    ).agg(
        count("*").alias("row_count"),
        F.sum("values").alias("value_count"),
        F.max("ts_smp").alias("last_ts_smp"),
    )


def trace_packets(packets: DataFrame, stores: Stores) -> DataFrame:
    """Report which stores each packet was written to, exposing missing or duplicate writes."""
    combined_df = _union_by_name(
        packets.select("seq", lit(True).alias("received")),
        stores.hot.read().select("seq", lit(True).alias("in_hot")),
        stores.warehouse.read().select("seq", "modality", "flag_type_code"),
        stores.quarantine.read().select("seq", lit(True).alias("quarantined")),
    )
    flag_codes = [
        F.max(when(col("modality") == modality.name, col("flag_type_code")))
        for modality in domain.MODALITIES
    ]
    return (
        combined_df.groupBy("seq")
        .agg(
            bool_or("received").alias("received"),
            (count("in_hot") > 0).alias("in_hot"),
            count("modality").alias("warehouse_rows"),
            nullif(concat_ws(",", *flag_codes), lit("")).alias("codes"),
            (count("quarantined") > 0).alias("quarantined"),
        )
        .filter("received")
        .join(
            stores.health.read().select("seq", format_flags().alias("health_flags")),
            "seq",
            "left",
        )
        .select(
            "seq", "in_hot", "health_flags", "warehouse_rows", "codes", "quarantined"
        )
    )


def get_stored_packets(stores: Stores) -> DataFrame:
    """Return each packet in the warehouse or quarantine, with its flags and where it is stored."""
    combined_df = _union_by_name(
        stores.warehouse.read().select(
            "seq", "ts_ing", "sensor_id", "ts_smp", "modality"
        ),
        stores.quarantine.read().select("seq", "ts_ing", format_flags()),
        stores.health.read().select("seq", format_flags()),
        stores.hot.read().select("seq", lit(True).alias("in_hot")),
    )
    packets_df = combined_df.groupBy("seq").agg(
        *(F.max(name).alias(name) for name in ("ts_ing", "sensor_id", "ts_smp")),
        coalesce(F.max("flags"), lit("")).alias("flags"),
        count("modality").alias("warehouse_rows"),
        (count("in_hot") > 0).alias("in_hot"),
    )
    return packets_df.filter(col("ts_ing").isNotNull())


def build_run_report(
    day: date, samples_df: DataFrame, hot_before_df: DataFrame, stores: Stores
) -> DataFrame:
    """Summarize a completed daily run per sensor: initial watermark, validation and row counts."""
    warehouse_df = stores.warehouse.read().filter(utc_date("ts_ing") == day)
    combined_df = _union_by_name(
        samples_df.filter(col("sensor_id").isNotNull()).select("sensor_id", "flags"),
        hot_before_df.select("sensor_id", "ts_smp"),
        warehouse_df.select("sensor_id", lit(True).alias("in_warehouse")),
        stores.hot.read().select("sensor_id", lit(True).alias("in_hot")),
    )
    return (
        combined_df.groupBy(lit(day).alias("load_date"), "sensor_id")
        .agg(
            coalesce(F.max("ts_smp"), lit(domain.PLACEHOLDER_TIME)).alias(
                "mark_before"
            ),
            count_if(~has_time_flag()).alias("accepted"),
            count_if(has_flag(domain.INVALID_TIME_FLAG)).alias("ts_inv"),
            count_if(has_flag(domain.IMPOSSIBLE_TIME_FLAG)).alias("ts_imp"),
            count("in_warehouse").alias("warehouse_rows"),
            count("in_hot").alias("hot_rows_after"),
        )
        .filter(col("accepted") + col("ts_inv") + col("ts_imp") > 0)
    )
