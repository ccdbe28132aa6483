"""Queries on the long-term history table, ``vitals_history``."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wardlight.domain import MEASUREMENT_COLUMNS
from wardlight.functions.quality import format_flags
from wardlight.functions.times import HOUR, floor_time
from wardlight.operators import patients, summaries
from wardlight.operators.history import disagreements, last_transmissions
from wardlight.plans.warehouse import jobs, upkeep
from wardlight.session import create_scratch_dir
from wardlight.sources.catalog import get_configured_modalities, read_table, table_path


def warehouse_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history in the warehouse layout, and summarize it by date, modality and code."""
    history = read_table(spark, data_dir, "vitals_history")
    warehouse = jobs.relayout(history, create_scratch_dir(spark, "warehouse"))
    return (
        warehouse.read()
        .groupBy("smp_date", "modality", "flag_type_code")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("value_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            F.min("ts_ing").alias("first_ing"),
            F.max("ts_ing").alias("last_ing"),
        )
    )


def history_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the history against ``modality_ranges``; return the rows whose code changed."""
    history = read_table(spark, data_dir, "vitals_history")
    modalities = get_configured_modalities(
        read_table(spark, data_dir, "modality_ranges")
    )
    _, audit_table = jobs.revalidate(
        history, modalities, create_scratch_dir(spark, "revalidation")
    )
    return audit_table.read()


def hot_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hot table and the health log from the history, and return the rows of both."""
    history_path = table_path(data_dir, "vitals_history")
    stores = upkeep.rebuild_hot_stores(
        spark, history_path, create_scratch_dir(spark, "stores")
    )
    columns = ["sensor_id", "seq", "ts_smp", "ts_ing", *MEASUREMENT_COLUMNS]
    health_df = stores.health.read().select(
        lit("health").alias("store"), *columns, format_flags()
    )
    return health_df.union(stores.hot.read().select(lit("hot"), *columns, lit(None)))


def store_reconciliation(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2026, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Find samples that differ between the hot table and warehouse, which commit separately."""
    hot_df = read_table(spark, data_dir, "stream_data")
    return disagreements(hot_df, read_table(spark, data_dir, "vitals_history"), since)


def dedup_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sensor, time and modality for analysts; the warehouse keeps every copy."""
    return last_transmissions(read_table(spark, data_dir, "vitals_history"))


def vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics of the valid readings for each sensor and modality."""
    history = read_table(spark, data_dir, "vitals_history")
    hourly_df = summaries.compute_partial_summary(
        history, floor_time("ts_smp", HOUR).alias("hour_start")
    )
    return summaries.finalize_summary(hourly_df, "hour_start")


def rolling_vitals(
    spark: SparkSession, data_dir: str, period: timedelta = HOUR
) -> DataFrame:
    """Compute the trailing mean and maximum of every signal at each of its valid readings."""
    return summaries.compute_rolling_statistics(
        read_table(spark, data_dir, "vitals_history"), period
    )


def vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall percentiles of each signal, for chart bands and ranges."""
    return summaries.compute_fleet_percentiles(
        read_table(spark, data_dir, "vitals_history")
    )


def attribute_to_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored reading to the patient assigned to its sensor at sample time."""
    history = read_table(spark, data_dir, "vitals_history").drop("ts_ing")
    return patients.with_patient(
        history, read_table(spark, data_dir, "patient_sensors")
    )


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for correction, where unclosed assignments match readings to multiple patients."""
    history = read_table(spark, data_dir, "vitals_history")
    return patients.find_assignment_conflicts(
        history, read_table(spark, data_dir, "patient_sensors")
    )


def cohort_vitals(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Compare long-term vitals across patient cohorts by sex and age."""
    return patients.compute_cohort_statistics(
        read_table(spark, data_dir, "vitals_history"),
        read_table(spark, data_dir, "patient_sensors"),
        read_table(spark, data_dir, "patients"),
        year,
    )
