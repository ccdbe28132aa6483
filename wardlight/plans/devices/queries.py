"""Queries that assess device health from the reported data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import (
    availability,
    data_quality,
    faults,
    learned_faults,
    spot_checks,
)
from wardlight.sources.catalog import read_table

# Default reporting period.
PERIOD_START = datetime(2026, 2, 1, tzinfo=UTC)
PERIOD_END = datetime(2026, 3, 1, tzinfo=UTC)


def data_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the percentage and causes of data loss per sensor, day and modality."""
    return data_quality.summarize_data_loss(
        read_table(spark, data_dir, "vitals_history")
    )


def firmware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag rates by firmware and modality with subtotals, for root cause analysis."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return data_quality.flag_rates_by_firmware(
        history_df, read_table(spark, data_dir, "sensors")
    )


def temperature_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report in Fahrenheit, and the fevers missed as a result."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return data_quality.find_fahrenheit_sensors(
        history_df, read_table(spark, data_dir, "sensors")
    )


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device-to-ingest latency percentiles, a measure of dashboard freshness."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return data_quality.compute_ingest_delays(
        history_df, read_table(spark, data_dir, "sensors")
    )


def active_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily counts of active sensors and of sensors with clock faults."""
    return availability.estimate_active_sensors(
        read_table(spark, data_dir, "vitals_history")
    )


def sensor_downtime(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute how long each patient's sensor sent no data while it was assigned."""
    history_df = read_table(spark, data_dir, "vitals_history")
    assignments_df = read_table(spark, data_dir, "patient_sensors")
    return availability.compute_downtime(history_df, assignments_df, start, end)


def sampling_completeness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compare each sensor's daily sample count with the count expected from its sampling rate."""
    return availability.compute_completeness(
        read_table(spark, data_dir, "vitals_history"),
        read_table(spark, data_dir, "patient_sensors"),
        read_table(spark, data_dir, "sensors"),
        start,
        end,
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor reported a constant value for abnormally long."""
    return faults.find_stuck_runs(read_table(spark, data_dir, "vitals_history"))


def probe_misplacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a monitor was worn but its optical probe was misplaced."""
    return faults.find_misplaced_probes(read_table(spark, data_dir, "vitals_history"))


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return battery discharge cycles and drain rates, to identify devices that need service."""
    return faults.find_discharge_cycles(read_table(spark, data_dir, "vitals_history"))


def learned_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a signal stuck, jumped or drifted far more than on peer sensors."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return learned_faults.detect_faults(
        history_df, read_table(spark, data_dir, "sensors")
    )


def spot_check_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monitor's vitals with nurse spot checks to find devices needing calibration."""
    history_df = read_table(spark, data_dir, "vitals_history")
    spot_checks_df = read_table(spark, data_dir, "spot_checks")
    return spot_checks.compute_agreement(
        spot_checks.compare_with_spot_checks(history_df, spot_checks_df)
    )


def loaner_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect learned faults on loaner devices and add nurse spot check counts to each fault."""
    loaner_vitals_df = read_table(spark, data_dir, "loaner_vitals")
    faults_df = learned_faults.detect_faults(
        loaner_vitals_df, read_table(spark, data_dir, "sensors")
    )
    comparisons_df = spot_checks.compare_with_spot_checks(
        loaner_vitals_df, read_table(spark, data_dir, "spot_checks")
    )
    return spot_checks.with_spot_check_counts(faults_df, comparisons_df)
