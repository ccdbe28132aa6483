"""Queries that detect sustained alerts and enrich them with clinical context."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import TEMPERATURE
from wardlight.operators import episodes, routing
from wardlight.operators.episode_context import (
    with_shock_outcomes,
    summarize_episode_vitals,
)
from wardlight.operators.labels import get_current_labels
from wardlight.plans.alerts.jobs import EpisodeTable
from wardlight.plans.alerts.periods import build_period_report
from wardlight.plans.ingest.inputs import validate_pending_packets
from wardlight.plans.training.inputs import create_seeded_registry
from wardlight.plans.warehouse.jobs import relayout
from wardlight.session import materialize, create_scratch_dir
from wardlight.sources.catalog import read_table, table_path
from wardlight.sources.history import Period, open_warehouse
from wardlight.sources.tables import Load, is_table


def _pending_temperature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature rows that loading ``packets`` would add to the warehouse."""
    return routing.warehouse_rows(
        validate_pending_packets(spark, data_dir, [TEMPERATURE]), [TEMPERATURE]
    )


def sustained_fever_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained fevers per sensor: three or more consecutive valid readings above 40 C."""
    return episodes.sustained_episodes(read_table(spark, data_dir, "vitals_history"))


def packets_to_fever_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained fevers in the raw packets alone, without loading them first."""
    return episodes.sustained_episodes(
        materialize(_pending_temperature_rows(spark, data_dir))
    )


def fever_episode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored episodes are kept, added or removed by loading the packets."""
    history = read_table(spark, data_dir, "vitals_history")
    table = EpisodeTable(spark, create_scratch_dir(spark, "episodes"))
    table.rebuild(history)
    before_df = table.read()
    if is_table(spark, path := table_path(data_dir, "vitals_history")):
        history = open_warehouse(spark, path)
    table.refresh(history, _pending_temperature_rows(spark, data_dir), Load("packets"))
    return episodes.compare_episodes(before_df, table.read())


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained high heart rate, low oxygen and low temperature, each with its worst value."""
    return episodes.find_episodes_by_rule(read_table(spark, data_dir, "vitals_history"))


def patient_fever_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained fevers per patient instead of per sensor."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return episodes.find_patient_fever_episodes(
        history_df, read_table(spark, data_dir, "patient_sensors")
    )


def fever_episode_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate and oxygen before and during each fever, for clinical follow-up."""
    history_df = read_table(spark, data_dir, "vitals_history")
    return summarize_episode_vitals(episodes.sustained_episodes(history_df), history_df)


def fever_shock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether shock followed each fever episode within a day, and the lead time."""
    labels_df = get_current_labels(read_table(spark, data_dir, "shock_labels"))
    return with_shock_outcomes(sustained_fever_episodes(spark, data_dir), labels_df)


def warehouse_period_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 2, 21, 12, tzinfo=UTC),
    end: datetime = datetime(2026, 2, 25, tzinfo=UTC),
) -> DataFrame:
    """Partition the history by date and report a period's data quality, risk and complete fevers."""
    history_df = read_table(spark, data_dir, "vitals_history")
    warehouse = relayout(history_df, create_scratch_dir(spark, "warehouse"))
    registry = create_seeded_registry(spark, data_dir)
    return build_period_report(
        spark, warehouse.root.path, registry.path, Period(start, end)
    )
