"""Build model features and training targets from the long-format history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    unix_micros,
    when,
    zeroifnull,
)

from wardlight.domain import (
    ARRIVAL_ORDER,
    CODE_VALID,
    SAMPLE_KEY,
    VITAL_COLUMNS,
    VITALS,
)
from wardlight.functions.quality import has_code, in_range, is_finite, has_modality
from wardlight.functions.times import (
    HOUR,
    elapsed,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from wardlight.operators.labels import is_usable_label
from wardlight.operators.ordered import Ordering, onward

FEATURE_KEY = (*SAMPLE_KEY, *ARRIVAL_ORDER)

# Trend features compare a sample with its sensor's readings over these lookback windows.
LOOKBACKS = {"hour": HOUR, "shift": 6 * HOUR}
TREND_COLUMNS = tuple(
    f"{column}_vs_{name}" for name in LOOKBACKS for column in VITAL_COLUMNS
)
_TREND_SLOT = timedelta(minutes=15)


def filter_valid_rows(history: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return history rows coded as valid, optionally only those ingested at or after ``since``."""
    valid_rows = history.filter(has_code(CODE_VALID))
    return valid_rows.filter(col("ts_ing") >= since) if since else valid_rows


def build_feature_rows(history: DataFrame) -> DataFrame:
    """Pivot valid vitals to one row per transmission.

    Retransmissions remain separate rows; duplicates of the same transmission are merged.
    """
    vital_aggs = (
        F.max(when(has_modality(vital) & is_finite("value"), col("value"))).alias(
            vital.column
        )
        for vital in VITALS
    )
    return filter_valid_rows(history).groupBy(*FEATURE_KEY).agg(*vital_aggs)


def has_all_vitals() -> Column:
    """Return whether all vitals in a feature row are non-null."""
    has_hr, has_temp, has_spo2 = (col(column).isNotNull() for column in VITAL_COLUMNS)
    return has_hr & has_temp & has_spo2


def build_complete_features(history: DataFrame) -> DataFrame:
    """Return the feature rows that have all vitals. Missing values are not imputed."""
    return build_feature_rows(history.filter(has_modality(*VITALS))).filter(
        has_all_vitals()
    )


def with_labels(features: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Inner join each feature row to every usable label delivered for its sample."""
    return features.join(raw_labels.filter(is_usable_label()), SAMPLE_KEY)


def build_labelled_features(history: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Return the complete feature rows, repeated once per matching label."""
    return with_labels(build_complete_features(history), raw_labels.drop("labelled_at"))


def compute_label_coverage(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute current-label coverage and mean label delay of complete samples per ingestion date."""
    label = when(has_all_vitals(), col("label"))
    delay_hours = when(has_all_vitals(), elapsed("ts_ing", "first_labelled_at", HOUR))
    return (
        build_feature_rows(history)
        .join(labels, SAMPLE_KEY, "left")
        .groupBy(utc_date("ts_ing").alias("ing_date"))
        .agg(
            count("*").alias("samples"),
            count_if(has_all_vitals()).alias("complete"),
            count(label).alias("labelled"),
            count_if(label == 1).alias("positives"),
            avg(delay_hours).alias("mean_delay_h"),
        )
    )


def with_trends(features: DataFrame, history: DataFrame) -> DataFrame:
    """Add each vital's deviation from the sensor's rolling means, or 0 if there is no baseline.

    To prevent data leakage, only time slots that ended before the sample was ingested are used.
    The windows run over pre-aggregated slots, so even the busiest sensor has four rows per hour.
    """
    slot = unix_micros(floor_time("ts_ing", _TREND_SLOT))
    value = col("value")
    mean_aggs = (
        avg(when(has_modality(vital) & in_range(vital, "value"), value)).alias(
            vital.column
        )
        for vital in VITALS
    )
    slot_means = (
        filter_valid_rows(history)
        .groupBy("sensor_id", slot.alias("slot"))
        .agg(*mean_aggs)
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    baselines, trends = [], {}
    for name, lookback in LOOKBACKS.items():
        for column in VITAL_COLUMNS:
            trend_col = f"{column}_vs_{name}"
            lookback_window = sensor_window.rangeBetween(-to_micros(lookback), -1)
            baselines.append(avg(column).over(lookback_window).alias(trend_col))
            trends[trend_col] = zeroifnull(col(column) - col(trend_col))
    return (
        features.withColumn("slot", slot)
        .join(
            slot_means.select("sensor_id", "slot", *baselines),
            ["sensor_id", "slot"],
            "left",
        )
        .withColumns(trends)
        .drop("slot")
    )


def build_early_warning_targets(labels: DataFrame, horizon: timedelta) -> DataFrame:
    """Return samples labelled 0, with ``target`` 1 if their sensor shows shock within ``horizon``.

    ``labels`` must have one row per sample and is scanned more than once.
    """
    next_shock = onward(F.min, when(col("label") == 1, col("ts_smp")))
    with_next_shock = Ordering.fit(labels, ["sensor_id"], ["ts_smp"]).running(
        labels, next_shock=next_shock
    )
    within_horizon = (
        micros_between("ts_smp", "next_shock") <= to_micros(horizon)
    ).eqNullSafe(True)
    target = within_horizon.cast("int").alias("target")
    return with_next_shock.filter(col("label") == 0).select(*SAMPLE_KEY, target)
