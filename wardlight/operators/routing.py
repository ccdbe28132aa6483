"""Transformations from validated samples to the rows written to each store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from wardlight.domain import (
    ARRIVAL_ORDER,
    MEASUREMENT_COLUMNS,
    MODALITIES,
    SAMPLE_KEY,
    Modality,
)
from wardlight.functions.quality import flag_code, has_flag, has_time_flag, nan_to_null
from wardlight.functions.times import truncate_to_millis
from wardlight.operators.validation import accepted


def _drop_null_sensor_ids(samples: DataFrame) -> DataFrame:
    return samples.filter(col("sensor_id").isNotNull())


def to_hot_rows(samples: DataFrame) -> DataFrame:
    """Keep the last accepted sample to arrive per sensor and millisecond, invalid values included."""
    return (
        accepted(samples)
        .groupBy("sensor_id", truncate_to_millis("ts_smp").alias("ts_smp"))
        .agg(F.max(struct(*ARRIVAL_ORDER, *MEASUREMENT_COLUMNS)).alias("last"))
        .select(*SAMPLE_KEY, "last.*")
        .withColumn("ts_ing", truncate_to_millis("ts_ing"))
    )


def to_health_rows(samples: DataFrame) -> DataFrame:
    """Return one row per flagged sample, containing only the flagged values.

    A sample with a rejected timestamp has no hot store row, so its log row keeps all of its values.
    """
    value_cols = [
        when(
            has_time_flag() | has_flag(modality.invalid_flag), col(modality.column)
        ).alias(modality.column)
        for modality in MODALITIES
    ]
    timestamp_cols = [
        truncate_to_millis(name).alias(name) for name in ("ts_ing", "ts_smp")
    ]
    flagged_df = _drop_null_sensor_ids(samples).filter(size("flags") > 0)
    return flagged_df.select("seq", "sensor_id", *timestamp_cols, *value_cols, "flags")


def to_long_rows(
    samples: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Unpivot samples that have a sensor id to one row per modality, including missing values."""
    value_cols = [col(modality.column).alias(modality.name) for modality in modalities]
    return (
        _drop_null_sensor_ids(samples)
        .withColumn("ts_smp", truncate_to_millis("ts_smp"))
        .unpivot(
            ["seq", "sensor_id", "ts_smp", "ts_ing", "flags"],
            value_cols,
            "modality",
            "value",
        )
        .withColumn("value", nan_to_null("value"))
    )


def warehouse_rows(
    samples: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Return long-format rows, replacing the sample's flags with one quality code per row."""
    return to_long_rows(samples, modalities).select(
        "seq",
        "modality",
        "sensor_id",
        "ts_smp",
        "ts_ing",
        "value",
        flag_code(col("modality")).alias("flag_type_code"),
    )


def to_quarantine_rows(samples: DataFrame) -> DataFrame:
    """Return the packets without a sensor id, which cannot be written to any other store."""
    reason = when(col("malformed"), "malformed").otherwise("no_sensor")
    missing_sensor_df = samples.filter(col("sensor_id").isNull())
    return missing_sensor_df.select(
        "seq", "ts_ing", "line", reason.alias("reason"), "flags"
    )
