"""Maintenance of the long-format history: recoding, deduplication and reconciliation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from wardlight import domain
from wardlight.domain import ARRIVAL_ORDER, MEASUREMENT_COLUMNS, MODALITIES, Modality
from wardlight.functions.quality import (
    has_accepted_time,
    has_code,
    in_range,
    non_null_names,
    nan_to_null,
    has_modality,
    value_flag,
)


def with_recomputed_code(
    history: DataFrame, modalities: Sequence[Modality]
) -> DataFrame:
    """Add ``new_code``, each row's quality code recomputed from the ranges of ``modalities``.

    Rows with a rejected timestamp and rows of other modalities keep their existing code.
    """
    code_exprs = [
        when(
            has_modality(modality) & has_code(*domain.ACCEPTED_TIME_CODES),
            when(nan_to_null("value").isNull(), domain.CODE_MISSING)
            .when(in_range(modality, "value"), domain.CODE_VALID)
            .otherwise(domain.CODE_OUT_OF_RANGE),
        )
        for modality in modalities
    ]
    return history.withColumn("new_code", coalesce(*code_exprs, "flag_type_code"))


def summarize_code_changes(recoded: DataFrame) -> DataFrame:
    """Return the distinct rows whose code changed, with the number of stored copies of each."""
    old_code = col("flag_type_code").alias("old_code")
    return (
        recoded.filter(col("new_code") != col("flag_type_code"))
        .groupBy(
            "seq", "modality", "sensor_id", "ts_smp", "value", old_code, "new_code"
        )
        .agg(count("*").alias("copies"))
    )


def last_transmissions(history: DataFrame) -> DataFrame:
    """Deduplicate to the latest reading per sensor, accepted timestamp and modality.

    The latest transmission is kept regardless of its quality. Duplicates are partially aggregated
    before each shuffle, so a reading can have any number of them.
    """
    reading_key = ["sensor_id", "ts_smp", "modality"]
    latest = F.max(struct(*ARRIVAL_ORDER, "value", "flag_type_code")).alias("last")
    transmission_count = count_distinct(*ARRIVAL_ORDER).alias("transmissions")
    grouped = (
        history.filter(has_accepted_time())
        .groupBy(*reading_key)
        .agg(latest, transmission_count)
    )
    return grouped.select(*reading_key, "last.*", "transmissions")


def reconstruct_samples(history: DataFrame) -> DataFrame:
    """Pivot history rows of the standard modalities back into flagged wide-format samples.

    Timestamp flags are derived from the stored codes. Values are revalidated, since old codes may
    be wrong and a bad-timestamp code masks the value's own code.
    """
    value_aggs = (
        F.max(when(has_modality(modality), nan_to_null("value"))).alias(modality.column)
        for modality in MODALITIES
    )
    has_invalid_time = (
        bool_or(has_code(domain.CODE_INVALID_TIME)) | F.max("ts_smp").isNull()
    )
    time_flag = when(has_invalid_time, domain.INVALID_TIME_FLAG).when(
        bool_or(has_code(domain.CODE_IMPOSSIBLE_TIME)), domain.IMPOSSIBLE_TIME_FLAG
    )
    sample_time = when(has_invalid_time, domain.PLACEHOLDER_TIME).otherwise(
        F.max("ts_smp")
    )
    time_aggs = sample_time.alias("ts_smp"), F.max("ts_ing").alias("ts_ing")
    return (
        history.filter(has_modality(*MODALITIES))
        .groupBy("sensor_id", "seq")
        .agg(*time_aggs, *value_aggs, time_flag.alias("flags"))
        .withColumn(
            "flags", non_null_names([col("flags"), *map(value_flag, MODALITIES)])
        )
    )


def disagreements(
    hot_samples: DataFrame, history: DataFrame, since: datetime
) -> DataFrame:
    """Reconcile the hot store with the history for samples ingested at or after ``since``.

    Return the samples that are missing from either store or have mismatched values.
    """
    is_recent = col("ts_ing") >= since
    reading = struct(*ARRIVAL_ORDER, nan_to_null("value").alias("value"))
    combined = (
        history.filter(is_recent & has_accepted_time() & has_modality(*MODALITIES))
        .select("sensor_id", "ts_smp", "modality", reading.alias("reading"))
        .unionByName(
            hot_samples.filter(is_recent).select(
                "sensor_id", "ts_smp", *MEASUREMENT_COLUMNS
            ),
            allowMissingColumns=True,
        )
    )
    mismatches = []
    for modality in MODALITIES:
        history_value = F.max(when(has_modality(modality), col("reading")))["value"]
        values_match = history_value.eqNullSafe(F.max(nan_to_null(modality.column)))
        mismatches.append(when(~values_match, modality.name))
    missing_status = when(count("modality") == 0, "missing_in_warehouse").when(
        count("modality") == count("*"), "missing_in_hot"
    )
    return (
        combined.groupBy("sensor_id", "ts_smp")
        .agg(
            missing_status.alias("missing"),
            concat_ws(",", *mismatches).alias("differing"),
        )
        .filter(col("missing").isNotNull() | (col("differing") != ""))
        .select(
            "sensor_id",
            "ts_smp",
            coalesce("missing", lit("values_differ")).alias("problem"),
            when(col("missing").isNull(), col("differing")).alias("modalities"),
        )
    )
