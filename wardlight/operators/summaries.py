"""Per-period, rolling and fleet-wide statistics of valid readings."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from wardlight.domain import SERIES_KEY
from wardlight.functions.quality import is_valid_reading
from wardlight.functions.times import HOUR, floor_time, shift_time, utc_date
from wardlight.operators.ordered import (
    Ordering,
    running_exclusive,
    onward,
    running_inclusive,
)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_partial_summary(history: DataFrame, period: Column | str) -> DataFrame:
    """Compute the count, sum, minimum and maximum of valid readings per series and ``period``.

    Unlike means, these partial aggregates can be merged.
    """
    return (
        history.filter(is_valid_reading())
        .groupBy(*SERIES_KEY, period)
        .agg(
            count("*").alias("readings"),
            F.sum("value").alias("value_sum"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
        )
    )


def merge_summaries(
    partials: DataFrame, period: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Merge partial summaries into one row per series and ``period``, adding ``extra_aggs``."""
    return partials.groupBy(*SERIES_KEY, period).agg(
        F.sum("readings").alias("readings"),
        F.sum("value_sum").alias("value_sum"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
        *extra_aggs,
    )


def finalize_summary(partials: DataFrame, period: str, *extra_cols: str) -> DataFrame:
    """Select a summary's output columns, replacing the sum with the mean."""
    mean = (col("value_sum") / col("readings")).alias("value_mean")
    return partials.select(
        *SERIES_KEY, period, "readings", "value_min", mean, "value_max", *extra_cols
    )


def compute_sliding_partials(
    history: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Compute partial summaries by ``period_start`` for windows of ``length``, one per ``slide``.

    Readings are pre-aggregated per slide, so only those aggregates are replicated for each window.
    """
    if length % slide:
        raise ValueError("The length of a period must be a multiple of its slide.")
    window_starts = array(
        *(shift_time("slot", -offset * slide) for offset in range(length // slide))
    )
    slot_summaries = compute_partial_summary(
        history, floor_time("ts_smp", slide).alias("slot")
    )
    return slot_summaries.withColumn("period_start", explode(window_starts)).drop(
        "slot"
    )


def compute_rolling_statistics(
    history: DataFrame, period: timedelta = HOUR
) -> DataFrame:
    """Compute the count, mean and maximum over each reading's trailing ``period``, ends inclusive.

    A sliding window frame would re-aggregate a whole period for every row, which is quadratic in
    a sensor's sampling rate. Instead, time is bucketed into blocks of one period, and each reading
    gets a copy shifted one period later (``echo``). Within a block, a reading's window consists of
    the originals up to it and the shifted copies from it onward, so two running aggregates suffice.
    """
    is_shifted = col("echo")
    events = (
        history.filter(is_valid_reading())
        .select(
            *SERIES_KEY, "ts_smp", "value", explode(lit([False, True])).alias("echo")
        )
        .withColumn(
            "ts_smp",
            when(is_shifted, shift_time("ts_smp", period)).otherwise(col("ts_smp")),
        )
        .withColumn("block", floor_time("ts_smp", period))
    )
    measures = {
        "count": (F.sum, col("copies")),
        "sum": (F.sum, col("copies") * col("value")),
        "max": (F.max, col("value")),
    }
    aggregates = {"previous_ts": running_exclusive(F.max, "ts_smp")}
    for name, (agg_func, value) in measures.items():
        aggregates[f"own_{name}"] = running_inclusive(
            agg_func, when(~is_shifted, value)
        )
        aggregates[f"echoed_{name}"] = onward(agg_func, when(is_shifted, value))
    ordering = Ordering.fit(events, ["block", *SERIES_KEY], ["ts_smp", "echo"])
    running_df = ordering.running(ordering.weighted(events, "copies"), **aggregates)

    is_first_at_timestamp = ~is_shifted & ~col("previous_ts").eqNullSafe(col("ts_smp"))
    reading_count = col("own_count") + zeroifnull("echoed_count")
    return running_df.filter(is_first_at_timestamp).select(
        *SERIES_KEY,
        "ts_smp",
        reading_count.alias("readings"),
        ((col("own_sum") + zeroifnull("echoed_sum")) / reading_count).alias(
            "rolling_mean"
        ),
        greatest("own_max", "echoed_max").alias("rolling_max"),
    )


def approx_percentile_columns(
    column: str, percentiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregates for the named percentiles of ``column``, sharing one mergeable sketch."""
    sketch = percentile_approx(column, list(percentiles.values()), PERCENTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(percentiles)]


def compute_fleet_percentiles(history: DataFrame) -> DataFrame:
    """Compute each modality's percentiles per sample date, plus an overall row with a null date."""
    return (
        history.filter(is_valid_reading())
        .withColumn("smp_date", utc_date("ts_smp"))
        .groupingSets([("modality", "smp_date"), ("modality",)], "modality", "smp_date")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
            *approx_percentile_columns(
                "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
            ),
        )
    )
