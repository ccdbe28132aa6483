"""Comparison of monitor readings with nurses' manual spot checks taken at the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    stddev,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wardlight.domain import ARRIVAL_ORDER, HEART_RATE, OXYGEN, SERIES_KEY, TEMPERATURE
from wardlight.functions.quality import is_valid_reading, has_modality
from wardlight.operators.broadcasts import bloom_prefilter
from wardlight.operators.intervals import aggregate_spans
from wardlight.session import materialize

# (min, max, tolerance) per vital. The range excludes entry errors such as misplaced decimal points.
# The tolerance is the allowed difference between a working monitor and the reference instrument.
CHECK_LIMITS = {
    HEART_RATE: (25, 250, 10),
    TEMPERATURE: (25, 45, 0.5),
    OXYGEN: (50, 100, 4),
}

_READING_KEY = [*SERIES_KEY, "ts_smp"]


def compare_with_spot_checks(history: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute each checked reading's ``error`` (monitor minus manual) and ``disagrees`` flag.

    The latest valid transmission is compared with the mean of the plausible checks at the same
    timestamp. Few readings are checked, so a Bloom filter prunes the history before the shuffle.
    """
    limits = CHECK_LIMITS.items()
    range_checks = [
        when(has_modality(vital), col("value").between(low, high))
        for vital, (low, high, _) in limits
    ]
    tolerances = [
        when(has_modality(vital), tolerance) for vital, (*_, tolerance) in limits
    ]
    checks = checks.filter(coalesce(*range_checks))
    manual_means = checks.groupBy(*_READING_KEY).agg(avg("value").alias("by_hand"))
    return (
        bloom_prefilter(history.filter(is_valid_reading()), checks, _READING_KEY)
        .groupBy(*_READING_KEY)
        .agg(max_by("value", struct(*ARRIVAL_ORDER)).alias("value"))
        .join(manual_means, _READING_KEY)
        .select(*_READING_KEY, (col("value") - col("by_hand")).alias("error"))
        .withColumn("disagrees", F.round(F.abs("error"), 6) > coalesce(*tolerances))
    )


def compute_agreement(comparisons: DataFrame) -> DataFrame:
    """Compute the monitor's bias and the Bland-Altman 95% limits of agreement per series."""
    bias = avg("error")
    margin = 1.96 * stddev("error")
    return comparisons.groupBy(*SERIES_KEY).agg(
        count("*").alias("checks"),
        count_if("disagrees").alias("disagreements"),
        bias.alias("bias"),
        (bias - margin).alias("lower_limit"),
        (bias + margin).alias("upper_limit"),
    )


def with_spot_check_counts(faults: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Add the number of ``checks`` and ``disagreements`` within each distinct fault's interval."""
    # Spans are joined on sensor_id, so temporarily replace it with the serialized series key.
    join_key = to_json(struct(*SERIES_KEY))
    span_end = col("end_ts") + expr("INTERVAL 1 MICROSECOND")
    spans = materialize(faults).withColumns(
        {
            "sensor": col("sensor_id"),
            "span_start": col("start_ts"),
            "span_end": span_end,
        }
    )
    measures = {
        "checks": (F.sum, lit(1)),
        "disagreements": (F.sum, expr("int(disagrees)")),
    }
    spans, points = (
        df.withColumn("sensor_id", join_key) for df in (spans, comparisons)
    )
    return (
        aggregate_spans(spans, points, "ts_smp", measures)
        .withColumn("sensor_id", col("sensor"))
        .select(*faults.columns, *(zeroifnull(name).alias(name) for name in measures))
    )
