"""Model promotion gate: a candidate must improve on new data without regressing on legacy data."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, isnan, when

AUPRC_TOLERANCE = 0.01

ACCEPT = "accept"
NO_GAIN = "no_gain"
LEGACY_LOSS = "legacy_loss"
NO_METRIC = "no_metric"


def evaluate_candidate(
    previous: float | None,
    new: float | None,
    legacy: float | None,
    tolerance: float = AUPRC_TOLERANCE,
) -> str:
    """Return the promotion decision for a candidate, given its AUPRC on ``new`` and ``legacy`` test data.

    Both are compared with the ``previous`` model's recorded AUPRC. A difference within
    ``tolerance`` counts as neither an improvement nor a regression.
    """
    if any(metric is None or math.isnan(metric) for metric in (previous, new, legacy)):
        return NO_METRIC
    if legacy < previous - tolerance:
        return LEGACY_LOSS
    return ACCEPT if new > previous + tolerance else NO_GAIN


def decision(
    previous: Column, new: Column, legacy: Column, tolerance: float = AUPRC_TOLERANCE
) -> Column:
    """Return a column expression that applies the ``evaluate_candidate`` rule to each row of metrics."""
    has_missing_metric = exists(
        array(previous, new, legacy), lambda x: x.isNull() | isnan(x)
    )
    return (
        when(has_missing_metric, NO_METRIC)
        .when(legacy < previous - tolerance, LEGACY_LOSS)
        .when(new > previous + tolerance, ACCEPT)
        .otherwise(NO_GAIN)
    )
