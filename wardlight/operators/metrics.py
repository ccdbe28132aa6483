"""Exact precision and recall metrics for scored rows.

MLlib's evaluator bins the scores and interpolates the curve linearly, which gives a different
area. This module computes stepwise average precision over every distinct score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, zeroifnull

from wardlight.domain import SAMPLE_KEY
from wardlight.functions.quality import is_finite
from wardlight.functions.times import utc_date
from wardlight.operators.ordered import Ordering, running_exclusive, onward
from wardlight.session import materialize


def threshold_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows at each distinct ``score``, and the labelled rows at or above it, per group.

    ``scored_df`` must have a ``score`` and a ``label``, which is null while the outcome is unknown.
    """
    counts = materialize(
        scored_df.groupBy(*keys, "score").agg(
            count("*").alias("predictions"),
            count("label").alias("cases"),
            count_if(col("label") == 1).alias("positives"),
        )
    )
    return Ordering.fit(counts, keys, ["score"]).running(
        counts,
        alerts=onward(F.sum, "cases"),
        true_alerts=onward(F.sum, "positives"),
        missed=running_exclusive(F.sum, "positives"),
    )


def _average_precision_expr() -> Column:
    """Build the average precision aggregate over the output of ``threshold_counts``.

    The result is null if there are no labelled rows, and 0 if there are no positives.
    """
    weighted_sum = F.sum(col("positives") * try_divide("true_alerts", "alerts"))
    auprc = zeroifnull(try_divide(weighted_sum, F.sum("positives")))
    return when(F.sum("cases") > 0, auprc).alias("auprc")


def average_precision(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``case_count``, ``positives`` and ``auprc`` per group."""
    totals = F.sum("cases").alias("case_count"), F.sum("positives").alias("positives")
    return (
        threshold_counts(scored_df, keys)
        .groupBy(*keys)
        .agg(*totals, _average_precision_expr())
    )


def average_precision_by_key(scored_df: DataFrame, key: str) -> dict:
    """Collect average precision per value of a low-cardinality ``key``, such as the test split."""
    return dict(average_precision(scored_df, [key]).select(key, "auprc").collect())


def precision_recall(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall per group, using each distinct score as the alert threshold."""
    true_positives = col("true_alerts")
    return threshold_counts(scored_df, keys).select(
        *keys,
        col("score").alias("threshold"),
        "alerts",
        "true_alerts",
        (true_positives / col("alerts")).alias("alert_precision"),
        try_divide(true_positives, true_positives + zeroifnull("missed")).alias(
            "alert_recall"
        ),
    )


def get_served_predictions(log: DataFrame) -> DataFrame:
    """Return deduplicated requests with a finite score, adding the UTC date as ``score_date``."""
    return (
        log.filter(is_finite("score"))
        .distinct()
        .withColumn("score_date", utc_date("scored_at"))
    )


def with_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each prediction's current ``label``, or null if it has none."""
    return predictions.join(labels.select(*SAMPLE_KEY, "label"), SAMPLE_KEY, "left")


def compute_daily_performance(predictions: DataFrame) -> DataFrame:
    """Compute calibration and average precision per model and day, over the labelled rows."""
    keys = ["model_version", "score_date"]
    score = col("score")
    cases = col("cases")
    positives = col("positives")
    squared_error = positives * (1 - score) ** 2 + (cases - positives) * score**2
    return (
        threshold_counts(predictions, keys)
        .groupBy(*keys)
        .agg(
            F.sum("predictions").alias("predictions"),
            F.sum(cases).alias("labelled"),
            F.sum(positives).alias("positives"),
            try_divide(F.sum(score * cases), F.sum(cases)).alias("mean_score"),
            try_divide(F.sum(squared_error), F.sum(cases)).alias("brier"),
            _average_precision_expr(),
        )
    )
