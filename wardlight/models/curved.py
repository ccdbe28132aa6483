"""Shock classifier with optional quadratic features, implemented as an MLlib pipeline.

Risk need not be monotonic in the vitals: a high heart rate with a high fever is often just a fever.
Squared and interaction terms capture that. These terms and any trend features are selected on a
holdout at the end of the training period. Each fit is deterministic and takes about ten passes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_micros

from wardlight.session import run_concurrently

# (center, scale, lower bound, upper bound) per vital. Values are clipped to the bounds, beyond
# which a measurement artefact is more likely than a sicker patient.
_VITAL_SCALING_PARAMS = {
    "hr": (80.0, 15.0, 40.0, 180.0),
    "temp": (37.0, 1.0, 34.0, 42.0),
    "spo2": (97.0, 3.0, 70.0, 100.0),
}

# Ridge penalty as an equivalent row count: it stabilizes small fits and is negligible in large ones.
_PRIOR_ROWS = 20

# Fraction of the training period, taken from its end, that is held out for feature selection.
_VALIDATION_FRACTION = 0.25


def _candidate_feature_sets(trend_cols: Sequence[str]) -> list[list[str]]:
    """Return the candidate feature sets as SQL expressions, simplest first."""
    linear = [
        f"((least(greatest({column}, {low}D), {high}D) - {center}D) / {scale}D)"
        for column, (center, scale, low, high) in _VITAL_SCALING_PARAMS.items()
    ]
    quadratic = [
        f"{left} * {right}" for i, left in enumerate(linear) for right in linear[i:]
    ]
    base_sets = [linear, linear + quadratic]
    trend_terms = [f"asinh({trend})" for trend in trend_cols]
    return base_sets + [base_set + trend_terms for base_set in base_sets if trend_terms]


def _fit_pipeline(
    train_df: DataFrame, label_col: str, feature_exprs: list[str]
) -> PipelineModel | None:
    row_count = train_df.count()
    if not row_count:
        return None
    terms = {f"_term_{index}": term for index, term in enumerate(feature_exprs)}
    select_list = ", ".join(f"{term} AS {name}" for name, term in terms.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(terms), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            labelCol=label_col,
            predictionCol="risk",
            regParam=_PRIOR_ROWS / row_count,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def fit_classifier(
    train_df: DataFrame, label_col: str, trend_cols: Sequence[str]
) -> PipelineModel | None:
    """Fit a classifier on the vitals and any ``trend_cols``. The model adds a ``risk`` column.

    Each candidate feature set is evaluated on a chronological train/validation split by ``ts_ing``.
    The set with the best Brier score is then refitted on all rows. Returns None if ``train_df`` is
    empty. Cache ``train_df`` first, as it is read in every pass.
    """
    ingest_micros = unix_micros("ts_ing")
    min_ts, max_ts = train_df.agg(F.min(ingest_micros), F.max(ingest_micros)).first()
    if min_ts is None:
        return None
    is_val = ingest_micros > max_ts - int(_VALIDATION_FRACTION * (max_ts - min_ts))

    def brier_score(terms: list[str]) -> float:
        scored = _fit_pipeline(train_df.filter(~is_val), label_col, terms).transform(
            train_df.filter(is_val)
        )
        return scored.agg(avg((col("risk") - col(label_col)) ** 2)).first()[0] or 0.0

    candidates = _candidate_feature_sets(trend_cols)
    scores = run_concurrently(
        train_df.sparkSession, *(partial(brier_score, terms) for terms in candidates)
    )
    return _fit_pipeline(train_df, label_col, candidates[scores.index(min(scores))])
