"""Group k-fold cross-validation of the risk model, to measure performance on unseen patients."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
)

from wardlight.domain import VITAL_COLUMNS
from wardlight.models.linear import LogisticModel
from wardlight.operators import features, metrics
from wardlight.operators.patients import attribute_samples_to_patients
from wardlight.session import cached, run_concurrently, materialize, records_to_df

_REPORT_SCHEMA = (
    "fold int, train_rows long, test_rows long, test_patients long, test_positives long, "
    "intercept double, w_hr double, w_temp double, w_spo2 double, train_log_loss double, "
    "auprc double"
)


def _fit_excluding_fold(
    cases: DataFrame, fold: int
) -> tuple[LogisticModel | None, float | None]:
    train = cases.filter(col("fold") != fold)
    model = LogisticModel.fit(train)
    return model, model and train.agg(avg(model.log_loss())).first()[0]


def cross_validate(
    history: DataFrame, labels: DataFrame, assignments: DataFrame, num_folds: int = 5
) -> DataFrame:
    """For each fold, fit a logistic model on the other folds and report its held-out AUPRC.

    Samples from one patient are correlated, so they are all assigned to the same fold. No model
    is fitted for a fold whose training data is missing either class.
    """
    labelled = materialize(features.build_labelled_features(history, labels))
    fold_column = pmod("patient_id", lit(num_folds)).cast("int").alias("fold")
    patient_samples = attribute_samples_to_patients(labelled, assignments)
    with cached(
        patient_samples.select(fold_column, "patient_id", "label", *VITAL_COLUMNS)
    ) as cases:
        fit_tasks = (
            partial(_fit_excluding_fold, cases, fold) for fold in range(num_folds)
        )
        fit_results = run_concurrently(cases.sparkSession, *fit_tasks)
        risk_exprs = [
            when(col("fold") == i, model.risk())
            for i, (model, _) in enumerate(fit_results)
            if model
        ]
        scored = cases.withColumn(
            "score", coalesce(*risk_exprs, lit(None).cast("double"))
        )
        auprc_by_fold = metrics.average_precision_by_key(
            scored.filter(col("score").isNotNull()), "fold"
        )
        aggregations = {
            "test_rows": count("*"),
            "test_patients": count_distinct("patient_id"),
            "test_positives": count_if(col("label") == 1),
        }
        count_rows = cases.groupBy("fold").agg(*aggregations.values()).collect()
    counts_by_fold = {
        fold: dict(zip(aggregations, values)) for fold, *values in count_rows
    }
    total_rows = sum(counts["test_rows"] for counts in counts_by_fold.values())
    report = []
    for fold, (model, loss) in enumerate(fit_results):
        counts = counts_by_fold.get(fold, dict.fromkeys(aggregations, 0))
        result = {"train_log_loss": loss, "auprc": auprc_by_fold.get(fold)}
        result |= asdict(model) if model else {}
        report.append(
            {
                "fold": fold,
                "train_rows": total_rows - counts["test_rows"],
                **counts,
                **result,
            }
        )
    return records_to_df(history.sparkSession, report, _REPORT_SCHEMA)
