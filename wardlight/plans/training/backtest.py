"""Point-in-time backtesting of baseline model retraining."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.models import gate
from wardlight.models.registry import ModelVersion
from wardlight.operators import features, splits
from wardlight.session import materialize, records_to_df

_REPORT_SCHEMA = (
    "round_no int, cutoff timestamp, previous_round int, train_rows long, legacy_rows long, "
    "test_rows long, auprc double, auprc_legacy double, deploy boolean"
)


def run_backtest(
    history: DataFrame,
    labels: DataFrame,
    initial_model: ModelVersion,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Return one retraining result per cutoff. A promoted model becomes the next champion.

    The history is pivoted and joined once, then filtered to the data available at each cutoff.
    The baseline predicts a constant, so its average precision equals the test set's positive rate.
    """
    labelled = features.with_labels(features.build_complete_features(history), labels)
    samples = materialize(labelled.select(*splits.DATASET_ORDER, "labelled_at"))
    periods = initial_model.periods
    champion_auprc = initial_model.auprc
    champion_round = 0
    report = []
    for round_no, cutoff in enumerate(cutoffs, 1):
        available = samples.filter(
            (col("ts_ing") < cutoff) & (col("labelled_at") < cutoff)
        )
        stats = splits.compute_split_stats(splits.assign_splits(available, periods))
        train, legacy, test = (stats[split] for split in splits.SPLITS)
        auprc = test.positive_rate if train.row_count else None
        auprc_legacy = legacy.positive_rate if train.row_count else None
        deploy = (
            gate.evaluate_candidate(champion_auprc, auprc, auprc_legacy) == gate.ACCEPT
        )
        report.append(
            {
                "round_no": round_no,
                "cutoff": cutoff,
                "previous_round": champion_round,
                "train_rows": train.row_count,
                "legacy_rows": legacy.row_count,
                "test_rows": test.row_count,
                "auprc": auprc,
                "auprc_legacy": auprc_legacy,
                "deploy": deploy,
            }
        )
        if deploy:
            periods = splits.periods_from_stats(stats)
            champion_auprc = auprc
            champion_round = round_no
    return records_to_df(history.sparkSession, report, _REPORT_SCHEMA)
