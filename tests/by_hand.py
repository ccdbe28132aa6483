"""NumPy reference implementations of the library's Spark computations."""

import numpy as np
import pandas as pd

from tests.comparison import run_sql
from wardlight.definitions import get_definition

VITALS = ["hr", "temp", "spo2"]


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(get_definition(name), data_dir).to_pandas()


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def log_odds(weights: np.ndarray, df: pd.DataFrame) -> np.ndarray:
    intercept, *coefficients = weights
    return intercept + sum(
        coef * df[name].to_numpy() for coef, name in zip(coefficients, VITALS)
    )


def log_loss(weights: np.ndarray, df: pd.DataFrame) -> float:
    return np.logaddexp(0, log_odds(weights, df) * (1 - 2 * df.label.to_numpy())).mean()


def fit_logistic_weights(df: pd.DataFrame) -> np.ndarray:
    """Fit unregularized logistic regression (intercept and weights) with damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(df)), df[VITALS]])
    weights = np.zeros(4)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        weights -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - df.label.to_numpy())
        )
    return weights


def split(
    labelled_df: pd.DataFrame, bounds
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Split into training, legacy test and new test sets using the previous model's time bounds."""
    train_start, train_end, test_start, test_end = bounds
    df = labelled_df[labelled_df.ts_ing >= train_start]
    df = df.sort_values(["ts_ing", "sensor_id", "seq", "ts_smp", "label"])
    new_df = df[df.ts_ing > test_end]
    n_new_train = int(len(new_df) * 0.7)
    train_df = pd.concat(
        [df[df.ts_ing <= train_end].iloc[n_new_train:], new_df.iloc[:n_new_train]]
    )
    return (
        train_df,
        df[df.ts_ing.between(test_start, test_end)],
        new_df.iloc[n_new_train:],
    )


def deployed(kind: str, data_dir: str) -> pd.Series:
    return run_sql_definition("deployed_models", data_dir).set_index("kind").loc[kind]


def get_period_bounds(model: pd.Series) -> list:
    return list(
        model[["train_start_ts", "train_end_ts", "test_start_ts", "test_end_ts"]]
    )
