"""The two model types stored in the registry. Both score with a native column expression."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit, log1p

from wardlight.domain import VITAL_COLUMNS


def _mean_label(train_df: DataFrame) -> float | None:
    return train_df.agg(avg("label")).first()[0]


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model that predicts shock from the unscaled vitals."""

    intercept: float
    w_hr: float = 0.0
    w_temp: float = 0.0
    w_spo2: float = 0.0

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LogisticModel | None":
        """Fit without regularization. Returns None unless both classes are present."""
        if _mean_label(train_df) in (None, 0, 1):
            return None
        features = VectorAssembler(
            inputCols=list(VITAL_COLUMNS), outputCol="features"
        ).transform(train_df)
        lr_model = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-8).fit(features)
        return cls(lr_model.intercept, *lr_model.coefficients.toArray().tolist())

    def log_odds(self) -> Column:
        hr, temp, spo2 = map(col, VITAL_COLUMNS)
        return self.intercept + self.w_hr * hr + self.w_temp * temp + self.w_spo2 * spo2

    def risk(self) -> Column:
        """Return the predicted probability of shock. Requires all vitals to be present."""
        return 1 / (1 + exp(-self.log_odds()))

    def log_loss(self) -> Column:
        """Return the per-row log loss against ``label``, in a form that avoids overflow."""
        neg_margin = self.log_odds() * (1 - 2 * col("label"))
        return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))

    def as_logistic(self) -> "LogisticModel":
        return self


@dataclass(frozen=True)
class MeanModel:
    """Baseline model that predicts the training set's shock rate for every row."""

    mean_label: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> "MeanModel | None":
        """Fit the model. Returns None if there are no training rows."""
        mean = _mean_label(train_df)
        return None if mean is None else cls(mean)

    def risk(self) -> Column:
        return lit(self.mean_label)

    def as_logistic(self) -> LogisticModel:
        """Convert to the equivalent intercept-only logistic model, the form the registry stores."""
        if self.mean_label in (0, 1):
            return LogisticModel(math.inf if self.mean_label else -math.inf)
        return LogisticModel(math.log(self.mean_label / (1 - self.mean_label)))


RiskModel = LogisticModel | MeanModel

MEAN, LOGISTIC = "mean", "logistic"
MODEL_KINDS = {MEAN: MeanModel, LOGISTIC: LogisticModel}
