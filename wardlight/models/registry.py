"""Model registry. The highest version of each model kind is the deployed one."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from wardlight.models.linear import LogisticModel
from wardlight.operators.splits import Periods
from wardlight.session import records_to_df
from wardlight.sources.schemas import MODEL_VERSIONS
from wardlight.sources.tables import Layout, Load, Table


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version and its metadata."""

    version: int
    kind: str
    display_name: str | None
    periods: Periods
    model: LogisticModel
    auprc: float | None
    auprc_legacy: float | None = None
    run_folder: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "ModelVersion":
        return cls(
            row.model_version,
            row.kind,
            row.display_name,
            Periods.from_row(row),
            LogisticModel(row.intercept, row.w_hr, row.w_temp, row.w_spo2),
            row.auprc,
            row.auprc_legacy,
            row.run_folder,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``model_version`` and ``risk`` columns. Input rows must have all vitals."""
        version = lit(self.version).cast("long")
        return features.withColumns(
            {"model_version": version, "risk": self.model.risk()}
        )


def newest(versions: DataFrame, condition: Column) -> ModelVersion | None:
    """Return the highest version matching ``condition``, if any. Only that row is collected."""
    row = versions.filter(condition).orderBy(desc("model_version")).first()
    return row and ModelVersion.from_row(row)


def deployed(versions: DataFrame, kind: str) -> ModelVersion:
    """Return the deployed model of the given ``kind`` from a DataFrame of model versions."""
    model = newest(versions, col("kind") == kind)
    if model is None:
        raise LookupError(f"The registry has no model of kind {kind!r}.")
    return model


class ModelRegistry:
    """Table-backed model registry to which retraining appends new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._table = Table(spark, path, Layout(MODEL_VERSIONS))

    def import_versions(self, versions: DataFrame, import_id: int = 0) -> None:
        """Import exported versions idempotently. Each subsequent export needs a higher ``import_id``."""
        self._table.append(versions, Load("import", import_id))

    def read(self) -> DataFrame:
        """Return one row per registered model version."""
        return self._table.read()

    def deployed(self, kind: str) -> ModelVersion:
        """Return the currently deployed model of the given ``kind``."""
        return deployed(self.read(), kind)

    def register(self, entry: ModelVersion) -> None:
        """Append ``entry``, which deploys it. Fails if another run already registered its version."""
        load = Load("version", entry.version)
        if self._table.has(load):
            raise FileExistsError(
                f"Model version {entry.version} is registered already."
            )
        record = asdict(entry) | asdict(entry.periods) | asdict(entry.model)
        record |= {"model_version": entry.version, "registered_at": datetime.now(UTC)}
        self._table.append(
            records_to_df(self._table.spark, [record], MODEL_VERSIONS), load
        )
