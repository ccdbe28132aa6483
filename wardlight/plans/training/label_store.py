"""Persistent table of current outcome labels."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.labels import is_usable_label, to_label_entries, merge_labels
from wardlight.sources.schemas import BOOLEAN, INT, SHOCK_LABELS, STRING, TIME, schema
from wardlight.sources.tables import Layout, Load, Table

LABEL_LAYOUT = Layout(
    schema(
        sensor_id=STRING,
        ts_smp=TIME,
        label=INT,
        labelled_at=TIME,
        first_labelled_at=TIME,
        revised=BOOLEAN,
    ),
    partition="smp_date",
    partition_time="ts_smp",
)


class LabelStore:
    """Stores the current label for each sample, with a separate table for rejected rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._current = Table(spark, f"{path}/current", LABEL_LAYOUT)
        self.rejects = Table(spark, f"{path}/rejects", Layout(SHOCK_LABELS))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of labels from the clinical record. Idempotent and order-independent."""
        load = Load.of(batch)
        self.rejects.append(batch.filter(~is_usable_label()), load)
        self._current.fold(to_label_entries(batch), merge_labels, load)

    def read(self) -> DataFrame:
        return self._current.read().select(*LABEL_LAYOUT.schema.names)
