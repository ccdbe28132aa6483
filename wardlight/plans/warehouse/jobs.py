"""Jobs that rewrite the history or maintain tables derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.domain import Modality
from wardlight.functions.times import utc_date
from wardlight.operators import summaries
from wardlight.operators.history import summarize_code_changes, with_recomputed_code
from wardlight.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, TIME, schema
from wardlight.sources.stores import WAREHOUSE_LAYOUT
from wardlight.sources.tables import Layout, Load, Table

_HISTORY_LOAD = Load("history")

AUDIT_LAYOUT = Layout(
    schema(
        seq=LONG,
        modality=STRING,
        sensor_id=STRING,
        ts_smp=TIME,
        value=DOUBLE,
        old_code=LONG,
        new_code=LONG,
        copies=LONG,
        optional=("ts_smp", "value"),
    )
)

SUMMARY_LAYOUT = Layout(
    schema(
        sensor_id=STRING,
        modality=STRING,
        smp_date=DATE,
        readings=LONG,
        value_sum=DOUBLE,
        value_min=DOUBLE,
        value_max=DOUBLE,
        last_load=INT,
    ),
    partition="smp_date",
)


def relayout(history: DataFrame, path: str) -> Table:
    """Copy all rows to ``path``, partitioned by sample date and clustered by modality and code.

    Idempotent: a rerun adds no rows.
    """
    warehouse = Table(history.sparkSession, path, WAREHOUSE_LAYOUT)
    warehouse.append(history, _HISTORY_LOAD)
    return warehouse


def revalidate(
    history: DataFrame, modalities: Sequence[Modality], path: str
) -> tuple[Table, Table]:
    """Recompute flag codes for new ranges; write the history and an audit table under ``path``."""
    recoded_df = with_recomputed_code(history, modalities)
    corrected_df = recoded_df.withColumn("flag_type_code", col("new_code"))
    audit_table = Table(history.sparkSession, f"{path}/audit", AUDIT_LAYOUT)
    audit_table.append(summarize_code_changes(recoded_df), _HISTORY_LOAD)
    return relayout(corrected_df, f"{path}/warehouse"), audit_table


class DailySummary:
    """An incrementally updated table of statistics per sensor, modality and sample date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, SUMMARY_LAYOUT)

    def add(self, history: DataFrame, load_number: int) -> None:
        """Merge a load into its sample-date partitions, unless it has already been applied."""
        partial_summary_df = summaries.compute_partial_summary(
            history, utc_date("ts_smp").alias("smp_date")
        )
        last_load = F.max("last_load").alias("last_load")
        self._table.fold(
            partial_summary_df.withColumn("last_load", lit(load_number)),
            lambda df: summaries.merge_summaries(df, "smp_date", last_load),
            Load(f"load-{load_number}"),
        )

    def read(self) -> DataFrame:
        return summaries.finalize_summary(self._table.read(), "smp_date", "last_load")
