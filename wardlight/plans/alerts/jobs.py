"""A fever episode table that is maintained incrementally from the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.operators.episodes import episode_changes, sustained_episodes
from wardlight.plans.alerts.nearby_days import changes_near
from wardlight.session import materialize
from wardlight.sources.schemas import LONG, STRING, TIME, schema
from wardlight.sources.tables import Layout, Load, Table, every_day

EPISODE_LAYOUT = Layout(
    schema(
        sensor_id=STRING,
        start_ts=TIME,
        end_ts=TIME,
        readings=LONG,
        optional=("start_ts", "end_ts"),
    ),
    partition="start_date",
    partition_time="start_ts",
)


class EpisodeTable:
    """A table of the distinct fever episodes in a vitals history."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, EPISODE_LAYOUT)

    def read(self) -> DataFrame:
        return self._table.read().select(*EPISODE_LAYOUT.schema.names)

    def rebuild(self, history_df: DataFrame) -> None:
        """Overwrite the table with the episodes computed from ``history_df``."""
        self._table.rewrite(
            every_day, lambda _: sustained_episodes(history_df).distinct()
        )

    def refresh(
        self, history: Table | DataFrame, new_rows: DataFrame, load: Load
    ) -> None:
        """Update the episodes of ``history`` with ``new_rows``, rewriting only changed partitions.

        Call this before appending the rows to ``history``. For a warehouse table, only the date
        partitions near the load are read. A plain export cannot be pruned and is scanned once.
        """
        if self._table.has(load):
            return
        find_changes = changes_near if isinstance(history, Table) else episode_changes
        changes_df = find_changes(self.read(), history, materialize(new_rows))
        self._table.fold(changes_df.drop("change"), _apply_episode_changes, load)


def _apply_episode_changes(rows: DataFrame) -> DataFrame:
    """Keep rows that occur once. Removed episodes occur twice: as a stored row and as a change."""
    return rows.groupBy(*rows.columns).count().filter(col("count") == 1).drop("count")
