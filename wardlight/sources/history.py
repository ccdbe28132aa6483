"""Read a time range from the warehouse, without listing or opening other date partitions."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from wardlight.functions.times import MICROSECOND, in_time_range
from wardlight.sources.stores import WAREHOUSE_LAYOUT
from wardlight.sources.tables import Table, is_table


@dataclass(frozen=True)
class Period:
    """A range of sample times from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @property
    def first_day(self) -> date:
        return self.start.astimezone(UTC).date()

    @property
    def last_day(self) -> date:
        return (self.end - MICROSECOND).astimezone(UTC).date()

    def touches(self, day: date | None) -> bool:
        return day is not None and self.first_day <= day <= self.last_day

    def holds(self) -> Column:
        """Return a predicate for rows sampled in the period, regardless of ingest time."""
        return in_time_range("ts_smp", self.start, self.end)


def open_warehouse(spark: SparkSession, path: str) -> Table:
    """Open the warehouse table that an ingest or relayout job wrote at ``path``."""
    if not is_table(spark, path):
        raise FileNotFoundError(f"There is no warehouse stored by day at {path}.")
    return Table(spark, path, WAREHOUSE_LAYOUT)


def read_period(warehouse: Table, period: Period) -> DataFrame:
    """Read the rows sampled in ``period``, pruning all other partitions."""
    return (
        warehouse.read(period.touches)
        .filter(period.holds())
        .drop(WAREHOUSE_LAYOUT.partition)
    )
