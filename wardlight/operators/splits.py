"""Train/test splits of labelled rows by ingestion time, relative to the model being replaced.

Rows ingested after that model's test period are new. The earlier new rows train the next model and
the rest test it. The old test rows form a second test set that measures forgetting, and some of
the old training rows are replayed to reduce it.
"""

import sys
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    unix_seconds,
    when,
)

from wardlight.functions.times import HOUR, floor_time
from wardlight.operators.ordered import Ordering, running_inclusive
from wardlight.session import materialize

TRAIN, LEGACY_TEST, NEW_TEST = SPLITS = ("TRAIN", "TEST_0", "TEST_1")
OLD_TRAIN = "old_train"
OLD_TEST = "old_test"
NEW = "new"

TRAIN_FRACTION = 0.7
DATASET_ORDER = ("ts_ing", "sensor_id", "seq", "ts_smp", "label")


@dataclass(frozen=True)
class Periods:
    """The inclusive bounds on ``ts_ing`` of the rows that a model was trained and tested on."""

    train_start_ts: datetime | None
    train_end_ts: datetime | None
    test_start_ts: datetime | None
    test_end_ts: datetime | None

    @classmethod
    def from_row(cls, row: Row) -> "Periods":
        return cls(*(_to_utc(row[field.name]) for field in fields(cls)))

    def in_training(self) -> Column:
        return col("ts_ing").between(self.train_start_ts, self.train_end_ts)

    def in_test(self) -> Column:
        return col("ts_ing").between(self.test_start_ts, self.test_end_ts)

    def is_new(self) -> Column:
        """Return whether a row was ingested after the model's test period."""
        return col("ts_ing") > self.test_end_ts


@dataclass(frozen=True)
class SplitStats:
    """The row counts and ``ts_ing`` range of one split."""

    row_count: int = 0
    positives: int = 0
    first_ts: datetime | None = None
    last_ts: datetime | None = None

    @property
    def positive_rate(self) -> float | None:
        return self.positives / self.row_count if self.row_count else None


def _to_utc(timestamp: datetime | None) -> datetime | None:
    """Convert a collected timestamp to UTC. PySpark returns naive datetimes in local time."""
    return timestamp and timestamp.astimezone(UTC)


def assign_periods(rows: DataFrame, previous: Periods) -> DataFrame:
    """Return the rows from the training start onward, once for each ``period`` they fall in."""
    periods = array(
        when(previous.in_training(), OLD_TRAIN),
        when(previous.in_test(), OLD_TEST),
        when(previous.is_new(), NEW),
    )
    eligible_df = rows.filter(col("ts_ing") >= previous.train_start_ts)
    return eligible_df.withColumn("period", explode(periods)).filter(
        col("period").isNotNull()
    )


def _locate_split_point(
    hourly_counts: Mapping[int, int], offset: int
) -> tuple[int, int]:
    """Convert an overall row ``offset`` to the hour containing it and the offset in that hour."""
    for hour, row_count in sorted(hourly_counts.items()):
        if offset < row_count:
            return hour, offset
        offset -= row_count
    return sys.maxsize, 0


def _flag_rows_before_split(
    bucketed_df: DataFrame, split_points: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Flag rows before their period's split point as ``early``. Only the split hour is sorted."""
    split_hour, offset = (
        coalesce(
            *(
                when(col("period") == period, point[i])
                for period, point in split_points.items()
            )
        )
        for i in range(2)
    )
    in_split_hour = col("hour").eqNullSafe(split_hour)
    # Add a unique id as a tiebreaker so that duplicate rows also have a total order.
    boundary_df = materialize(
        bucketed_df.filter(in_split_hour).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    ordering = Ordering.fit(boundary_df, ["period"], [*DATASET_ORDER, "id"])
    ranked_df = ordering.running(boundary_df, rank=running_inclusive(F.sum, lit(1)))
    return (
        bucketed_df.filter(~in_split_hour)
        .withColumn("early", col("hour") < split_hour)
        .union(ranked_df.select(*bucketed_df.columns, col("rank") <= offset))
    )


def assign_splits(
    rows: DataFrame,
    previous: Periods,
    balanced: bool = False,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Assign each row a ``split`` and an ``origin`` (old or new).

    With k new training rows, the first k old training rows are dropped. If ``balanced``, the last
    k are kept instead, giving an even mix. Split points are exact across all sensors but need no
    global sort: they are located from hourly row counts, and a year has fewer than 9,000 hours.
    ``rows`` is scanned more than once.
    """
    hour = unix_seconds(floor_time("ts_ing", HOUR))
    bucketed_df = assign_periods(rows, previous).withColumn("hour", hour)
    hourly_counts = defaultdict(dict)
    for period, hour_start, row_count in (
        bucketed_df.groupBy("period", "hour").count().collect()
    ):
        hourly_counts[period][hour_start] = row_count
    new_train_count = int(sum(hourly_counts[NEW].values()) * train_fraction)
    drop_count = (
        sum(hourly_counts[OLD_TRAIN].values()) - new_train_count
        if balanced
        else new_train_count
    )
    split_points = {
        NEW: _locate_split_point(hourly_counts[NEW], new_train_count),
        OLD_TRAIN: _locate_split_point(hourly_counts[OLD_TRAIN], drop_count),
    }

    is_new = col("period") == NEW
    is_before_split = col("early")
    split = (
        when(is_new, when(is_before_split, TRAIN).otherwise(NEW_TEST))
        .when(col("period") == OLD_TEST, LEGACY_TEST)
        .when(~is_before_split, TRAIN)
    )
    origin = when(is_new, "new").otherwise("old")
    return (
        _flag_rows_before_split(bucketed_df, split_points)
        .select(split.alias("split"), origin.alias("origin"), *rows.columns)
        .filter(col("split").isNotNull())
    )


def compute_split_stats(dataset: DataFrame) -> dict[str, SplitStats]:
    """Compute statistics for all three splits, including empty ones."""
    stats_df = dataset.groupBy("split").agg(
        count("*"), count_if(col("label") == 1), F.min("ts_ing"), F.max("ts_ing")
    )
    stats_by_split = {
        split: SplitStats(row_count, positives, _to_utc(first_ts), _to_utc(last_ts))
        for split, row_count, positives, first_ts, last_ts in stats_df.collect()
    }
    return {split: stats_by_split.get(split, SplitStats()) for split in SPLITS}


def periods_from_stats(stats: dict[str, SplitStats]) -> Periods:
    """Return the period bounds to record with a model for use in the next retraining."""
    train, test = stats[TRAIN], stats[NEW_TEST]
    return Periods(train.first_ts, train.last_ts, test.first_ts, test.last_ts)
