"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by sensor makes one task sort the entire history of a busy sensor, and fixed
time buckets fail when its rows share a timestamp. ``Ordering.fit`` instead samples the data, like
Spark's range partitioner, and splits only the skewed keys into consecutive chunks. Windows run
within chunks, and one summary row per chunk carries the state across the boundaries.

Every row is processed, and the results are exact wherever the boundaries fall. Input without
skewed keys is not split and uses a plain window.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from wardlight.functions.times import TEXT_TIME_OPTIONS
from wardlight.session import cached

MIN_CHUNK_ROWS_SETTING = "spark.wardlight.minChunkRows"
CHUNK_COLUMN = "_chunk"

# Smaller chunks do not justify the overhead of a separate task.
_MIN_CHUNK_ROWS = 10_000
# Chunks are hashed to shuffle partitions, so each partition needs several to balance the load.
_CHUNKS_PER_PARTITION = 8
# Capped because boundaries are embedded in the query plan and their samples are sorted in one task.
_MAX_CHUNKS = 16_384
_SAMPLES_PER_CHUNK = 16

AggregateFunction = Callable[[Column | str], Column]

# Functions that merge two partial results of each supported aggregate. Null means "no rows".
_PAIRWISE_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over a key's preceding or following rows."""

    combine: AggregateFunction
    value: Column | str
    inclusive: bool
    forward: bool


def running_exclusive(
    agg_func: AggregateFunction, value: Column | str
) -> RunningAggregate:
    """Define an aggregate over the preceding rows. The order of tied rows is nondeterministic."""
    return RunningAggregate(agg_func, value, inclusive=False, forward=True)


def running_inclusive(
    agg_func: AggregateFunction, value: Column | str
) -> RunningAggregate:
    """Define an aggregate over the preceding rows, the current row and its ties."""
    return RunningAggregate(agg_func, value, inclusive=True, forward=True)


def onward(agg_func: AggregateFunction, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the current row, its ties and the following rows."""
    return RunningAggregate(agg_func, value, inclusive=True, forward=False)


def _expanding_window(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    forward: bool,
    inclusive: bool,
) -> WindowSpec:
    """Build an expanding window over the preceding or following rows.

    Following rows use a reversed sort, because Spark recomputes a shrinking frame for every row.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        *(order_cols if forward else map(desc, order_cols))
    )
    if inclusive:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_chunk_boundaries(sort_keys_df: DataFrame) -> list[dict]:
    """Sample about one row per chunk, evenly spaced and sorted, in a single scan.

    The scan draws enough samples for chunks of the minimum size. These are then downsampled.
    """
    conf = sort_keys_df.sparkSession.conf
    min_chunk_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(_MIN_CHUNK_ROWS)))
    stride = min(_SAMPLES_PER_CHUNK, min_chunk_rows)
    max_chunks = min(
        _CHUNKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )
    with cached(
        sort_keys_df.sample(fraction=stride / min_chunk_rows, seed=0)
    ) as sampled_df:
        count = sampled_df.count()
        if count < 2 * stride:
            return []
        downsampled_df = sampled_df.sample(
            fraction=min(max_chunks * stride / count, 1.0), seed=1 << 32
        )
        boundaries = expr(
            f"filter(sort_array(collect_list(struct(*))), (_, i) -> i % {stride} = 0)"
        )
        return json.loads(
            downsampled_df.agg(to_json(boundaries, TEXT_TIME_OPTIONS)).first()[0]
        )


@dataclass(frozen=True)
class Ordering:
    """A partitioning by ``keys`` and a sort by ``order``, ascending with nulls first.

    ``cuts`` are the boundaries at which skewed keys are split into chunks. Rows with equal key and
    order values always share a chunk.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Ordering":
        """Choose chunk boundaries by scanning ``rows``, which should be stored or cheap to compute.

        The result can be applied to any DataFrame with these columns, such as an aggregate of
        ``rows``.
        """
        quantiles = _sample_chunk_boundaries(rows.selectExpr(*keys, *order_cols))
        group_ids = [
            json.dumps([point.get(key) for key in keys]) for point in quantiles
        ]
        counts = Counter(group_ids)
        return cls(
            keys,
            order_cols,
            [
                point
                for point, group_id in zip(quantiles, group_ids)
                if counts[group_id] > 1
            ],
        )

    @property
    def heavy_ties(self) -> bool:
        """Whether any set of tied rows exceeds a chunk and should therefore be pre-aggregated."""
        return any(left == right for left, right in pairwise(self.cuts))

    @property
    def group(self) -> list[str]:
        """The partition columns for a window over the output of ``chunked``."""
        return [*self.keys, CHUNK_COLUMN] if self.cuts else list(self.keys)

    def chunked(self, rows: DataFrame) -> DataFrame:
        """Add each row's chunk id (the number of boundaries before it), if needed and not present.

        This is a binary search with one projection per step, which Spark compiles into the scan.
        """
        if not self.cuts or CHUNK_COLUMN in rows.columns:
            return rows
        sort_cols = [*self.keys, *self.order]
        schema = ArrayType(StructType([rows.schema[name] for name in sort_cols]))
        boundaries = from_json(lit(json.dumps(self.cuts)), schema, TEXT_TIME_OPTIONS)
        sort_key = when(self._may_be_cut(rows), struct(*sort_cols))
        rows = rows.withColumns(
            {"_cuts": boundaries, "_position": sort_key, CHUNK_COLUMN: lit(0)}
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            is_past_boundary = (
                f"_position > get(_cuts, {CHUNK_COLUMN} + {2**power - 1})"
            )
            rows = rows.withColumn(
                CHUNK_COLUMN,
                expr(f"{CHUNK_COLUMN} + if({is_past_boundary}, {2**power}, 0)"),
            )
        return rows.drop("_cuts", "_position")

    def weighted(self, rows: DataFrame, weight_col: str) -> DataFrame:
        """Add the number of rows each row represents. Duplicates merge only if ``heavy_ties``."""
        if self.heavy_ties:
            return rows.groupBy(*rows.columns).agg(F.count("*").alias(weight_col))
        return rows.withColumn(weight_col, lit(1))

    def unweighted(self, rows: DataFrame, weight_col: str) -> DataFrame:
        """Undo ``weighted``. ``weight_col`` then numbers the duplicates of a merged row from 1.

        Duplicates are exploded in batches, which are repartitioned across tasks.
        """
        if not self.heavy_ties:
            return rows
        batches = rows.withColumn(
            "_lot", expr(f"explode(sequence(1, {weight_col}, {_MIN_CHUNK_ROWS}))")
        )
        duplicate_index = expr(
            f"explode(sequence(_lot, least({weight_col}, _lot + {_MIN_CHUNK_ROWS - 1})))"
        )
        repartitioned_df = batches.repartition(*self.keys, *self.order, "_lot")
        return repartitioned_df.withColumn(weight_col, duplicate_index).drop("_lot")

    def last_of_ties(self, rows: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the greatest row by ``tiebreak_cols``.

        Unless ``heavy_ties`` is true, this shares its shuffle and sort with subsequent windows.
        """
        dedup_cols = [*self.keys, *self.order]
        if self.heavy_ties:
            value_cols = [name for name in rows.columns if name not in dedup_cols]
            last_row = max_by(struct(*value_cols), struct(*tiebreak_cols)).alias(
                "_last"
            )
            return (
                rows.groupBy(*dedup_cols).agg(last_row).select(*dedup_cols, "_last.*")
            )
        window = Window.partitionBy(*self.group).orderBy(*self.order, *tiebreak_cols)
        sort_key = struct(*self.order)
        tied_with_next = lead(sort_key).over(window).eqNullSafe(sort_key)
        flagged_df = self.chunked(rows).withColumn("_tied", tied_with_next)
        return flagged_df.filter("NOT _tied").drop("_tied")

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. It is null where the frame has no values."""
        chunked_df = self.chunked(rows)
        partial_df = chunked_df.withColumns(
            {
                name: agg.combine(agg.value).over(
                    _expanding_window(
                        self.group, self.order, agg.forward, agg.inclusive
                    )
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.cuts:
            return partial_df
        carry_df = self._carried(chunked_df, aggregates)
        join_condition = expr(
            " AND ".join(f"{key} <=> _in_{key}" for key in self.group)
        )
        merged_aggs = {
            name: _PAIRWISE_COMBINERS[agg.combine](col(name), col(f"_in_{name}"))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: only chunks next to a boundary have a row, so at most 2 * _MAX_CHUNKS.
        joined_df = partial_df.join(broadcast(carry_df), join_condition, "left")
        return joined_df.withColumns(merged_aggs).drop(CHUNK_COLUMN, *carry_df.columns)

    def _may_be_cut(self, rows: DataFrame) -> Column:
        """Build a cheap predicate that excludes most unsplit keys and supports pushdown."""
        predicate = lit(True)
        for key in self.keys:
            values = {boundary.get(key) for boundary in self.cuts}
            if (
                rows.schema[key].dataType in (StringType(), LongType())
                and None not in values
            ):
                predicate &= col(key).isin(sorted(values))
        return predicate

    def _carried(
        self, chunked_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the aggregates carried into each chunk of a split key from its other chunks."""
        chunk_totals = (
            chunked_df.filter(self._may_be_cut(chunked_df))
            .groupBy(*self.group)
            .agg(
                *(
                    agg.combine(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_aggs = {
            name: agg.combine(name).over(
                _expanding_window(self.keys, [CHUNK_COLUMN], agg.forward, False)
            )
            for name, agg in aggregates.items()
        }
        chunk_count = F.count("*").over(Window.partitionBy(*self.keys))
        return (
            chunk_totals.withColumns(carry_aggs | {"_chunks": chunk_count})
            .filter("_chunks > 1")
            .selectExpr(
                *(f"{name} AS _in_{name}" for name in (*self.group, *aggregates))
            )
        )
