"""Gaps-and-islands detection of maximal runs, such as fever episodes or battery discharge cycles.

Runs are first found within each chunk. Only the first and last run of each chunk are then compared
across the key's chunks, and merged where they continue across a boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from wardlight.operators.ordered import CHUNK_COLUMN, AggregateFunction, Ordering

ColumnMap = Mapping[str, Column]
BreakPredicate = Callable[[ColumnMap, ColumnMap], Column]

_PARTIAL_RUN_ORDER = [CHUNK_COLUMN, "_piece"]


def _with_run_number(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    starts: Column,
) -> DataFrame:
    """Add ``_run``, a running count of run starts, and ``_closes``, which marks the last row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            "_run": count_if(starts).over(running_window),
            "_closes": lead(lit(False), 1, True).over(window),
        }
    )


def _prepare_boundary_merge(
    partial_runs: DataFrame, keep_condition: Column
) -> DataFrame:
    """Filter interior runs by ``keep_condition`` and set ``_inside`` to their chunk id.

    Boundary runs are always kept and have a null ``_inside``, so grouping by key and ``_inside``
    brings together at most two of them from each chunk.
    """
    at_boundary = expr("_run = 0 OR _closes")
    return partial_runs.filter(at_boundary | keep_condition).withColumns(
        {"_inside": when(~at_boundary, col(CHUNK_COLUMN)), "_piece": col("_run")}
    )


def find_streaks(
    df: DataFrame,
    ordering: Ordering,
    condition: Column,
    measures: Mapping[str, tuple[AggregateFunction, str]],
    min_length: int,
) -> DataFrame:
    """Find runs of at least ``min_length`` rows that satisfy ``condition``, which must not be null.

    Each run has the ordering's keys, its length in ``readings``, and the ``measures``, which are
    column minima or maxima.
    """
    measures = {"readings": (F.sum, "readings"), **measures}
    agg_exprs = [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]
    meets_min_length = col("readings") >= min_length
    # Keep each chunk's last row even if it is not in a streak, so it terminates the previous one.
    streaks = (
        _with_run_number(
            ordering.chunked(ordering.weighted(df, "readings")),
            ordering.group,
            ordering.order,
            starts=~condition,
        )
        .filter(condition | col("_closes"))
        .withColumns(
            {
                name: when(condition, col(source_col))
                for name, (_, source_col) in measures.items()
            }
        )
        .groupBy(*ordering.group, "_run")
        .agg(*agg_exprs, bool_or("_closes").alias("_closes"))
    )
    if ordering.cuts:
        partition_cols = [*ordering.keys, "_inside"]
        partial_runs = _prepare_boundary_merge(streaks, meets_min_length)
        numbered_df = _with_run_number(
            partial_runs, partition_cols, _PARTIAL_RUN_ORDER, starts=expr("_piece > 0")
        )
        streaks = numbered_df.groupBy(*partition_cols, "_run").agg(*agg_exprs)
    return streaks.filter(meets_min_length).select(*ordering.keys, *measures)


def find_runs(
    df: DataFrame,
    ordering: Ordering,
    tracked_cols: Sequence[str],
    is_break: BreakPredicate,
    min_length: Column | int = 1,
) -> DataFrame:
    """Split each key's rows into runs wherever ``is_break`` is true for two adjacent rows.

    The order must be a single column without nulls or ties. ``is_break`` receives that column and
    ``tracked_cols`` for the previous and the current row. Each run has the ordering's keys, its
    length in ``readings``, and ``first_<column>`` and ``last_<column>`` for each of those columns.
    """
    (time_col,) = ordering.order
    columns = dict.fromkeys([time_col, *tracked_cols])
    agg_exprs = [
        F.sum("readings").alias("readings"),
        bool_or("_closes").alias("_closes"),
    ]
    endpoint_cols = {}
    for prefix, agg_func in (("first", min_by), ("last", max_by)):
        for name in columns:
            endpoint_cols[f"{prefix}_{name}"] = col(name)
            agg_exprs.append(
                agg_func(f"{prefix}_{name}", f"{prefix}_{time_col}").alias(
                    f"{prefix}_{name}"
                )
            )

    def merge_runs(
        runs_df: DataFrame,
        keys: list[str],
        order_cols: Sequence[str],
        force_break: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        previous = {name: lag(f"last_{name}").over(window) for name in columns}
        current = {name: col(f"first_{name}") for name in columns}
        starts = previous[time_col].isNotNull() & (
            force_break | is_break(previous, current)
        )
        numbered_df = _with_run_number(
            runs_df.withColumn("_starts", starts), keys, order_cols, col("_starts")
        )
        return numbered_df.groupBy(*keys, "_run").agg(*agg_exprs)

    meets_min_length = col("readings") >= min_length
    single_row_runs = ordering.chunked(df).withColumns(
        endpoint_cols | {"readings": lit(1)}
    )
    runs = merge_runs(single_row_runs, ordering.group, ordering.order, lit(False))
    if ordering.cuts:
        partial_runs = _prepare_boundary_merge(runs, meets_min_length)
        runs = merge_runs(
            partial_runs,
            [*ordering.keys, "_inside"],
            _PARTIAL_RUN_ORDER,
            expr("_piece > 0"),
        )
    return runs.filter(meets_min_length).select(
        *ordering.keys, *endpoint_cols, "readings"
    )
