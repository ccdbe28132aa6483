"""Range joins between timestamps and time spans that avoid a per-sensor cross join.

A span is the half-open interval ``[span_start, span_end)``.

The endpoints of a sensor's spans split its timeline into cells, numbered from 1. As in a segment
tree, cells are grouped into aligned blocks of 1, 2, 4, ... cells, so each span decomposes into
O(log n) blocks and each cell belongs to O(log n) blocks. Spans and cells are then equi-joined on
blocks. The join size is O(n log n) regardless of sensor skew or span overlap.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlight.operators.broadcasts import is_broadcastable
from wardlight.operators.ordered import (
    AggregateFunction,
    Ordering,
    running_exclusive,
    running_inclusive,
)
from wardlight.session import materialize

_MAX_SPANS_TESTED_PER_ROW = 256
_BLOCK_KEY = ["sensor_id", "_level", "_block"]


def _explode_levels(max_block_size: Column) -> Column:
    """Generate one row per level whose block size, ``2 ** level``, is at most ``max_block_size``."""
    return explode(sequence(lit(0), length(F.bin(max_block_size)) - 1))


def _block_index(cell: Column) -> Column:
    return call_function("shiftright", cell, col("_level"))


def _explode_containing_blocks(cells: DataFrame) -> DataFrame:
    """Emit each row once per block that contains its ``_cell`` and can be part of a span."""
    cell = col("_cell")
    return cells.withColumn("_level", _explode_levels(cell)).withColumn(
        "_block", _block_index(cell)
    )


def _decompose_spans_into_blocks(spans: DataFrame) -> DataFrame:
    """Emit each span once per block in the minimal cover of its cells ``[_first, _stop)``.

    At each level, only the first and last block inside the span can lack a sibling. All others
    are covered by their parent block.
    """
    low = _block_index(col("_first") - 1) + 1
    high = _block_index(col("_stop")) - 1
    unpaired_blocks = array(when(low % 2 == 1, low), when(high % 2 == 0, high))
    return (
        spans.withColumn("_level", _explode_levels(col("_stop") - col("_first")))
        .filter(low <= high)
        .withColumn("_block", explode(unpaired_blocks))
        .filter(col("_block").isNotNull())
    )


def _is_nonempty_span() -> Column:
    return col("span_start") < col("span_end")


def _explode_span_endpoints(spans: DataFrame) -> DataFrame:
    """Emit two rows per non-empty span, with an endpoint in ``_at`` and the span in ``_span``."""
    return spans.filter(_is_nonempty_span()).select(
        "sensor_id",
        explode(array("span_start", "span_end")).alias("_at"),
        struct(*(name for name in spans.columns if name != "sensor_id")).alias("_span"),
    )


def _with_cell_index(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``_cell``, the running count of span endpoints up to and including each event."""
    return ordering.running(
        events, _cell=running_inclusive(F.sum, col("_span").isNotNull().cast("long"))
    )


def _prefilter_points(points: DataFrame, time_col: str, spans: DataFrame) -> DataFrame:
    """Drop points before or after all of their sensor's spans to reduce the shuffle size.

    If the per-sensor extents are too large to broadcast, only drop points with a null timestamp.
    """
    extents = spans.groupBy(col("sensor_id").alias("_owner")).agg(
        F.min("span_start").alias("_from"), F.max("span_end").alias("_to")
    )
    if not is_broadcastable(extents):
        return points.filter(col(time_col).isNotNull())
    within_extent = expr(f"sensor_id = _owner AND {time_col} BETWEEN _from AND _to")
    return points.join(broadcast(extents), within_extent, "left_semi")


def aggregate_spans(
    spans: DataFrame,
    points: DataFrame,
    time_col: str,
    measures: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add ``measures`` to each span, aggregated over the same sensor's ``points`` within it.

    Each measure pairs ``F.sum``, ``F.min`` or ``F.max`` with the value to aggregate, and is null
    for a span with no points. ``spans`` must be distinct and is scanned more than once. ``points``
    is scanned once.
    """
    values = [value.alias(name) for name, (_, value) in measures.items()]
    agg_exprs = [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]
    is_point = col("_span").isNull()
    events = materialize(
        _prefilter_points(points, time_col, spans)
        .select("sensor_id", col(time_col).alias("_at"), *values)
        .unionByName(_explode_span_endpoints(spans), allowMissingColumns=True)
        .withColumn("_is_point", is_point)
    )
    ordering = Ordering.fit(events, ["sensor_id"], ["_at", "_is_point"])
    if ordering.heavy_ties:
        events = events.groupBy("sensor_id", "_at", "_is_point", "_span").agg(
            *agg_exprs
        )
    # A single aggregation reduces points to one row per cell and endpoints to one row per span.
    reduced = materialize(
        _with_cell_index(events, ordering)
        .groupBy(
            "sensor_id", "_span", when(is_point, col("_cell")).alias("_point_cell")
        )
        .agg(F.min("_cell").alias("_first"), F.max("_cell").alias("_stop"), *agg_exprs)
        .withColumnRenamed("_point_cell", "_cell")
    )
    blocks = (
        _explode_containing_blocks(reduced.filter(col("_cell") > 0))
        .groupBy(*_BLOCK_KEY)
        .agg(*agg_exprs)
    )
    return (
        _decompose_spans_into_blocks(reduced.filter(~is_point).drop(*measures))
        .join(blocks, _BLOCK_KEY, "left")
        .groupBy("sensor_id", "_span")
        .agg(*agg_exprs)
        .select("sensor_id", "_span.*", *measures)
        .unionByName(
            spans.filter(~_is_nonempty_span().eqNullSafe(True)),
            allowMissingColumns=True,
        )
    )


def flatten_spans(
    spans: DataFrame, measures: Mapping[str, tuple[AggregateFunction, Column]]
) -> DataFrame:
    """Split overlapping spans into disjoint ones, aggregating ``measures`` over the covering spans.

    ``spans`` must be distinct and is scanned more than once.
    """
    endpoints = _explode_span_endpoints(spans)
    endpoints = materialize(
        _with_cell_index(
            endpoints, Ordering.fit(endpoints, ["sensor_id"], ["_at", "_span"])
        )
    )
    cell_ranges = (
        endpoints.groupBy("sensor_id", "_span")
        .agg(F.min("_cell").alias("_first"), F.max("_cell").alias("_stop"))
        .select("sensor_id", "_span.*", "_first", "_stop")
    )
    blocks = (
        _decompose_spans_into_blocks(cell_ranges)
        .groupBy(*_BLOCK_KEY)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
    )
    # Each endpoint is both the end of the previous cell and the start of its own.
    adjacent_cells = explode(array(col("_cell") - 1, "_cell")).alias("_cell")
    cells = (
        endpoints.select("sensor_id", "_at", adjacent_cells)
        .groupBy("sensor_id", "_cell")
        .agg(F.min("_at").alias("span_start"), F.max("_at").alias("span_end"))
        .filter(_is_nonempty_span())
    )
    return (
        _explode_containing_blocks(cells)
        .join(blocks, _BLOCK_KEY)
        .groupBy("sensor_id", "span_start", "span_end")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def trim_overlaps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Trim each key's ``spans`` so that they are disjoint but cover the same time ranges."""
    order_cols = ["span_start", "span_end"]
    distinct_spans = spans.select(*keys, *order_cols).distinct()
    return (
        Ordering.fit(spans, keys, order_cols)
        .running(distinct_spans, _reached=running_exclusive(F.max, "span_end"))
        .select(
            *keys, greatest("span_start", "_reached").alias("span_start"), "span_end"
        )
        .filter(_is_nonempty_span())
    )


def _as_of_join(df: DataFrame, spans: DataFrame, timestamp: Column) -> DataFrame:
    """Match each row to the latest span started by ``timestamp``, unless that span has ended.

    Rows and spans are unioned and sorted together, then the latest span is forward-filled.
    """
    span_cols = [name for name in spans.columns if name != "sensor_id"]
    span = struct("span_start", *(name for name in span_cols if name != "span_start"))
    span_events = spans.select(
        "sensor_id", col("span_start").alias("_at"), span.alias("_opens")
    )
    # The hash is a tiebreaker: it is null for spans, so they sort before rows with the same
    # timestamp, and it lets those rows be split across partitions.
    row_events = df.withColumns({"_at": timestamp, "_tie": xxhash64(*df.columns)})
    events = row_events.unionByName(span_events, allowMissingColumns=True)
    ordering = Ordering.fit(events, ["sensor_id"], ["_at", "_tie"])
    filled = ordering.running(
        ordering.weighted(events, "_copies"), _span=running_inclusive(F.max, "_opens")
    )
    covering_span = when(timestamp < col("_span.span_end"), col("_span"))
    return ordering.unweighted(filled.filter(col("_opens").isNull()), "_copies").select(
        *df.columns, *(covering_span[name].alias(name) for name in span_cols)
    )


def join_covering_span(df: DataFrame, spans: DataFrame, timestamp: Column) -> DataFrame:
    """Left join each row to the span of the same sensor that covers ``timestamp``.

    A sensor's spans must be disjoint. Uses a broadcast join if ``spans`` is small and no sensor has
    too many spans to test per row, and a sort-based as-of join otherwise. Both inputs are scanned
    more than once.
    """
    skewed_sensors = (
        spans.groupBy("sensor_id")
        .count()
        .filter(col("count") > _MAX_SPANS_TESTED_PER_ROW)
    )
    if not (is_broadcastable(spans) and skewed_sensors.isEmpty()):
        return _as_of_join(df, spans, timestamp)
    broadcast_spans = broadcast(spans.withColumnRenamed("sensor_id", "_owner"))
    in_span = (col("span_start") <= timestamp) & (timestamp < col("span_end"))
    return df.join(
        broadcast_spans, (col("sensor_id") == col("_owner")) & in_span, "left"
    ).drop("_owner")
