"""Sensor availability metrics: downtime, completeness, sessions and active sensor counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from wardlight.domain import BAD_TIME_CODES, CODE_VALID
from wardlight.functions.quality import has_accepted_time, has_code, is_finite
from wardlight.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
    in_time_range,
)
from wardlight.operators.intervals import (
    aggregate_spans,
    join_covering_span,
    trim_overlaps,
)
from wardlight.operators.ordered import Ordering, running_exclusive, running_inclusive
from wardlight.operators.patients import assignment_spans
from wardlight.session import materialize

# A sensor that sends nothing for longer than this is considered disconnected.
OUTAGE_THRESHOLD = timedelta(minutes=30)

# HyperLogLog sketches with 2 ** 16 buckets estimate distinct counts with a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def _clip_assignment_spans(
    assignments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return (
        assignment_spans(assignments)
        .withColumn("span_start", greatest("span_start", lit(start)))
        .withColumn("span_end", least("span_end", lit(end)))
        .filter(col("span_start") < col("span_end"))
    )


def _outage_duration(gap_micros: Column, threshold: timedelta) -> Column:
    return when(gap_micros > to_micros(threshold), gap_micros)


def _aggregate_gaps(
    contacts: DataFrame, spans: DataFrame, threshold: timedelta
) -> DataFrame:
    """Aggregate the gaps between contacts, grouped by the span boundaries that separate them.

    In gap rows (``is_contact`` is true), ``since`` is the start of the group's first gap. In
    boundary rows, it is the last contact before the boundary timestamp ``end``.
    """
    boundaries = spans.select(
        "sensor_id", explode(array("span_start", "span_end")).alias("ts_ing")
    )
    events = contacts.withColumn("is_contact", lit(True)).unionByName(
        boundaries.withColumn("is_contact", lit(False))
    )
    with_previous = Ordering.fit(
        events, ["sensor_id"], ["ts_ing", "is_contact"]
    ).running(
        events.distinct(),
        since=running_exclusive(F.max, when(col("is_contact"), col("ts_ing"))),
        end=running_inclusive(F.max, when(~col("is_contact"), col("ts_ing"))),
    )
    gap_micros = micros_between("since", "ts_ing")
    crosses_boundary = (col("since") < col("end")).alias("crosses_end")
    return with_previous.groupBy(
        "sensor_id", "is_contact", "end", crosses_boundary
    ).agg(
        F.min("since").alias("since"),
        F.max(gap_micros).alias("longest"),
        count(_outage_duration(gap_micros, threshold)).alias("outages"),
        F.sum(_outage_duration(gap_micros, threshold)).alias("downtime"),
    )


def compute_downtime(
    history: DataFrame,
    assignments: DataFrame,
    start: datetime,
    end: datetime,
    outage_threshold: timedelta = OUTAGE_THRESHOLD,
) -> DataFrame:
    """Compute outage statistics per assignment, clipped to the range from ``start`` to ``end``.

    Includes the gap before an assignment's first contact, the gaps between its contacts, and the
    gap after its last contact. Overlapping assignments are measured separately.
    """
    spans = _clip_assignment_spans(assignments, start, end)
    contacts = history.filter(in_time_range("ts_ing", start, end)).select(
        "sensor_id", "ts_ing"
    )
    gaps = materialize(_aggregate_gaps(contacts, spans, outage_threshold))
    last_contacts = gaps.filter(~col("is_contact")).select(
        "sensor_id", col("end").alias("to_ts"), "since"
    )
    spans_to_last_contact = (
        spans.withColumnRenamed("span_end", "to_ts")
        .distinct()
        .join(last_contacts, ["sensor_id", "to_ts"])
        .withColumn("span_end", greatest("span_start", "since"))
        .drop("since")
    )
    aggregates = {
        "first_contact": (F.min, col("since")),
        "longest": (F.max, col("longest")),
        "outages": (F.sum, col("outages")),
        "downtime": (F.sum, col("downtime")),
    }
    inner_gap_stats = aggregate_spans(
        spans_to_last_contact, gaps.filter("is_contact"), "since", aggregates
    )
    edge_gaps = [
        micros_between("span_start", coalesce("first_contact", "span_end")),
        micros_between("span_end", "to_ts"),
    ]
    edge_outages = [_outage_duration(gap, outage_threshold) for gap in edge_gaps]
    outage_count = zeroifnull("outages") + sum(
        outage.isNotNull().cast("int") for outage in edge_outages
    )
    downtime_micros = zeroifnull("downtime") + sum(map(zeroifnull, edge_outages))
    return inner_gap_stats.select(
        "patient_id",
        "sensor_id",
        col("span_start").alias("from_ts"),
        "to_ts",
        outage_count.alias("outages"),
        (downtime_micros / to_micros(SECOND)).alias("downtime_s"),
        (100.0 * downtime_micros / micros_between("span_start", "to_ts")).alias(
            "downtime_pct"
        ),
        (greatest("longest", *edge_gaps) / to_micros(SECOND)).alias(
            "longest_silence_s"
        ),
    )


def compute_completeness(
    history: DataFrame,
    assignments: DataFrame,
    sensors: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compare received samples with the count expected from the sampling rate, per sensor and day in use."""
    spans = materialize(
        trim_overlaps(_clip_assignment_spans(assignments, start, end), ["sensor_id"])
    )
    day_starts = sequence(
        unix_micros(floor_time("span_start", DAY)),
        unix_micros(shift_time("span_end", -MICROSECOND)),
        lit(to_micros(DAY)),
    )
    day = timestamp_micros("midnight")
    overlap_micros = micros_between(
        greatest("span_start", day), least("span_end", shift_time(day, DAY))
    )
    daily_usage = (
        spans.withColumn("midnight", explode(day_starts))
        .groupBy("sensor_id", utc_date(day).alias("use_date"))
        .agg((F.sum(overlap_micros) / to_micros(SECOND)).alias("in_use_s"))
    )
    samples = history.filter(has_accepted_time() & in_time_range("ts_smp", start, end))
    received_counts = (
        join_covering_span(samples.select("sensor_id", "ts_smp"), spans, col("ts_smp"))
        .filter(col("span_start").isNotNull())
        .groupBy("sensor_id", utc_date("ts_smp").alias("use_date"))
        .agg(count_distinct("ts_smp").alias("received"))
    )
    frequency = col("sampling_frequency")
    has_valid_frequency = is_finite("sampling_frequency") & (frequency > 0)
    expected_count = when(has_valid_frequency, col("in_use_s") * frequency)
    return (
        daily_usage.join(received_counts, ["sensor_id", "use_date"], "left")
        .join(sensors, "sensor_id", "left")
        .select(
            "sensor_id",
            "use_date",
            "in_use_s",
            expected_count.alias("expected"),
            zeroifnull("received").alias("received"),
            try_divide(zeroifnull("received"), expected_count).alias("completeness"),
        )
    )


def aggregate_contact_slots(
    history: DataFrame, gap: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Aggregate each sensor's rows into time slots of length ``gap``. A slot never spans two sessions."""
    return (
        history.groupBy("sensor_id", floor_time("ts_ing", gap).alias("slot"))
        .agg(
            F.min("ts_ing").alias("start_ing"),
            F.max("ts_ing").alias("end_ing"),
            count("*").alias("row_count"),
            count_if(~has_code(CODE_VALID)).alias("flagged_rows"),
        )
        .drop("slot")
    )


def join_sessions(intervals: DataFrame, gap: timedelta = OUTAGE_THRESHOLD) -> DataFrame:
    """Sessionize ``intervals`` (contact slots or existing sessions), merging those at most ``gap`` apart.

    A sensor has only one or two intervals per ``gap`` at any send rate, so window partitions stay small.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("start_ing", "end_ing")
    prev_max_end = F.max("end_ing").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", micros_between(prev_max_end, "start_ing") > to_micros(gap)
        )
        .withColumn("session", count_if("opens").over(sensor_window))
        .groupBy("sensor_id", "session")
        .agg(
            F.min("start_ing").alias("start_ing"),
            F.max("end_ing").alias("end_ing"),
            F.sum("row_count").alias("row_count"),
            F.sum("flagged_rows").alias("flagged_rows"),
        )
        .drop("session")
    )


def estimate_active_sensors(history: DataFrame) -> DataFrame:
    """Estimate the distinct active sensors per day, over the trailing week, and to date.

    A single pass builds daily HyperLogLog sketches, so the window functions process one row per day.
    """
    # Hash the ids because sketches ignore empty strings, which are valid sensor ids.
    sensor_hash = xxhash64("sensor_id")
    daily_sketches = history.groupBy(utc_date("ts_ing").alias("ing_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(sensor_hash, _HLL_LG_CONFIG_K).alias("heard"),
        hll_sketch_agg(
            when(has_code(*BAD_TIME_CODES), sensor_hash), _HLL_LG_CONFIG_K
        ).alias("faulty"),
    )

    def rolling_distinct_count(start_offset: int) -> Column:
        date_window = Window.orderBy(unix_date("ing_date")).rangeBetween(
            start_offset, 0
        )
        return hll_sketch_estimate(hll_union_agg("heard").over(date_window))

    return daily_sketches.select(
        "ing_date",
        "row_count",
        hll_sketch_estimate("heard").alias("sensors_day"),
        hll_sketch_estimate("faulty").alias("clock_fault_sensors"),
        rolling_distinct_count(-6).alias("sensors_week"),
        rolling_distinct_count(Window.unboundedPreceding).alias("sensors_to_date"),
    )
