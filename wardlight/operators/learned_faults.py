"""Detect device faults by comparing each signal with baselines learned from the fleet.

A patient's vitals vary naturally, so absolute levels are uninformative. Baselines instead describe
how a signal changes within a short time window (the ``stretch`` column): its repeat rate, step size
and trend slope. Firmware determines a signal's resolution and wards change over time, so baselines
are computed per modality, firmware and week. They are quantiles, which are robust to the faults
themselves. Sensors with a low sampling rate get longer windows and are compared only with sensors
that have the same window multiplier (the ``pace`` column).
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    log2,
    nullif,
    percentile_approx,
    pmod,
    regr_slope,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wardlight.domain import SERIES_KEY, VITALS
from wardlight.functions.quality import in_range, is_valid_reading, has_modality
from wardlight.functions.times import (
    HOUR,
    elapsed,
    floor_time,
    to_micros,
    micros_between,
)
from wardlight.operators.availability import OUTAGE_THRESHOLD
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.data_quality import with_firmware
from wardlight.operators.ordered import Ordering, running_exclusive
from wardlight.operators.summaries import PERCENTILE_ACCURACY
from wardlight.session import materialize

_FLEET_KEY = ["modality", "pace"]
_PEER_GROUP_KEY = [*_FLEET_KEY, "firmware", "week"]
_READINGS_PER_WINDOW = 8
_BASELINE_COLUMNS = ("usual_repeats", "usual_step", "usual_trend")


@dataclass(frozen=True)
class FaultThresholds:
    """Thresholds for reporting a window as faulty. ``stretch`` is the base window length.

    A sensor is stuck if the probability of its repeat count is below ``exp(-stuck)``. A jump is a
    step of at least ``jump`` times the baseline. A drift is a slope of at least ``drift`` times the
    baseline while the sensor's other signals stay within theirs, since patient deterioration
    affects several signals. Windows with fewer than ``min_steps`` steps are still evaluated, but
    have no trend and are excluded from the baselines.
    """

    stretch: timedelta = timedelta(hours=2)
    min_steps: int = 5
    min_peers: int = 30
    stuck: float = 12.0
    jump: float = 12.0
    drift: float = 3.0


def _compute_window_multipliers(
    readings: DataFrame, window_length: timedelta
) -> DataFrame:
    """Find each sensor's power-of-two multiplier for ``window_length`` to hold enough readings."""
    counts = readings.groupBy(*SERIES_KEY, floor_time("ts_smp", window_length)).count()
    required_scale = _READINGS_PER_WINDOW / percentile_approx(
        "count", 0.75, PERCENTILE_ACCURACY
    )
    multiplier = F.pow(2, greatest(ceil(log2(required_scale)), lit(0))).cast("long")
    return counts.groupBy("sensor_id").agg(multiplier.alias("pace"))


def compute_window_profiles(history: DataFrame, window_length: timedelta) -> DataFrame:
    """Compute repeat, step and trend statistics of each sensor's in-range vitals per window.

    Each window lasts ``window_length`` times the sensor's ``pace``. Steps are not counted between
    duplicate readings or across an outage, during which the patient may have changed.
    """
    is_in_range = reduce(
        or_, (has_modality(vital) & in_range(vital, "value") for vital in VITALS)
    )
    readings = history.filter(is_valid_reading() & is_in_range).select(
        *SERIES_KEY, "ts_smp", "value"
    )
    ordering = Ordering.fit(readings, SERIES_KEY, ["ts_smp", "value"])
    lagged = ordering.running(
        ordering.weighted(readings, "copies"),
        previous=running_exclusive(F.max, struct("ts_smp", "value")),
    )
    multiplier = col("pace")
    ts_micros = unix_micros("ts_smp")
    is_step = micros_between("previous.ts_smp", "ts_smp").between(
        1, multiplier * to_micros(OUTAGE_THRESHOLD)
    )
    step = when(is_step, F.abs(col("value") - col("previous.value")))
    offset_hours = when(is_step, elapsed("stretch", "ts_smp", HOUR))
    step_start = when(is_step, col("previous.ts_smp")).otherwise(col("ts_smp"))
    return (
        lagged.join(
            broadcast_if_small(
                materialize(_compute_window_multipliers(readings, window_length))
            ),
            "sensor_id",
        )
        .withColumn(
            "stretch",
            timestamp_micros(
                ts_micros - pmod(ts_micros, multiplier * to_micros(window_length))
            ),
        )
        .groupBy(*SERIES_KEY, "pace", "stretch")
        .agg(
            F.min(step_start).alias("start_ts"),
            F.max("ts_smp").alias("end_ts"),
            count(step).alias("steps"),
            count_if(step == 0).alias("repeats"),
            F.min(when(step > 0, step_start)).alias("moves_from"),
            F.max(when(step > 0, col("ts_smp"))).alias("moves_until"),
            F.sum(step).alias("travel"),
            F.max(step).alias("largest_step"),
            regr_slope("value", offset_hours).alias("trend"),
        )
    )


def compute_baselines(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the baseline repeat rate, step size and trend of windows grouped by ``keys``."""

    def quantile(value: Column, fraction: float) -> Column:
        return percentile_approx(value, fraction, PERCENTILE_ACCURACY)

    nonzero_steps = col("steps") - col("repeats")
    # Laplace smoothing keeps the rate strictly between 0 and 1.
    repeat_rate = (col("repeats") + 1) / (col("steps") + 2)
    baselines = (
        quantile(repeat_rate, 0.5),
        quantile(try_divide("travel", nonzero_steps), 0.5),
        quantile(F.abs("trend"), 0.9),
    )
    baseline_fields = (
        baseline.alias(name) for name, baseline in zip(_BASELINE_COLUMNS, baselines)
    )
    return profiles.groupBy(*keys).agg(
        count("*").alias("peers"), struct(*baseline_fields).alias("norm")
    )


def _repeat_surprisal() -> Column:
    """Return the negative log of the Chernoff bound on seeing at least this many repeats."""
    observed_rate = try_divide("repeats", "steps")
    baseline_rate = col("usual_repeats")
    kl_divergence = observed_rate * log(observed_rate / baseline_rate) + zeroifnull(
        (1 - observed_rate) * log((1 - observed_rate) / (1 - baseline_rate))
    )
    return when(observed_rate > baseline_rate, col("steps") * kl_divergence)


def _boundary_run_length() -> Column:
    """Estimate the length of the run of repeats that continues from the previous window, if any.

    The part in either window may be too short to detect on its own. Each part's repeat count is
    estimated from its duration.
    """

    def estimate_repeats(start: Column | str, end: Column | str) -> Column:
        time_fraction = try_divide(
            micros_between(start, end), micros_between("start_ts", "end_ts")
        )
        return nullif(least(time_fraction * col("steps"), col("repeats")), lit(0))

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("stretch")
    trailing_repeats = estimate_repeats(coalesce("moves_until", "start_ts"), "end_ts")
    is_contiguous = lag("end_ts").over(series_window) == col("start_ts")
    leading_repeats = estimate_repeats("start_ts", coalesce("moves_from", "end_ts"))
    return when(
        is_contiguous, lag(trailing_repeats).over(series_window) + leading_repeats
    )


def _with_baselines(profiles: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Join each window to its peer group's baselines, or the fleet's if it has too few peers."""
    eligible_profiles = profiles.filter(col("steps") >= thresholds.min_steps)
    peer_baselines = compute_baselines(eligible_profiles, _PEER_GROUP_KEY).filter(
        col("peers") >= thresholds.min_peers
    )
    fleet_baselines = compute_baselines(
        eligible_profiles, _FLEET_KEY
    ).withColumnRenamed("norm", "overall")
    baselines = {
        name: coalesce(f"norm.{name}", f"overall.{name}") for name in _BASELINE_COLUMNS
    }
    peer_baselines = broadcast_if_small(materialize(peer_baselines.drop("peers")))
    # Fleet baselines are safe to broadcast: one row per vital (three) and window multiplier (four).
    joined = profiles.join(peer_baselines, _PEER_GROUP_KEY, "left").join(
        broadcast(fleet_baselines), _FLEET_KEY, "left"
    )
    return joined.withColumns(baselines)


def detect_faults(
    history: DataFrame,
    sensors: DataFrame,
    thresholds: FaultThresholds = FaultThresholds(),
) -> DataFrame:
    """Return one row per sensor, modality, window and fault: ``stuck``, ``jump`` or ``drift``.

    ``observed`` and ``usual`` hold the repeat rate, step size or change per hour, respectively.
    ``severity`` is 1 at the configured threshold and increases from there. A window with only
    isolated readings or no baseline is reported as ``not_judged``, with these three columns null.
    """
    window_hours = col("pace") * (thresholds.stretch / HOUR)
    has_coverage = elapsed("start_ts", "end_ts", HOUR) >= 0.75 * window_hours
    can_estimate_trend = has_coverage & (col("steps") >= thresholds.min_steps)
    profiles = materialize(
        with_firmware(compute_window_profiles(history, thresholds.stretch), sensors)
        .withColumn("week", floor_time("stretch", timedelta(weeks=1)))
        .withColumn("trend", when(can_estimate_trend, col("trend")))
    )
    mean_other_step = try_divide(col("travel") - col("largest_step"), col("steps") - 1)
    baseline_step = greatest("usual_step", mean_other_step)
    jump_severity = try_divide("largest_step", baseline_step) / thresholds.jump
    # A low-resolution signal is mostly flat, so floor the baseline at one step per window to
    # avoid treating a single quantization step as a trend.
    baseline_trend = greatest("usual_trend", col("usual_step") / window_hours)
    trend_ratio = try_divide(F.abs("trend"), baseline_trend)
    has_single_trend = (
        count_if(trend_ratio > 1).over(Window.partitionBy("sensor_id", "stretch")) == 1
    )
    drift_severity = when(
        col("moves_alone") & (jump_severity < 1), trend_ratio / thresholds.drift
    )
    run_surprisal = -col("run_across") * log("usual_repeats")
    stuck_severity = greatest(_repeat_surprisal(), run_surprisal) / thresholds.stuck

    def fault_struct(
        fault: str, observed: Column, baseline: Column, severity: Column
    ) -> Column:
        columns = dict(
            fault=lit(fault), observed=observed, usual=baseline, severity=severity
        )
        return struct(*(value.alias(name) for name, value in columns.items()))

    candidates = array(
        fault_struct(
            "stuck",
            try_divide("repeats", "steps"),
            col("usual_repeats"),
            stuck_severity,
        ),
        fault_struct("jump", col("largest_step"), baseline_step, jump_severity),
        fault_struct("drift", col("trend"), baseline_trend, drift_severity),
    )
    can_evaluate = (col("steps") > 0) & col("usual_repeats").isNotNull()
    not_evaluated = array(fault_struct("not_judged", *[lit(None).cast("double")] * 3))
    faults = when(
        can_evaluate, F.filter(candidates, lambda fault: fault["severity"] >= 1)
    ).otherwise(not_evaluated)
    return (
        _with_baselines(profiles, thresholds)
        .withColumns(
            {"moves_alone": has_single_trend, "run_across": _boundary_run_length()}
        )
        .select(*SERIES_KEY, "firmware", "start_ts", "end_ts", inline(faults))
    )
