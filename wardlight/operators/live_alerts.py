"""Streaming fever detection, which cannot wait for late data or retract an alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, row_number

from wardlight.domain import ARRIVAL_ORDER, TEMPERATURE
from wardlight.functions.quality import in_range
from wardlight.operators.episodes import FEVER, MIN_READINGS
from wardlight.operators.ordered import Ordering, onward


def get_fever_run_prefixes(
    open_runs: DataFrame, batch_df: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Return the first ``min_readings`` samples of each fever run, in arrival order.

    ``open_runs`` holds these samples for runs left open by earlier batches, and ``batch_df`` holds
    the next batch's accepted samples. ``run`` counts the subsequent non-fever samples, so it is 0
    for an open run. ``place`` is the row number within a run, and ``is_new`` marks batch rows.
    """
    samples = batch_df.select(
        *open_runs.columns, lit(True).alias("is_new")
    ).unionByName(open_runs.withColumn("is_new", lit(False)))
    is_fever = (
        in_range(TEMPERATURE) & FEVER.crossed_by(TEMPERATURE.column)
    ).eqNullSafe(True)
    row_num = row_number().over(
        Window.partitionBy("sensor_id", "run").orderBy(*ARRIVAL_ORDER)
    )
    return (
        Ordering.fit(batch_df, ["sensor_id"], ARRIVAL_ORDER)
        .running(samples, run=onward(F.sum, (~is_fever).cast("long")))
        .filter(is_fever)
        .select(*samples.columns, "run", row_num.alias("place"))
        .filter(col("place") <= min_readings)
    )


def build_fever_alerts(
    run_prefixes: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Build one alert for each run that reached ``min_readings`` in the current batch."""
    run_window = Window.partitionBy("sensor_id", "run").orderBy("place")
    return (
        run_prefixes.withColumn("start_ts", first("ts_smp").over(run_window))
        .withColumn("peak_temp", F.max(TEMPERATURE.column).over(run_window))
        .filter(col("is_new") & (col("place") == min_readings))
        .select("seq", "sensor_id", "ts_smp", "ts_ing", "start_ts", "peak_temp")
    )
