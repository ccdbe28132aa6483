"""Attribution of sensor readings to patients, based on sensor assignments."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
    upper,
    when,
    zeroifnull,
)

from wardlight.domain import CODE_INVALID_TIME
from wardlight.functions.quality import has_code, is_valid_reading
from wardlight.operators.intervals import (
    aggregate_spans,
    flatten_spans,
    join_covering_span,
    trim_overlaps,
)
from wardlight.operators.ordered import Ordering, onward, running_inclusive
from wardlight.session import materialize

END_OF_TIME = datetime.max.replace(tzinfo=UTC)
UNKNOWN = "unknown"

# Inclusive age bands, in years.
AGE_BANDS = ((0, 39), (40, 64), (65, 79), (80, 110))


def assignment_spans(assignments: DataFrame) -> DataFrame:
    """Convert assignments to spans. An assignment without an end date is open-ended."""
    return assignments.select(
        "sensor_id",
        "patient_id",
        col("start_date").alias("span_start"),
        coalesce("end_date", lit(END_OF_TIME)).alias("span_end"),
    )


def resolve_assignment_overlaps(assignments: DataFrame) -> DataFrame:
    """Return disjoint spans per sensor, with the chosen patient and the number of ``candidates``.

    Assignments overlap when a sign-off is late or missing, so the latest start takes precedence.
    Ties are broken by the highest patient id.
    """
    spans = assignment_spans(assignments)
    distinct_spans = spans.distinct().withColumn("present", lit(0))
    patient_spans = trim_overlaps(spans, ["sensor_id", "patient_id"]).withColumn(
        "present", lit(1)
    )
    priority = when(col("present") == 0, struct("span_start", "patient_id"))
    measures = {"claim": (F.max, priority), "candidates": (F.sum, col("present"))}
    disjoint_spans = flatten_spans(distinct_spans.unionByName(patient_spans), measures)
    return disjoint_spans.select(
        "sensor_id", "span_start", "span_end", "claim.patient_id", "candidates"
    )


def with_patient(history: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add a nullable ``patient_id`` and the number of ``candidates`` to each long-format row."""
    sampled_at = when(~has_code(CODE_INVALID_TIME), col("ts_smp"))
    joined_df = join_covering_span(
        history, materialize(resolve_assignment_overlaps(assignments)), sampled_at
    )
    return joined_df.select(
        *history.columns, "patient_id", zeroifnull("candidates").alias("candidates")
    )


def attribute_samples_to_patients(
    samples: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the wide-format ``samples`` that match a patient, with ``patient_id`` prepended."""
    joined_df = join_covering_span(
        samples, materialize(resolve_assignment_overlaps(assignments)), col("ts_smp")
    )
    return joined_df.filter(col("patient_id").isNotNull()).select(
        "patient_id", *samples.columns
    )


def filter_relevant_assignments(
    samples: DataFrame, assignments: DataFrame, patient_ids: Sequence[int] | None = None
) -> DataFrame:
    """Keep the assignments needed to attribute ``samples`` to ``patient_ids``.

    Within the samples' time range, this includes every assignment of the sensors these patients
    used, even those to other patients.
    """
    sample_micros = unix_micros("ts_smp")
    min_ts, max_ts = samples.agg(F.min(sample_micros), F.max(sample_micros)).first()
    min_ts, max_ts = (
        timestamp_micros(lit(micros).cast("long")) for micros in (min_ts, max_ts)
    )
    still_open = col("end_date").isNull() | (col("end_date") > min_ts)
    active_df = assignments.filter((col("start_date") <= max_ts) & still_open)
    if patient_ids is None:
        return active_df
    patient_sensors = active_df.filter(
        col("patient_id").isin(list(patient_ids))
    ).select("sensor_id")
    return active_df.join(patient_sensors, "sensor_id", "left_semi")


def find_assignment_conflicts(history: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find the intervals in which a sensor was assigned to several patients at once.

    Each row has the patient chosen by attribution and the number of valid readings affected.
    An interval ends wherever an assignment of its sensor starts or ends.
    """
    conflicts = materialize(
        resolve_assignment_overlaps(assignments).filter(col("candidates") > 1)
    )
    readings = history.filter(is_valid_reading())
    return aggregate_spans(
        conflicts, readings, "ts_smp", {"readings": (F.sum, lit(1))}
    ).select(
        "sensor_id",
        col("span_start").alias("from_ts"),
        when(col("span_end") < END_OF_TIME, col("span_end")).alias("to_ts"),
        "candidates",
        "patient_id",
        zeroifnull("readings").alias("readings"),
    )


def _age_band(age: Column) -> Column:
    bands = (when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS)
    return coalesce(*bands, lit(UNKNOWN))


def compute_cohort_statistics(
    history: DataFrame, assignments: DataFrame, patients: DataFrame, year: int
) -> DataFrame:
    """Aggregate vitals by sex and age band as of ``year``, weighting every patient equally.

    The median is exact. It is derived from running counts of the distinct peaks, since Spark's
    built-in median would collect a whole cohort in one task.
    """
    cohort_keys = ["sex", "age_band", "modality"]
    sex = upper(trim("sex"))
    patient_stats = (
        with_patient(history.filter(is_valid_reading()), assignments)
        .filter(col("patient_id").isNotNull())
        .groupBy("patient_id", "modality")
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            F.max("value").alias("peak"),
        )
    )
    peaks = materialize(
        patient_stats.join(patients, "patient_id", "left")
        .withColumn("sex", when(sex.isin("F", "M"), sex).otherwise(UNKNOWN))
        .withColumn("age_band", _age_band(year - col("birth_year").cast("long")))
        .groupBy(*cohort_keys, "peak")
        .agg(
            count("*").alias("size"),
            F.sum("count").alias("count"),
            F.sum("mean").alias("means"),
        )
    )
    ranked_df = Ordering.fit(peaks, cohort_keys, ["peak"]).running(
        peaks, at_most=running_inclusive(F.sum, "size"), at_least=onward(F.sum, "size")
    )
    is_median_row = F.abs(col("at_most") - col("at_least")) <= col("size")
    return ranked_df.groupBy(*cohort_keys).agg(
        F.sum("size").alias("patient_count"),
        F.sum("count").alias("readings"),
        (F.sum("means") / F.sum("size")).alias("mean_of_means"),
        avg(when(is_median_row, col("peak"))).alias("median_peak"),
    )
