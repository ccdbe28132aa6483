"""Validate and merge outcome labels, which arrive days late and may be duplicated or corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, unix_micros

from wardlight.domain import SAMPLE_KEY


def is_usable_label() -> Column:
    """Return whether a raw label row has a non-null sample key and a label of 0 or 1."""
    has_sample_key = col("sensor_id").isNotNull() & col("ts_smp").isNotNull()
    return has_sample_key & col("label").isNotNull() & col("label").isin(0, 1)


def to_label_entries(raw_labels: DataFrame) -> DataFrame:
    """Convert each usable raw label into an initial, unrevised entry for ``merge_labels``."""
    return raw_labels.filter(is_usable_label()).withColumns(
        {"first_labelled_at": col("labelled_at"), "revised": lit(False)}
    )


def merge_labels(entries: DataFrame) -> DataFrame:
    """Deduplicate to one entry per sample, keeping the latest label and preferring shock on ties.

    The merge is associative, commutative and idempotent, so its output can be merged again.
    """
    precedence = unix_micros("labelled_at") * 2 + col("label")
    return entries.groupBy(*SAMPLE_KEY).agg(
        max_by("label", precedence).alias("label"),
        F.max("labelled_at").alias("labelled_at"),
        F.min("first_labelled_at").alias("first_labelled_at"),
        (bool_or("revised") | (F.min("label") != F.max("label"))).alias("revised"),
    )


def get_current_labels(raw_labels: DataFrame) -> DataFrame:
    """Return the current label for each sample after merging all deliveries."""
    return merge_labels(to_label_entries(raw_labels))
