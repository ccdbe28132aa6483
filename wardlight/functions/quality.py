"""Validate measurements and map sample-level flags to per-reading quality codes."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    nanvl,
    size,
    when,
)

from wardlight import domain
from wardlight.domain import Modality


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(column: str) -> Column:
    """Return false for NaN and infinities. Uses a range check for Parquet predicate pushdown."""
    return col(column).between(-sys.float_info.max, sys.float_info.max)


def in_range(modality: Modality, column: str | None = None) -> Column:
    """Check whether ``column`` (default: ``modality.column``) is in the modality's valid range."""
    return col(column or modality.column).between(
        modality.min_value, modality.max_value
    )


def has_modality(*modalities: Modality) -> Column:
    """Check whether a long-format row belongs to one of ``modalities``."""
    return col("modality").isin(*(modality.name for modality in modalities))


def has_code(*codes: int) -> Column:
    """Check whether a long-format row has one of the quality ``codes``."""
    return col("flag_type_code").isin(*codes)


def has_accepted_time() -> Column:
    """Check whether a long-format row has a usable event time, regardless of its value quality."""
    return has_code(*domain.ACCEPTED_TIME_CODES) & col("ts_smp").isNotNull()


def is_valid_reading() -> Column:
    """Check whether a long-format row can be included in statistics.

    The code alone is not enough: legacy rows can be coded as valid without having a value.
    """
    return has_code(domain.CODE_VALID) & is_finite("value") & col("ts_smp").isNotNull()


def value_flag(modality: Modality) -> Column:
    """Return the quality flag for a sample's ``modality`` measurement, or null if it is valid."""
    return when(col(modality.column).isNull(), modality.missing_flag).when(
        ~in_range(modality), modality.invalid_flag
    )


def non_null_names(names: Iterable[Column]) -> Column:
    """Build an array of the non-null ``names``. Unlike ``array_compact``, this supports codegen."""
    return array_remove(array(*(coalesce(name, lit("")) for name in names)), "")


def has_flag(*flags: str) -> Column:
    """Check whether a sample has any of ``flags``."""
    return arrays_overlap("flags", lit(list(flags)))


def has_time_flag() -> Column:
    """Check whether a sample's event time is flagged as invalid or impossible."""
    return has_flag(domain.INVALID_TIME_FLAG, domain.IMPOSSIBLE_TIME_FLAG)


def flag_code(modality: Column) -> Column:
    """Map a sample's flags to one quality code for ``modality``. Time flags take precedence."""

    def has_modality_flag(suffix: str) -> Column:
        return array_contains("flags", concat(modality, lit(suffix)))

    return (
        when(size("flags") == 0, domain.CODE_VALID)
        .when(has_flag(domain.INVALID_TIME_FLAG), domain.CODE_INVALID_TIME)
        .when(has_flag(domain.IMPOSSIBLE_TIME_FLAG), domain.CODE_IMPOSSIBLE_TIME)
        .when(has_modality_flag(domain.INVALID_SUFFIX), domain.CODE_OUT_OF_RANGE)
        .when(has_modality_flag(domain.MISSING_SUFFIX), domain.CODE_MISSING)
        .otherwise(domain.CODE_VALID)
        .cast("long")
    )


def format_flags() -> Column:
    """Format a sample's flags as a comma-separated string for reports."""
    return array_join("flags", ",").alias("flags")
