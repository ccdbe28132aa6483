"""Bin values and compare histograms represented as maps from bin to count."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    map_keys,
    map_values,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wardlight.domain import VITALS
from wardlight.functions.quality import has_modality

VITAL_BINS = 20
SCORE_BINS = 10

# Lower bound on a bin's proportion, so that an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001

# Conventional population stability index (PSI) threshold for significant drift.
PSI_DRIFT_THRESHOLD = 0.2


def vital_bin() -> Column:
    """Assign a reading to an equal-width bin of its valid range, clamping outliers."""
    scaled_values = (
        when(
            has_modality(vital),
            (col("value") - vital.min_value)
            / ((vital.max_value - vital.min_value) / VITAL_BINS),
        )
        for vital in VITALS
    )
    return floor(least(greatest(coalesce(*scaled_values), lit(0)), lit(VITAL_BINS - 1)))


def score_bin() -> Column:
    """Assign a score to an equal-width bin of [0, 1]. A score on an edge goes to the higher bin."""
    return sum(
        (col("score") >= edge / SCORE_BINS).cast("int") for edge in range(1, SCORE_BINS)
    )


def histogram(count_col: str) -> Column:
    """Aggregate one row per ``bin`` into a map from bin to count."""
    return map_from_entries(collect_list(struct("bin", count_col)))


def histogram_total(counts: Column) -> Column:
    """Return the total count across all bins of a histogram."""
    return aggregate(map_values(counts), lit(0).cast("long"), lambda acc, n: acc + n)


def population_stability_index(baseline: Column, current: Column) -> Column:
    """Compute the PSI between two histograms. Return null if either is empty."""

    def add_bin_term(acc: Column, bin_id: Column) -> Column:
        expected, actual = (
            greatest(
                try_divide(try_element_at(counts, bin_id), histogram_total(counts)),
                lit(MIN_SHARE),
            )
            for counts in (baseline, current)
        )
        return acc + (actual - expected) * log(actual / expected)

    bins = array_sort(array_union(map_keys(baseline), map_keys(current)))
    both_non_empty = (histogram_total(baseline) > 0) & (histogram_total(current) > 0)
    return when(both_non_empty, aggregate(bins, lit(0.0), add_bin_term))


def has_drifted(psi_col: str) -> Column:
    """Check whether the PSI exceeds the drift threshold. Return false for a null PSI."""
    return (col(psi_col) > PSI_DRIFT_THRESHOLD).eqNullSafe(True)
