"""Unsupervised detection of data drift relative to a model's training data.

Baseline data was ingested during the model's training period, current data after its test period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    try_divide,
    zeroifnull,
)

from wardlight.domain import VITAL_COLUMNS, VITALS
from wardlight.functions import histograms
from wardlight.functions.quality import is_valid_reading, has_modality
from wardlight.functions.times import utc_date
from wardlight.operators.data_quality import with_firmware
from wardlight.operators.features import build_complete_features
from wardlight.operators.ordered import Ordering, running_exclusive, onward
from wardlight.operators.splits import Periods
from wardlight.session import cached, materialize, records_to_df

Centroid = tuple[float, float, float]

# Initial k-means centroids as (hr, temp, spo2): resting, fever, high heart rate, low oxygen.
INITIAL_CENTROIDS = (
    (78.3137, 36.7719, 97.1083),
    (104.9271, 39.8342, 95.3157),
    (131.7459, 37.0931, 96.7214),
    (112.1698, 38.2173, 87.9361),
)

# Scale factors that make (hr, temp, spo2) comparable in distance calculations.
VITAL_SCALES = (15.0, 1.0, 3.0)


def _valid_vital_readings(history: DataFrame) -> DataFrame:
    return history.filter(is_valid_reading() & has_modality(*VITALS))


def _count_baseline_and_current(
    df: DataFrame, periods: Periods, *keys: Column | str
) -> DataFrame:
    return (
        df.filter(periods.in_training() | periods.is_new())
        .groupBy(*keys)
        .agg(
            count_if(periods.in_training()).alias("baseline"),
            count_if(periods.is_new()).alias("current"),
        )
    )


def _baseline_and_current_totals() -> tuple[Column, Column]:
    return F.sum("baseline").alias("baseline_count"), F.sum("current").alias(
        "current_count"
    )


def _with_psi(df: DataFrame) -> DataFrame:
    """Replace the ``baseline`` and ``current`` histogram columns with ``psi`` and ``drifted``."""
    psi = histograms.population_stability_index(col("baseline"), col("current"))
    psi_df = df.withColumn("psi", psi).withColumn(
        "drifted", histograms.has_drifted("psi")
    )
    return psi_df.drop("baseline", "current")


def compute_vital_drift(history: DataFrame, periods: Periods) -> DataFrame:
    """Compute the population stability index (PSI) of each vital, including vitals with no readings."""
    bin_col = histograms.vital_bin().alias("bin")
    counts = _count_baseline_and_current(
        _valid_vital_readings(history), periods, "modality", bin_col
    )
    placeholder_rows = [
        {"modality": vital.name, "bin": -1, "baseline": 0, "current": 0}
        for vital in VITALS
    ]
    histogram_cols = (
        histograms.histogram(period).alias(period) for period in ("baseline", "current")
    )
    return _with_psi(
        counts.union(
            records_to_df(history.sparkSession, placeholder_rows, counts.schema)
        )
        .groupBy("modality")
        .agg(*_baseline_and_current_totals(), *histogram_cols)
    )


def baseline_histograms(history: DataFrame, periods: Periods) -> DataFrame:
    """Return each vital's histogram over the training period in a ``baseline`` column."""
    readings = _valid_vital_readings(history).filter(periods.in_training())
    counts = readings.groupBy("modality", histograms.vital_bin().alias("bin")).count()
    return counts.groupBy("modality").agg(
        histograms.histogram("count").alias("baseline")
    )


def daily_bin_counts(history: DataFrame, periods: Periods) -> DataFrame:
    """Count current readings by ingest date, vital and bin. Also supports streaming DataFrames."""
    ing_date = utc_date("ts_ing").alias("ing_date")
    bin_col = histograms.vital_bin().alias("bin")
    return (
        _valid_vital_readings(history)
        .filter(periods.is_new())
        .groupBy(ing_date, "modality", bin_col)
        .count()
    )


def compute_daily_drift(bin_counts: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute daily PSI against the output of ``baseline_histograms``, which has one row per vital."""
    daily_histograms = bin_counts.groupBy("ing_date", "modality").agg(
        F.sum("count").alias("readings"), histograms.histogram("count").alias("current")
    )
    joined = daily_histograms.join(broadcast(baselines), "modality", "left")
    return _with_psi(joined.select(*daily_histograms.columns, "baseline"))


def compute_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute the daily PSI of each model version's scores, using its first day as the baseline."""
    daily_histograms = (
        predictions.groupBy(
            "model_version", "score_date", histograms.score_bin().alias("bin")
        )
        .agg(count("*").alias("count"), F.sum("score").alias("score_sum"))
        .groupBy("model_version", "score_date")
        .agg(
            F.sum("count").alias("predictions"),
            (F.sum("score_sum") / F.sum("count")).alias("mean_score"),
            histograms.histogram("count").alias("current"),
        )
    )
    first_day_histogram = first("current").over(
        Window.partitionBy("model_version").orderBy("score_date")
    )
    return _with_psi(daily_histograms.withColumn("baseline", first_day_histogram))


def ks_statistic_by_firmware(
    history: DataFrame, sensors: DataFrame, periods: Periods
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic per vital and firmware.

    Readings have low cardinality, so counting by value reduces the data as much as a sketch
    would while keeping the statistic exact.
    """
    keys = ["modality", "firmware"]
    readings = with_firmware(_valid_vital_readings(history), sensors)
    counts = materialize(_count_baseline_and_current(readings, periods, *keys, "value"))
    aggs = {}
    for period in ("baseline", "current"):
        aggs |= {
            f"{period}_below": running_exclusive(F.sum, period),
            f"{period}_rest": onward(F.sum, period),
        }

    def empirical_cdf(period: str) -> Column:
        count_below = zeroifnull(f"{period}_below")
        return try_divide(count_below, count_below + col(f"{period}_rest"))

    ks_distance = F.max(F.abs(empirical_cdf("baseline") - empirical_cdf("current")))
    cumulative = Ordering.fit(counts, keys, ["value"]).running(counts, **aggs)
    return cumulative.groupBy(*keys).agg(
        *_baseline_and_current_totals(), ks_distance.alias("ks_distance")
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid. Ties resolve to the lowest index."""

    def squared_distance_sql(centroid: Centroid) -> str:
        dimensions = zip(VITAL_COLUMNS, centroid, VITAL_SCALES)
        deltas = (
            f"(({column} - {value!r}D) / {scale!r}D)"
            for column, value, scale in dimensions
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = array(*(expr(squared_distance_sql(centroid)) for centroid in centroids))
    return array_position(distances, array_min(distances)).alias("state")


def _fit_kmeans(
    points: DataFrame, centroids: list[Centroid], max_iter: int
) -> list[Centroid]:
    """Run Lloyd's algorithm directly, as MLlib's DataFrame k-means does not accept initial centroids."""
    for _ in range(max_iter):
        mean_rows = (
            points.groupBy(_nearest_centroid(centroids)).avg(*VITAL_COLUMNS).collect()
        )
        cluster_means = {state: tuple(mean) for state, *mean in mean_rows}
        new_centroids = [
            cluster_means.get(state, centroid)
            for state, centroid in enumerate(centroids, 1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def compare_cluster_shares(
    history: DataFrame,
    periods: Periods,
    initial_centroids: Sequence[Centroid] = INITIAL_CENTROIDS,
    max_iter: int = 10,
) -> DataFrame:
    """Cluster the baseline into physiological states and compare their baseline and current shares.

    This detects multivariate drift that leaves each vital's marginal distribution unchanged.
    """
    period_rows = history.filter(periods.in_training() | periods.is_new())
    with cached(
        build_complete_features(period_rows).select("ts_ing", *VITAL_COLUMNS)
    ) as points:
        centroids = _fit_kmeans(
            points.filter(periods.in_training()), list(initial_centroids), max_iter
        )
        counts = _count_baseline_and_current(
            points, periods, _nearest_centroid(centroids)
        ).collect()

    def cluster_share(state: int, period: str) -> float | None:
        total = sum(row[period] for row in counts)
        return (
            sum(row[period] for row in counts if row.state == state) / total
            if total
            else None
        )

    records = [
        {
            "state": state,
            **dict(zip(VITAL_COLUMNS, centroid)),
            "baseline_share": cluster_share(state, "baseline"),
            "current_share": cluster_share(state, "current"),
        }
        for state, centroid in enumerate(centroids, 1)
    ]
    return records_to_df(
        history.sparkSession,
        records,
        "state int, hr double, temp double, spo2 double, "
        "baseline_share double, current_share double",
    )
