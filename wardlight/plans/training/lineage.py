"""Lineage of each registered model's training and test data, including later label changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from wardlight.domain import SAMPLE_KEY, VITAL_COLUMNS
from wardlight.functions.times import utc_date
from wardlight.operators import features
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.labels import get_current_labels
from wardlight.session import materialize
from wardlight.sources.schemas import DOUBLE, INT, LONG, STRING, TIME, schema
from wardlight.sources.tables import Layout, Table, every_day

LINEAGE_LAYOUT = Layout(
    schema(
        model_version=LONG,
        split=STRING,
        sensor_id=STRING,
        ts_smp=TIME,
        ts_ing=TIME,
        seq=LONG,
        **dict.fromkeys(VITAL_COLUMNS, DOUBLE),
        label=INT,
        labelled_at=TIME,
    ),
    cluster_by=("model_version", "split"),
)

_SPLIT_KEYS = ["model_version", "split"]


def _build_split_bounds(versions: DataFrame) -> DataFrame:
    """Return a train and a test row per model, each with its own and the other split's bounds."""

    def build_bounds_struct(split: str, other_split: str) -> Column:
        return struct(
            lit(split.upper()).alias("split"),
            *(col(f"{split}_{bound}_ts").alias(bound) for bound in ("start", "end")),
            *(
                col(f"{other_split}_{bound}_ts").alias(f"other_{bound}")
                for bound in ("start", "end")
            ),
        )

    bounds = array(
        build_bounds_struct("train", "test"), build_bounds_struct("test", "train")
    )
    return versions.select("model_version", "registered_at", inline(bounds))


def _join_splits(samples: DataFrame, splits: DataFrame) -> DataFrame:
    """Join each sample to every split whose bounds contain it, via an equi-join on ingestion date."""
    samples = samples.withColumn("day", utc_date("ts_ing"))
    min_day, max_day = samples.agg(F.min("day"), F.max("day")).first()
    start_day = greatest(utc_date("start"), lit(min_day))
    end_day = least(utc_date("end"), lit(max_day))
    split_days = splits.filter(start_day <= end_day).withColumn(
        "day", explode(sequence(start_day, end_day))
    )
    in_bounds = col("ts_ing").between(col("start"), col("end"))
    return samples.join(broadcast_if_small(split_days), "day").filter(in_bounds)


def audit_lineage(
    history: DataFrame, labels: DataFrame, versions: DataFrame, path: str
) -> DataFrame:
    """Snapshot each model's rows as of registration to ``path``, and compare with current data.

    A row is in the snapshot if both it and its label had arrived by the time of registration. It
    counts as ``overturned`` if the sample's current label differs from the snapshot's.
    """
    current_labels = get_current_labels(labels).select(
        *SAMPLE_KEY, col("label").alias("current")
    )
    samples = features.with_labels(
        features.build_complete_features(history), labels
    ).join(current_labels, SAMPLE_KEY)
    splits = _build_split_bounds(versions)
    split_rows = _join_splits(materialize(samples), splits)
    in_snapshot = greatest("ts_ing", "labelled_at") <= col("registered_at")
    snapshots = Table(history.sparkSession, path, LINEAGE_LAYOUT)
    snapshots.rewrite(every_day, lambda _: split_rows.filter(in_snapshot))
    is_positive = col("label") == 1
    conditions = {
        "rows_now": lit(True),
        "positives_now": is_positive,
        "rows_then": in_snapshot,
        "positives_then": in_snapshot & is_positive,
        "overturned": in_snapshot & (col("label") != col("current")),
        "in_both_splits": in_snapshot
        & col("ts_ing").between(col("other_start"), col("other_end")),
    }
    counts = split_rows.groupBy(*_SPLIT_KEYS).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return (
        splits.select(*_SPLIT_KEYS)
        .join(counts, _SPLIT_KEYS, "left")
        .fillna(0, list(conditions))
    )
