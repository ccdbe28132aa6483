"""Join the stream of served predictions with the stream of labels that arrive days later.

A stream-stream join would drop rows behind its watermark, and labels arrive out of order. Instead,
both streams are stored in a state table partitioned by sample date, and each micro-batch is joined
with the partitions it touches. The cost does not grow with uptime, and late rows are never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.streaming import StreamingQuery

from wardlight.domain import SAMPLE_KEY
from wardlight.functions.quality import is_finite
from wardlight.functions.times import shift_time
from wardlight.operators.broadcasts import broadcast_if_small
from wardlight.operators.labels import is_usable_label
from wardlight.session import cached
from wardlight.sources import schemas
from wardlight.sources.schemas import DOUBLE, INT, LONG, STRING, TIME, schema
from wardlight.sources.tables import Layout, Load, Table
from wardlight.streaming.batches import StreamConfig

FEEDBACK_LAYOUT = Layout(
    schema(
        request_id=LONG,
        labelled_at=TIME,
        label=INT,
        sensor_id=STRING,
        ts_smp=TIME,
        model_version=LONG,
        score=DOUBLE,
    )
)


def find_new_matches(
    state_df: DataFrame, batch_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return distinct prediction-label pairs within ``horizon`` where at least one side is new.

    Both inputs mix predictions and labels. Each row has nulls in the other event type's columns.
    """
    batch_keys_df = broadcast_if_small(batch_df.select(*SAMPLE_KEY))
    events_df = (
        state_df.join(batch_keys_df, SAMPLE_KEY, "left_semi")
        .select(*batch_df.columns, lit(False).alias("is_new"))
        .union(batch_df.withColumn("is_new", lit(True)))
        .groupBy(*batch_df.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    is_label = col("label").isNotNull()
    is_new = col("is_new")
    predictions_df = events_df.filter(~is_label).select(
        *schemas.PREDICTION_LOG.names, is_new
    )
    labels_df = events_df.filter(is_label).select(
        *schemas.SHOCK_LABELS.names, is_new.alias("new_label")
    )
    within_horizon = col("labelled_at").between(
        col("scored_at"), shift_time("scored_at", horizon)
    )
    return predictions_df.join(labels_df, SAMPLE_KEY).filter(
        within_horizon & (is_new | col("new_label"))
    )


def start_feedback(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    feedback_table: Table,
    config: StreamConfig,
    horizon: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Append each match exactly once to a table that uses ``FEEDBACK_LAYOUT``."""
    valid_predictions_df = predictions_df.filter(is_finite("score")).select(
        *schemas.PREDICTION_LOG.names
    )
    valid_labels_df = labels_df.filter(is_usable_label()).select(
        *schemas.SHOCK_LABELS.names
    )
    events_df = valid_predictions_df.unionByName(
        valid_labels_df, allowMissingColumns=True
    )
    layout = Layout(events_df.schema.toNullable(), "smp_date", "ts_smp")
    state_table = config.state_table(events_df.sparkSession, "seen", layout)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            feedback_table.append(
                find_new_matches(
                    state_table.read(layout.days_of(deduped_df)), deduped_df, horizon
                ),
                load,
            )
            state_table.append(deduped_df, load)

    return config.for_each_batch(events_df, process_batch)
