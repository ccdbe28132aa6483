"""Streaming inference that picks up promoted models from the registry without a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wardlight.models.linear import LOGISTIC
from wardlight.models.registry import ModelVersion, ModelRegistry
from wardlight.operators.features import build_complete_features
from wardlight.session import cached
from wardlight.sources import schemas
from wardlight.sources.catalog import collect_settings
from wardlight.sources.schemas import DOUBLE, LONG, STRING, TIME, schema
from wardlight.sources.tables import Layout, Load, Table
from wardlight.streaming.batches import StreamConfig

PREDICTION_LAYOUT = Layout(
    schema(
        sensor_id=STRING,
        ts_smp=TIME,
        ts_ing=TIME,
        seq=LONG,
        model_version=LONG,
        risk=DOUBLE,
        optional=("ts_smp", "model_version", "risk"),
    ),
    partition="ing_date",
    partition_time="ts_ing",
)


def score_as_deployed(features_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add ``model_version`` and ``risk`` using the model deployed as of each row's ingestion time.

    Both are null for rows ingested before the first logistic model was registered. Only the model
    active at the earliest ingestion time and those registered up to the latest are collected.
    """
    ingested_at = unix_micros("ts_ing")
    deployed_at = col("since")
    min_ts, max_ts = features_df.agg(F.min(ingested_at), F.max(ingested_at)).first()
    logistic_df = versions_df.filter(col("kind") == LOGISTIC)
    logistic_df = logistic_df.withColumn("since", unix_micros("registered_at"))
    initial_df = (
        logistic_df.filter(deployed_at <= min_ts)
        .orderBy(desc("model_version"))
        .limit(1)
    )
    rows = collect_settings(
        initial_df.union(
            logistic_df.filter((deployed_at > min_ts) & (deployed_at <= max_ts))
        )
    )
    version_exprs, risk_exprs = [], []
    for row in sorted(rows, key=lambda row: row.model_version, reverse=True):
        version_exprs.append(when(ingested_at >= row.since, row.model_version))
        risk_exprs.append(
            when(ingested_at >= row.since, ModelVersion.from_row(row).model.risk())
        )
    return features_df.withColumns(
        {
            "model_version": coalesce(*version_exprs, lit(None).cast("long")),
            "risk": coalesce(*risk_exprs, lit(None).cast("double")),
        }
    )


def start_rollout(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    predictions_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Stream long-format Parquet files from ``input_path`` and score each sample once.

    All rows of a sample must arrive in the same micro-batch. The registry is reloaded per batch.
    """
    registry = ModelRegistry(spark, registry_path)
    predictions = Table(spark, predictions_path, PREDICTION_LAYOUT)

    def score_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(build_complete_features(batch_df)) as features_df:
            predictions.append(score_as_deployed(features_df, registry.read()), load)

    return config.for_each_batch(
        spark.readStream.schema(schemas.WAREHOUSE).parquet(input_path), score_batch
    )
