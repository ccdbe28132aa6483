"""Export the hot tables as keyed cells for bulk loading into a key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.operators.cells import (
    CELL_KEY,
    HOT_TABLE_ID,
    encode_cells,
    get_latest_row,
)
from wardlight.session import materialize
from wardlight.sources.catalog import read_parquet
from wardlight.sources.files import Location


def export_cells(hot_df: DataFrame, health_df: DataFrame, path: str) -> None:
    """Write cells to a new ``path``, partitioned by table and sorted by key across files."""
    cells_df = materialize(encode_cells(hot_df, health_df))
    writer = (
        cells_df.repartitionByRange(*CELL_KEY[:2]).sortWithinPartitions(*CELL_KEY).write
    )
    Location(hot_df.sparkSession, path).publish(writer.partitionBy("table_id").parquet)


def look_up_latest_row(
    spark: SparkSession, path: str, sensor_id: str, table_id: str = HOT_TABLE_ID
) -> DataFrame:
    """Return the latest exported row matching ``sensor_id`` exactly, scanning only its key range."""
    cells_df = read_parquet(spark, path, "hot_cells").filter(
        col("table_id") == table_id
    )
    return get_latest_row(cells_df, sensor_id)
