"""Read and write the training dataset as CSV, the interchange format for other tools."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import VITAL_COLUMNS
from wardlight.functions.times import TEXT_TIME_OPTIONS
from wardlight.sources.files import Location
from wardlight.sources.schemas import DOUBLE, INT, LONG, STRING, TIME, schema

DATASET_SCHEMA = schema(
    split=STRING,
    origin=STRING,
    sensor_id=STRING,
    ts_smp=TIME,
    ts_ing=TIME,
    seq=LONG,
    **dict.fromkeys(VITAL_COLUMNS, DOUBLE),
    label=INT,
)

# Sensor ids may be padded or contain quotes and line breaks, and must round-trip unchanged.
_CSV_OPTIONS = {
    **TEXT_TIME_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multi-line CSV is not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def write_dataset(dataset: DataFrame, path: str) -> None:
    """Atomically write a new directory of CSV files with headers."""
    output_df = dataset.select(*DATASET_SCHEMA.names)
    writer = output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    Location(dataset.sparkSession, path).publish(writer.csv)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset from CSV. A mismatched header or a malformed row fails the job."""
    reader = spark.read.schema(DATASET_SCHEMA).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    # Spark reads an empty id as null. Dataset ids are never null, so restore the empty string.
    return reader.csv(path).fillna("", "sensor_id")
