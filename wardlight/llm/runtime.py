"""Helpers for running NumPy code in Spark tasks and materializing tables to shared storage."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, make_valid_utf8, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.llm.arrays import run_offsets
from wardlight.llm.texts import slice_by_bytes
from wardlight.session import create_scratch_dir, working_folder
from wardlight.sources.files import Location

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTIAL_SUM_ROWS = 2**20

# A row can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}

_contexts_with_package = WeakSet()


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * 2**20))
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        target = (
            Location(spark, create_scratch_dir(spark, "code"))
            / f"wardlight-{uuid4().hex}.zip"
        )
        target.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about 1 MB of whole texts.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    configure_session(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_by_bytes(texts)])

    # Mark as nondeterministic so the optimizer cannot copy the call into a filter and run it twice.
    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text: udf(make_valid_utf8(text.cast("string")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def _release_free_memory() -> None:
    """Release unused memory, since reused workers would otherwise retain a task's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    ``func`` yields dicts of columns by name. Scalars are broadcast, and missing columns are null.
    """
    configure_session(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            num_rows = max(
                len(value) for value in columns.values() if not np.isscalar(value)
            )
            if num_rows:
                arrays = {
                    name: np.full(num_rows, value) if np.isscalar(value) else value
                    for name, value in columns.items()
                }
                nulls = {field.name: pa.nulls(num_rows, field.type) for field in schema}
                yield pa.RecordBatch.from_pydict(nulls | arrays, schema)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    func: Callable[[pa.RecordBatch, list[slice]], dict],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to many complete groups at a time to avoid per-group call overhead.

    ``func`` receives a batch sorted by the integer columns ``keys`` and ``order_col``, and one
    slice per group.
    """

    def process_groups(batches: Batches) -> Iterator[dict]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = run_offsets(*(batch[key].to_numpy() for key in keys)).tolist()
            *complete_groups, last_group = map(slice, bounds, bounds[1:])
            pending = [batch[last_group]]
            if complete_groups:
                yield func(batch, complete_groups)
        yield from (func(batch, [slice(0, len(batch))]) for batch in pending)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, order_col)
    return map_batches(sorted_df, process_groups, schema_ddl)


def partial_sums(tables: Iterator[pa.Table], keys: list[str]) -> Iterator[dict]:
    """Sum the non-key columns by ``keys`` in bounded chunks, to pre-aggregate before a shuffle."""
    for chunk in batch_by_weight(tables, len, _PARTIAL_SUM_ROWS):
        value_cols = [name for name in chunk[0].column_names if name not in keys]
        groups = pa.concat_tables(chunk).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        yield {
            name.removesuffix("_sum"): sums[name].combine_chunks()
            for name in sums.column_names
        }


def batch_by_weight(items: Iterable, weight_fn: Callable, limit: int) -> Iterator[list]:
    """Yield lists of consecutive items, ending each once its total weight reaches ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def compute_task_count(spark: SparkSession, total: float, per_task: int) -> int:
    """Return the number of tasks needed for ``total`` units of work at ``per_task`` units each.

    The result is at least ``spark.sql.shuffle.partitions``, to keep all cores busy.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / per_task)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new directory ``path``, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it to shared storage until the application ends."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, 'corpus')}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with working_folder(spark, "corpus") as temp_dir:
        yield lambda df: write_table(df, (temp_dir / uuid4().hex).path)
