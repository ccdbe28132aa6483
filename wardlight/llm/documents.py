"""Join per-document results back to their source documents.

A ``doc_id`` may be null or duplicated, so the join key is (``doc_id``, ``text_hash``).
Rows with the same key are treated as duplicates and get the same result.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from wardlight.operators.broadcasts import MAX_BROADCAST_BYTES_SETTING

DOCUMENT_KEY = ["doc_id", "text_hash"]

_MAX_BROADCAST_BYTES = 32 * 2**20


def document_key() -> list[Column]:
    """Return the expressions that derive ``DOCUMENT_KEY`` from ``doc_id`` and ``text``."""
    text_hash = xxhash64(col("text").cast("string"))
    return [col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")]


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` as a struct column; return the DataFrame and column name.

    ``results`` must have at most one row per document key. Its size is computed, and it is
    broadcast if small enough. The struct is null for unmatched documents, and its name is unique
    to avoid colliding with a column of ``docs``.
    """
    result_col = f"result_{uuid4().hex}"
    result_structs = results.select(struct("*").alias(result_col))
    max_bytes = docs.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES)
    )
    if (
        result_structs.agg(F.sum(octet_length(to_json(result_col)))).first()[0] or 0
    ) <= int(max_bytes):
        result_structs = broadcast(result_structs)
    join_conditions = [
        col(result_col)[key].eqNullSafe(expr)
        for key, expr in zip(DOCUMENT_KEY, document_key())
    ]
    return docs.join(result_structs, join_conditions, "left"), result_col


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``exclusions``."""
    joined, result_col = join_document_results(
        docs, exclusions.select(*DOCUMENT_KEY).distinct()
    )
    return joined.filter(col(result_col).isNull()).drop(result_col)
