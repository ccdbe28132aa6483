"""Pack documents into shards of about 1 MB and count key frequencies across all shards.

Each shard is one row, so a job moves thousands of times fewer rows than with one per word or byte.
Once the shards are materialized, a document's position is a unique ID that is stable on retries.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, sort_array, struct

from wardlight.llm.arrays import (
    to_binary_array,
    to_list_array,
    hash_to_bucket,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from wardlight.llm.documents import document_key
from wardlight.llm.routes import FAN_OUT, Route
from wardlight.llm.runtime import Batches, map_batches, compute_task_count
from wardlight.llm.texts import Texts, slice_by_bytes

TEXT_FIELDS = "lengths array<int>, text binary"
MAX_ROWS_PER_SHARD = 2**20

_MAX_SHARDS_PER_TASK = 2**20
_KEYS_PER_TASK = 2**21
_MAX_COUNT = 2**16 - 1
_KEY_BLOCK_FIELDS = "range long, sender long, keys binary, counts binary"
_REPLY_FIELDS = "range long, sender long, levels binary, n_repeated long"


def map_shards(
    docs: DataFrame,
    func: Callable[[pa.Array, Texts], dict],
    fields: str,
    shard_bytes: int,
) -> DataFrame:
    """Return one row per shard, with columns shard, doc_ids, text_hashes and ``fields``.

    ``func`` receives a shard's document IDs and texts, and returns bytes or an array for each
    field. A text is never split across shards.
    """

    def build_shards(batches: Batches) -> Iterator[dict]:
        shard_ids = count(TaskContext.get().partitionId() * _MAX_SHARDS_PER_TASK)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], shard_bytes):
                ids, hashes, texts = batch[chunk].columns
                values = {
                    "doc_ids": ids,
                    "text_hashes": hashes,
                    **func(ids, Texts.of(texts)),
                }
                yield {"shard": next(shard_ids)} | {
                    name: (
                        [value]
                        if isinstance(value, bytes)
                        else to_list_array([0, len(value)], value)
                    )
                    for name, value in values.items()
                }

    df = docs.select(
        *document_key(), col("text").cast("string").cast("binary").alias("text")
    )
    base_fields = "shard long, doc_ids array<long>, text_hashes array<long>"
    return map_batches(df, build_shards, f"{base_fields}, {fields}")


def iter_shards(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict keyed by column name. List values remain Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield {
                name: (
                    value.values if isinstance(value, pa.ListScalar) else value.as_py()
                )
                for name, value in zip(batch.schema.names, row)
            }


def compress(data: np.ndarray | bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def decompress(compressed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
    )


def pack_texts(texts: Texts) -> dict:
    """Serialize ``texts`` as ``TEXT_FIELDS``. The text stays compressed on disk and in shuffles."""
    return {"lengths": np.diff(texts.offsets), "text": compress(texts.data)}


def unpack_texts(shard: dict) -> Texts:
    offsets = lengths_to_offsets(shard["lengths"].to_numpy())
    return Texts(offsets, decompress(shard["text"], offsets[-1]))


def _partition_keys(
    sender: int, keys: np.ndarray, counts: np.ndarray, route: Route
) -> dict:
    """Partition sorted, distinct keys into one block per hash range.

    The last hop needs only the low 32 bits of each key.
    """
    buckets = hash_to_bucket(keys, route.ranges)
    bounds = run_offsets(buckets)
    return {
        "range": buckets[bounds[:-1]],
        "sender": np.full(len(bounds) - 1, sender),
        "keys": to_binary_array(
            bounds, keys if route.onward else keys.astype(np.uint32)
        ),
        "counts": to_binary_array(
            bounds, np.minimum(counts, _MAX_COUNT).astype(np.uint16)
        ),
    }


def _build_replies(
    blocks: pa.Table, offsets: np.ndarray, levels: np.ndarray
) -> pa.Table:
    replies = blocks.select(["range", "sender"]).append_column(
        "levels", to_binary_array(offsets, levels)
    )
    return replies.append_column(
        "n_repeated", pa.array(segment_sums(levels > 0, offsets))
    )


def _count_keys_in_range(blocks: pa.Table) -> pa.Table:
    offsets, keys = from_binary_array(blocks["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    bounds = run_offsets(indexed_keys >> 32)
    totals = segment_sums(
        from_binary_array(blocks["counts"], np.uint16)[1][order], bounds
    )
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(quantize_counts(totals), np.diff(bounds))
    return _build_replies(blocks, offsets, levels)


def _relay_replies(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    """Build replies to a relay's input blocks from the downstream replies for its distinct keys."""
    offsets, keys = from_binary_array(blocks["keys"], np.uint64)
    return _build_replies(
        blocks, offsets, look_up_levels(keys, replies.sort_by("range"))
    )


def _compute_block_levels(blocks: DataFrame, route: Route) -> DataFrame:
    """Compute the frequency levels of each block's keys. Replies return through the same relays."""
    if not route.onward:
        return blocks.groupBy("range").applyInArrow(_count_keys_in_range, _REPLY_FIELDS)

    def merge_and_forward(group: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            from_binary_array(group["keys"], np.uint64)[1], return_inverse=True
        )
        counts = np.bincount(inverse, from_binary_array(group["counts"], np.uint16)[1])
        return pa.table(
            _partition_keys(group["relay"][0].as_py(), keys, counts, route.onward)
        )

    by_relay = blocks.withColumn("relay", route.relay()).groupBy("relay")
    replies = _compute_block_levels(
        by_relay.applyInArrow(merge_and_forward, _KEY_BLOCK_FIELDS), route.onward
    )
    return by_relay.cogroup(replies.groupBy("sender")).applyInArrow(
        _relay_replies, _REPLY_FIELDS
    )


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one-byte levels on a log scale. Only a count of 1 maps to level 0."""
    return np.ceil(4 * np.log2(counts)).astype(np.uint8)


def compute_frequency_levels(
    shards: DataFrame,
    extract_keys: Callable[[dict], np.ndarray],
    bytes_per_key: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute the corpus-wide frequency level of each shard's keys, which are 64-bit hashes.

    Each shard shuffles its distinct keys along a ``Route``, so the number of copies of a key in one
    task does not grow with the corpus. Keys are truncated to 32 bits within their final range, and
    each sender's counts are capped at 65,535. Counts are therefore approximate, but a repeated key
    is never reported as unique, and a key has the same level in every shard.

    Returns shard, levels (for ``look_up_levels``) and n_repeated for each shard that has keys.
    """
    total_bytes = shards.agg(
        F.sum(aggregate("lengths", lit(0.0), lambda acc, x: acc + x))
    ).first()[0]
    num_ranges = compute_task_count(
        shards.sparkSession, (total_bytes or 0) / bytes_per_key, _KEYS_PER_TASK
    )
    route = Route.to(num_ranges, fan_out)

    def build_key_blocks(batches: Batches) -> Iterator[dict]:
        for shard in iter_shards(batches):
            keys = np.sort(extract_keys(shard))
            bounds = run_offsets(keys)
            yield _partition_keys(
                shard["shard"], keys[bounds[:-1]], np.diff(bounds), route
            )

    ordered_levels = sort_array(collect_list(struct("range", "levels")))["levels"]
    return (
        _compute_block_levels(
            map_batches(shards, build_key_blocks, _KEY_BLOCK_FIELDS), route
        )
        .groupBy(col("sender").alias("shard"))
        .agg(ordered_levels.alias("levels"), F.sum("n_repeated").alias("n_repeated"))
    )


def look_up_levels(keys: np.ndarray, replies: dict | pa.Table) -> np.ndarray:
    """Return each key's level, given all keys of a shard or relay and the ``levels`` it received."""
    if not len(keys):
        return np.zeros(0, np.uint8)
    return from_binary_array(replies["levels"], np.uint8)[1][
        np.unique(keys, return_inverse=True)[1]
    ]
