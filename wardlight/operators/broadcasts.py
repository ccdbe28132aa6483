"""Join helpers for tables that grow with the data: size-checked broadcasts and bounded Bloom filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StringType

MAX_BROADCAST_BYTES_SETTING = "spark.wardlight.maxBroadcastBytes"

_MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_VALUE = 16
# Each key sets one bit in each word of its block, giving a false positive rate of about 1 in 300.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40


def _get_max_broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it fits the broadcast limit. Nested columns are not supported."""
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _BYTES_PER_VALUE * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_max_broadcast_bytes(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit. Otherwise Spark uses a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``join_keys`` may occur in ``build_df``.

    The keys are broadcast as a Bloom filter, so an exact join must follow to remove false positives.
    Key types must match on both sides. The filter size is capped at the broadcast limit, beyond
    which the false positive rate rises. ``build_df`` is scanned twice.
    """
    max_blocks = _get_max_broadcast_bytes(df) // (
        _BYTES_PER_VALUE * (_WORDS_PER_BLOCK + 1)
    )
    num_blocks = max(min(build_df.count() // _KEYS_PER_BLOCK, max_blocks), 1)
    key_hash = xxhash64(*join_keys).alias("_digest")
    block_id = pmod(xxhash64("_digest"), num_blocks)
    bit_masks = {
        f"_word{index}": expr(
            f"shiftleft(1L, int(shiftright(_digest, {6 * index}) & 63))"
        )
        for index in range(_WORDS_PER_BLOCK)
    }
    # Repartition before aggregating: hashes are smaller to shuffle than partially aggregated blocks.
    bloom_filter = (
        build_df.select(key_hash)
        .withColumn("_block", block_id)
        .repartition("_block")
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    may_match = block_id == col("_block")
    for word, mask in bit_masks.items():
        may_match &= col(word).bitwiseAND(mask) != 0
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_filter), may_match, "left_semi")
        .drop("_digest")
    )
