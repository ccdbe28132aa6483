"""Detect benchmark contamination in a training corpus using a positional index."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from wardlight.llm.arrays import run_start_mask
from wardlight.llm.positional_index import Phrases, IndexSegment, build_index
from wardlight.llm.runtime import Batches, map_batches, materialize, workspace
from wardlight.llm.shards import iter_shards
from wardlight.llm.texts import ROW_BYTES

_MATCH_SCHEMA = "shard long, place int, doc_id long, item_id string, start int, end int"


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches (item, document, start, end) per item and document."""
    matches = matches[np.lexsort(matches.T[::-1])]
    items, docs, starts, ends = matches.T
    group_offsets = np.cumsum(run_start_mask(items, docs)) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    first_rows = np.flatnonzero(
        group_offsets + starts > np.append(0, running_max_end)[:-1]
    )
    return np.column_stack(
        [matches[first_rows, :3], np.maximum.reduceat(ends, first_rows)]
    )


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    broadcast_block = index.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), Phrases(items["text"], window))
    )

    def search_partition(batches: Batches) -> Iterator[dict]:
        item_ids, phrases = broadcast_block.value
        for shard in iter_shards(batches):
            if parts := [
                _merge_overlapping_matches(part)
                for part in IndexSegment(shard).search(phrases, slop)
            ]:
                item_indices, doc_indices, starts, ends = _merge_overlapping_matches(
                    np.concatenate(parts)
                ).T
                yield {
                    "shard": shard["shard"],
                    "place": doc_indices,
                    "doc_id": shard["doc_ids"].take(doc_indices),
                    "item_id": item_ids.take(item_indices),
                    "start": starts,
                    "end": ends,
                }

    matches = materialize(map_batches(index, search_partition, _MATCH_SCHEMA))
    broadcast_block.destroy()
    return matches


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find the document spans covered by windows of a single benchmark item (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A match
    may contain up to ``slop`` intervening words. Each output row has the document's shard and place
    (its position in the shard), its doc_id, the item_id as a string, and the word range
    [start, end). The benchmark's size is computed so that it can be broadcast in blocks of about
    ``block_bytes``. Each block is searched against the whole index.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = materialize(items.filter(col("text").isNotNull()).distinct())
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    blocks = (items.filter(block_id == i).toArrow() for i in range(num_blocks))
    matches = [_search_block(index, block, window, slop) for block in blocks]
    return reduce(DataFrame.unionByName, matches)


def _count_covered_words(passages: Column) -> Column:
    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        new_words = max_end - greatest(acc["reach"], passage["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    initial = struct(lit(0).alias("words"), lit(0).alias("reach"))
    return aggregate(passages, initial, add_passage)["words"]


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure how much each row of ``docs`` overlaps the benchmark. See ``find_passages``.

    Returns doc_id, text_hash, n_words, n_hit (words inside a matched window), item_ids (distinct,
    sorted as strings) and passages (start, end). Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. Null and empty texts have no words in either input, and texts
    are indexed without truncation. An item with a null id counts towards n_hit but is omitted from
    item_ids. Rows with a null or duplicate doc_id are evaluated independently, extra columns are
    ignored, and an empty benchmark produces no matches.
    """
    with workspace(docs.sparkSession) as store:
        index = store(build_index(docs))
        hits = (
            find_passages(index, benchmark, window, slop)
            .groupBy("shard", "place")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                sort_array(collect_set(struct("start", "end"))).alias("passages"),
            )
        )
        entries = posexplode(arrays_zip("doc_ids", "text_hashes", "n_words"))
        return materialize(
            index.select("shard", entries.alias("place", "entry"))
            .join(hits, ["shard", "place"], "left")
            .select(
                col("entry.doc_ids").alias("doc_id"),
                col("entry.text_hashes").alias("text_hash"),
                col("entry.n_words").cast("long").alias("n_words"),
                coalesce(_count_covered_words(col("passages")), lit(0))
                .cast("long")
                .alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                coalesce("passages", array()).alias("passages"),
            )
        )
