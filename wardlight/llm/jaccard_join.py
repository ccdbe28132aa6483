"""Exact Jaccard similarity self-join on document shingle sets, using vertical partitioning.

Shingles are range-partitioned by hash into fragments, splitting each set into one segment per
fragment. Separate tasks count the overlaps within each fragment, and these are summed per pair.
Three optimizations avoid an all-pairs comparison without introducing false negatives:

1. Pruning: sets with too many unshared shingles are dropped, and identical sets are deduplicated
   into one node.
2. Prefix filtering: linked sets must share one of their rarest shingles (their prefix). Sets with
   the same prefix shingle join the neighbourhood of the smallest node among them (the pivot), and
   only sets in the same neighbourhood are compared.
3. Tiling: each neighbourhood is split into chunks, and a task compares one pair of chunks (a tile).
   Adjacent chunks are compared first, which connects a group of near-duplicates in linear time so
   that its remaining pairs can be skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardlight.llm import components, shards
from wardlight.llm.arrays import (
    to_binary_array,
    to_list_array,
    hash_to_bucket,
    expand_ranges,
    from_binary_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from wardlight.llm.documents import DOCUMENT_KEY, join_document_results
from wardlight.llm.routes import FAN_OUT
from wardlight.llm.runtime import (
    Batches,
    Store,
    map_batches,
    map_groups,
    materialize,
    workspace,
)
from wardlight.llm.shingles import compute_shingle_sets
from wardlight.llm.texts import MAX_SLICE_BYTES

_SET_SCHEMA = (
    "row long, doc_id long, text_hash long, size long, digest binary, prefix array<long>, "
    "segments array<array<long>>"
)
_TILE_KEY = ["pivot", "first", "second"]
_PARTIAL_OVERLAP_SCHEMA = (
    "pivot long, first long, second long, fragment int, members binary, overlaps binary"
)
_MEMBER_COLUMNS = ["node", "size", "copies", "in_first", "in_second"]
_BYTES_PER_WORD = 5
_CHUNK_SHINGLES = 2**20
_MATRIX_COLUMNS = 4096


def _count_overlaps(
    items: np.ndarray,
    set_ids: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each set in ``left_mask`` with each set in ``right_mask``."""
    order = np.argsort(items)
    blocks, columns = np.divmod(
        np.cumsum(run_start_mask(items[order])) - 1, _MATRIX_COLUMNS
    )
    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int32)
    block_offsets = run_offsets(blocks)
    for start, stop in zip(block_offsets, block_offsets[1:]):
        incidence = np.zeros((len(left_mask), columns[stop - 1] + 1), np.float32)
        incidence[set_ids[order[start:stop]], columns[start:stop]] = 1
        overlaps += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int32)
    return overlaps


def _count_fragment_overlaps(segments: pa.RecordBatch, groups: list[slice]) -> dict:
    """Return one row per tile and fragment with the partial overlap counts of the tile's pairs."""
    members = np.column_stack([segments[name].to_numpy() for name in _MEMBER_COLUMNS])
    left_mask, right_mask = members[:, -2:].T.astype(bool)
    offsets, shingles = from_list_array(segments["segment"])
    set_ids = offsets_to_segment_ids(offsets)
    overlaps = []
    for rows in groups:
        span = slice(offsets[rows.start], offsets[rows.stop])
        counts = _count_overlaps(
            shingles[span],
            set_ids[span] - rows.start,
            left_mask[rows],
            right_mask[rows],
        )
        overlaps.append(counts.tobytes())
    group_starts = [rows.start for rows in groups]
    keys = {
        name: segments[name].take(group_starts) for name in [*_TILE_KEY, "fragment"]
    }
    return keys | {
        "members": [members[rows].tobytes() for rows in groups],
        "overlaps": overlaps,
    }


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    The threshold is checked in integer arithmetic, so a pair exactly at the threshold is linked.
    ``count_links`` also counts each document's links, which requires comparing all pairs in each
    neighbourhood. The remaining fields are tuning parameters and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    count_links: bool = False
    fragments: int = 4
    chunk_sets: int = 128
    shard_bytes: int = MAX_SLICE_BYTES
    fan_out: int = FAN_OUT

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each row of ``docs`` to a near-duplicate group.

        Returns doc_id, text_hash, n_shingles, component_id, kept and, with ``count_links``, n_links.
        ``component_id`` is the smallest doc_id in the row's connected component, and is null only
        if all of its ids are null. ``kept`` marks exactly one row per component: a row with that id,
        with ties broken by the smallest text_hash. Null, empty and blank texts are never linked.
        Duplicate rows count as separate documents and are linked like any other copies. Extra
        columns are ignored, texts are never truncated, and empty input produces empty output.
        """
        with workspace(docs.sparkSession) as store:
            doc_sets = self._sets_of(docs, store)
            leader = struct(isnull("doc_id"), "doc_id", "text_hash", "row").alias(
                "leader"
            )
            candidates = doc_sets.filter(size("prefix") > 0)
            unique_sets = store(
                candidates.groupBy("digest", "size").agg(
                    F.min("row").alias("node"),
                    count("*").alias("copies"),
                    F.min(leader).alias("leader"),
                    *(first(name).alias(name) for name in ("prefix", "segments")),
                )
            )
            nodes = self._link(unique_sets, store)
            doc_cols = ["row", *DOCUMENT_KEY, "size"]
            linked = candidates.select(*doc_cols, "digest").join(nodes, "digest")
            singletons = doc_sets.filter(size("prefix") == 0).select(*doc_cols, leader)
            link_count_cols = [
                coalesce("n_links", lit(0)).alias("n_links")
            ] * self.count_links
            return materialize(
                linked.unionByName(singletons, allowMissingColumns=True).select(
                    *DOCUMENT_KEY,
                    col("size").alias("n_shingles"),
                    col("leader.doc_id").alias("component_id"),
                    (col("leader.row") == col("row")).alias("kept"),
                    *link_count_cols,
                )
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _shingles(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        return compute_shingle_sets(shards.unpack_texts(shard), self.shingle_words)

    def _sets_of(self, docs: DataFrame, store: Store) -> DataFrame:
        with workspace(docs.sparkSession) as temp_store:
            text_shards = shards.map_shards(
                docs,
                lambda _, part: shards.pack_texts(part),
                shards.TEXT_FIELDS,
                self.shard_bytes,
            )
            text_shards = temp_store(text_shards)
            levels = shards.compute_frequency_levels(
                text_shards,
                lambda shard: self._shingles(shard)[1],
                _BYTES_PER_WORD,
                self.fan_out,
            )
            shards_with_levels = text_shards.join(temp_store(levels), "shard", "left")
            return store(
                map_batches(shards_with_levels, self._describe_sets, _SET_SCHEMA)
            )

    def _describe_sets(self, batches: Batches) -> Iterator[dict]:
        """Yield each document's prefix and segments, excluding shingles unique to that document.

        Both are empty for a document that shares too few shingles to reach the threshold.
        """
        numerator, denominator = self._ratio
        for shard in shards.iter_shards(batches):
            offsets, hashes = self._shingles(shard)
            levels = shards.look_up_levels(hashes, shard)
            sizes = np.diff(offsets)
            digest_halves = [
                segment_sums(values, offsets, np.uint64)
                for values in (hashes, mix64(hashes))
            ]
            shared_counts = segment_sums(levels > 0, offsets)
            min_overlap = -(-sizes * numerator // denominator)
            prefix_sizes = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
            keep = (levels > 0) & np.repeat(prefix_sizes > 0, sizes)
            hashes, levels, set_ids = (
                hashes[keep],
                levels[keep],
                offsets_to_segment_ids(offsets)[keep],
            )
            doc_indices = np.arange(len(sizes))
            hashes_by_frequency = hashes[np.lexsort((levels, set_ids))]
            prefixes = hashes_by_frequency[
                expand_ranges(np.searchsorted(set_ids, doc_indices), prefix_sizes)
            ]
            segment_ids = set_ids * self.fragments + hash_to_bucket(
                hashes, self.fragments
            )
            segment_offsets = np.searchsorted(
                segment_ids, np.arange(len(sizes) * self.fragments + 1)
            )
            row_offsets = np.arange(len(sizes) + 1)
            yield {
                "row": shard["shard"] * shards.MAX_ROWS_PER_SHARD + doc_indices,
                "doc_id": shard["doc_ids"],
                "text_hash": shard["text_hashes"],
                "size": sizes,
                "digest": to_binary_array(
                    row_offsets * 2, np.column_stack(digest_halves).ravel()
                ),
                "prefix": to_list_array(
                    lengths_to_offsets(prefix_sizes), prefixes.view(np.int64)
                ),
                "segments": to_list_array(
                    row_offsets * self.fragments,
                    to_list_array(segment_offsets, hashes.view(np.int64)),
                ),
            }

    def _link(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return each distinct set's digest, component leader and, with ``count_links``, n_links."""
        members = self._neighbourhoods(sets, store)
        chunk_radius = col("chunks") if self.count_links else lit(1)
        min_chunk = greatest(col("chunk") - chunk_radius, lit(0))
        max_chunk = least(col("chunk") + chunk_radius, col("chunks") - 1)
        links = store(self._compare(members, sets, sequence(min_chunk, max_chunk)))
        roots = components.connected_components(links, store)
        nodes = sets.select("digest", "node", "copies", "leader")
        if self.count_links:
            nodes = components.with_link_counts(nodes, links)
        elif not (unresolved := self._unsettled(members, roots, store)).isEmpty():
            new_links = store(
                self._compare(unresolved, sets, sequence(lit(0), col("highest")))
            )
            if not new_links.isEmpty():
                existing_links = roots.withColumnRenamed("root", "other")
                roots = components.connected_components(
                    existing_links.union(new_links.drop("links")), store
                )
        return components.with_leaders(nodes, roots, store)

    def _chunks(self, num_sets: Column, num_shingles: Column) -> Column:
        required_chunks = greatest(
            num_sets / self.chunk_sets, num_shingles / _CHUNK_SHINGLES
        )
        return least(ceil(required_chunks), num_sets)

    def _neighbourhoods(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return each pivot's members (node, size) with their chunk index and the chunk count."""
        postings = sets.select("node", "size", explode("prefix").alias("shingle"))
        pivots = postings.groupBy("shingle").agg(
            F.min("node").alias("pivot"), count("*").alias("holders")
        )
        pivots = store(pivots.filter(col("holders") > 1))
        members = store(
            postings.join(pivots, "shingle").select("pivot", "node", "size").distinct()
        )
        num_chunks = self._chunks(count("*"), F.sum("size")).alias("chunks")
        members = members.join(store(members.groupBy("pivot").agg(num_chunks)), "pivot")
        return members.withColumn("chunk", pmod(xxhash64("node"), col("chunks")))

    def _unsettled(
        self, members: DataFrame, roots: DataFrame, store: Store
    ) -> DataFrame:
        """Rechunk the neighbourhoods that have uncompared tiles and still span multiple components.

        Members of the smaller components fill the first chunks and are compared with all chunks up
        to ``highest``. Members of the largest component fill the remaining chunks and are compared
        only with the smaller components.
        """
        members_with_roots = store(
            components.with_roots(members.filter(col("chunks") > 2), roots)
        )
        stats = struct(count("*").alias("count"), F.sum("size").alias("size"), "root")
        component_stats = members_with_roots.groupBy("pivot", "root").agg(
            stats.alias("part")
        )
        largest = F.max("part")
        other_totals = [
            F.sum(col("part")[name]) - largest[name] for name in ("count", "size")
        ]
        chunk_counts = component_stats.groupBy("pivot").agg(
            largest["root"].alias("main_root"),
            self._chunks(largest["count"], largest["size"]).alias("mains"),
            self._chunks(*other_totals).alias("strays"),
        )
        other_chunks = col("strays")
        main_chunks = col("mains")
        node_hash = xxhash64("node")
        outside_main = col("root") != col("main_root")
        chunk = when(outside_main, pmod(node_hash, other_chunks)).otherwise(
            other_chunks + pmod(node_hash, main_chunks)
        )
        max_chunk = other_chunks - 1 + when(outside_main, main_chunks).otherwise(0)
        return store(
            members_with_roots.join(
                store(chunk_counts.filter(other_chunks > 0)), "pivot"
            ).select(
                "pivot",
                "node",
                "size",
                chunk.alias("chunk"),
                max_chunk.alias("highest"),
            )
        )

    def _compare(
        self, members: DataFrame, sets: DataFrame, target_chunks: Column
    ) -> DataFrame:
        """Return the links between each member and the members of its ``target_chunks``."""
        segments = col("segments")
        if self.count_links:
            # Append each set's earlier pivots as a segment, so a pair counts only at its first pivot.
            pivots = members.groupBy("node").agg(collect_list("pivot").alias("pivots"))
            sets = sets.join(pivots, "node")
            segments = array_append(
                segments, F.filter("pivots", lambda p: p < col("pivot"))
            )
        tile_segments = (
            members.join(sets.drop("size"), "node")
            .withColumn("partner", explode(target_chunks))
            .withColumn("in_first", expr("int(chunk <= partner)"))
            .withColumn("in_second", expr("int(chunk >= partner)"))
            .select(
                "pivot",
                least("chunk", "partner").alias("first"),
                greatest("chunk", "partner").alias("second"),
                *_MEMBER_COLUMNS,
                posexplode(segments).alias("fragment", "segment"),
            )
        )
        fragment_key = [*_TILE_KEY, "fragment"]
        partials = map_groups(
            tile_segments,
            fragment_key,
            "node",
            _count_fragment_overlaps,
            _PARTIAL_OVERLAP_SCHEMA,
        )
        return map_groups(
            partials, _TILE_KEY, "fragment", self._sum_fragments, components.LINK_SCHEMA
        )

    def _sum_fragments(self, partials: pa.RecordBatch, tiles: list[slice]) -> dict:
        offsets, counts = from_binary_array(partials["overlaps"], np.int32)
        members = partials["members"].to_pylist()
        links = pa.concat_tables(
            self._tile_links(
                members[rows.start], counts[offsets[rows.start] : offsets[rows.stop]]
            )
            for rows in tiles
        )
        return {name: links[name].to_numpy() for name in links.column_names}

    def _tile_links(self, members: bytes, counts: np.ndarray) -> pa.Table:
        columns = np.frombuffer(members, np.int64).reshape(-1, len(_MEMBER_COLUMNS)).T
        nodes, sizes, copies, *side_masks = columns
        left, right = map(np.flatnonzero, side_masks)
        counts = counts.reshape(-1, len(left), len(right))
        overlap = counts[: self.fragments].sum(axis=0, dtype=np.int64)
        numerator, denominator = self._ratio
        is_link = overlap * denominator >= numerator * (
            sizes[left, None] + sizes[right] - overlap
        )
        is_link &= ~counts[self.fragments :].any(axis=0)
        left_idx, right_idx = np.nonzero(
            np.triu(is_link, 1) if np.array_equal(left, right) else is_link
        )
        return components.summarize_links(
            nodes, copies, left[left_idx], right[right_idx]
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``groups``, preserving all columns.

    When linked rows have the same doc_id and text, the one retained is arbitrary.
    """
    keep_flags = groups.groupBy(*DOCUMENT_KEY).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize(keep_flags.filter(~col("all_stay")))
    joined, result_col = join_document_results(docs, duplicate_keys)
    deduplicated = joined.filter(col(result_col).isNull())
    if not duplicate_keys.filter("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(result_col)["one_stays"]).dropDuplicates([result_col])
        )
    return deduplicated.drop(result_col)
