"""Exact substring deduplication across documents, using suffix arrays.

A window is a fixed-length byte substring. Deduplication runs in three stages, all exact:

1. Within each shard, the suffix and LCP arrays group identical windows. Occurrences in later
   documents are marked as duplicates, so a shard emits even the most frequent passage only once.
2. The remaining windows are shuffled for comparison across shards. A window's anchor is its
   minimizer: the smallest hash of its shorter substrings. Identical windows have the same anchor,
   and adjacent windows usually do too, so they are sent as one segment to the anchor's hash range.
   Segments with a globally unique anchor skip the shuffle. In a large corpus the rest go through
   relays, which deduplicate identical segments and forward only the earliest document's copy.
3. Each range builds sorted runs from the segments of all shards, again with suffix arrays, and
   merges the runs by binary search, keeping each window only in its earliest document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from wardlight.llm import arrays, shards
from wardlight.llm.routes import FAN_OUT, Route
from wardlight.llm.runtime import (
    Batches,
    Store,
    batch_by_weight,
    map_batches,
    materialize,
    compute_task_count,
    workspace,
)
from wardlight.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    read_uint64_words,
)
from wardlight.llm.texts import MAX_SLICE_BYTES, Texts

# ``count`` consecutive windows of a document, beginning at byte offset ``start`` within a shard.
_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("shard", "<i8"), ("start", "<i4"), ("count", "<i4")]
)

_BLOCK_FIELDS = (
    "range long, sender long, stretches int, size int, content binary, hashes binary"
)
_DUPLICATE_FIELDS = "shard long, places binary"
_RESULT_FIELDS = (
    "doc_id long, text_hash long, n_bytes long, kept binary, "
    "removed array<struct<start: long, end: long>>"
)
_SEGMENTS_PER_RANGE = 2**16
_CHUNK_BYTES = 8 * 2**20


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. Collisions affect performance, not correctness."""
    words = read_uint64_words(data).copy()
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= words[offset:][: len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _is_later_document(doc_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return doc_ids > arrays.run_minima(doc_ids, bounds)


def _split_duplicate_segments(
    segments: pa.Array, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of segments that also occur in an earlier document, and of the rest."""
    codes = segments.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes)
    is_duplicate = _is_later_document(
        occurrences["doc_id"][order], arrays.run_offsets(codes[order])
    )
    return order[is_duplicate], order[~is_duplicate]


def _group_duplicates_by_shard(occurrences: np.ndarray) -> dict:
    """Group duplicate occurrences into one ``_DUPLICATE_FIELDS`` row per affected shard."""
    occurrences = occurrences.take(
        np.lexsort((occurrences["start"], occurrences["shard"]))
    )
    bounds = arrays.run_offsets(occurrences["shard"])
    spans = np.column_stack([occurrences["start"], occurrences["count"]]).ravel()
    return {
        "shard": occurrences["shard"][bounds[:-1]],
        "places": arrays.to_binary_array(2 * bounds, spans),
    }


def _iter_chunks_by_key(
    key: str, batches: Batches
) -> Iterator[tuple[int, Iterator[list[dict]]]]:
    """Yield each value of the sorted column ``key`` with its blocks, in chunks of a few MB."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for value, blocks in groupby(rows, itemgetter(key)):
        yield value, batch_by_weight(blocks, itemgetter("size"), _CHUNK_BYTES)


def _doc_ids_at_positions(
    doc_ids: pa.Array, texts: Texts, positions: np.ndarray
) -> np.ndarray:
    return doc_ids.fill_null(0).to_numpy()[
        np.searchsorted(texts.offsets, positions, "right") - 1
    ]


class _FirstOccurrenceIndex:
    """Sorted index of one range's windows and their occurrences in the earliest document seen."""

    def __init__(self, window: int):
        self._window = window
        self._windows = np.zeros(0, f"S{window}")
        self._places = np.zeros(0, _OCCURRENCE_DTYPE)

    def add(self, segments: pa.Array, occurrences: np.ndarray) -> Iterator[np.ndarray]:
        """Add text segments to the index and yield the occurrences found to be duplicates."""
        duplicate_indices, first_indices = _split_duplicate_segments(
            segments, occurrences
        )
        yield occurrences[duplicate_indices]
        segments = segments.take(first_indices)
        occurrences = occurrences[first_indices]
        for run in arrays.split_by_weight(
            occurrences["count"] + self._window, MAX_SLICE_BYTES
        ):
            yield self._merge(
                *self._sorted_windows(Texts.of(segments[run]), occurrences[run])
            )

    def _sorted_windows(
        self, run: Texts, occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = run.offsets[:-1]
        suffixes = build_suffix_array(run.data)
        is_window_start = arrays.coverage_mask(
            len(run.data), starts, starts + occurrences["count"]
        )
        positions = suffixes[is_window_start[suffixes]]
        segment_ids = arrays.offsets_to_segment_ids(run.offsets)[positions]
        occurrences = occurrences.take(segment_ids)
        occurrences["start"] += positions - starts[segment_ids]
        occurrences["count"] = 1
        windows = sliding_window_view(run.data, self._window)[positions]
        return windows.view(self._windows.dtype).ravel(), occurrences

    def _merge(self, windows: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        existing_indices = np.arange(len(self._windows))
        insertion_points = np.searchsorted(self._windows, windows)
        order = np.insert(
            existing_indices,
            insertion_points,
            len(existing_indices) + np.arange(len(windows)),
        )
        windows = np.concatenate([self._windows, windows]).take(order)
        occurrences = np.concatenate([self._places, occurrences]).take(order)
        is_duplicate = _is_later_document(
            occurrences["doc_id"], arrays.run_offsets(windows)
        )
        self._windows, self._places = windows.compress(
            ~is_duplicate
        ), occurrences.compress(~is_duplicate)
        return occurrences.compress(is_duplicate)


@dataclass(frozen=True)
class SubstringDedup:
    """Remove every ``window``-byte substring (16 or more) also found under a smaller doc_id.

    To limit skew, an anchor with more than ``hot_anchor`` segments is split: its windows are
    shuffled individually by their own hashes. ``hot_anchor``, ``shard_bytes`` and ``fan_out`` do
    not affect the result.
    """

    window: int = 50
    hot_anchor: int = _SEGMENTS_PER_RANGE // 2
    shard_bytes: int = MAX_SLICE_BYTES
    fan_out: int = FAN_OUT

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, text_hash, n_bytes, the ``kept`` bytes and ``removed`` spans for each row.

        Texts are processed as UTF-8 bytes, so a span boundary may split a character. Windows are
        matched against the original input and never cross documents. Null text is treated as empty.
        Rows with the same doc_id are not deduplicated against each other, and rows with a null
        doc_id are excluded from matching. Other columns are ignored, and empty input gives empty
        output. Task memory scales with the length of the task's longest text.
        """
        schema = f"{shards.TEXT_FIELDS}, repeated binary"
        shards_df = materialize(
            shards.map_shards(docs, self._within_shard, schema, self.shard_bytes)
        )
        with workspace(docs.sparkSession) as store:
            levels_df = shards.compute_frequency_levels(
                shards_df, self._anchors, self.window // 5, self.fan_out
            )
            levels_df = store(levels_df)
            num_candidates = levels_df.agg(F.sum("n_repeated")).first()[0] or 0
            num_ranges = compute_task_count(
                docs.sparkSession, num_candidates, _SEGMENTS_PER_RANGE
            )
            route = Route.to(num_ranges, self.fan_out)
            blocks_df = map_batches(
                shards_df.join(levels_df, "shard"),
                lambda batches: self._deal(batches, route),
                _BLOCK_FIELDS,
            )
            duplicates_df = materialize(self._repeats(blocks_df, route, store))
        by_shard_df = duplicates_df.groupBy("shard").agg(
            collect_list("places").alias("places")
        )
        return map_batches(
            shards_df.join(by_shard_df, "shard", "left"), self._cut, _RESULT_FIELDS
        )

    def _window_starts(self, doc_ids: pa.Array, texts: Texts) -> np.ndarray:
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - self.window + 1
        is_eligible = (ends > starts) & doc_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        return arrays.coverage_mask(
            len(texts.data), starts[is_eligible], ends[is_eligible]
        )

    def _within_shard(self, doc_ids: pa.Array, texts: Texts) -> dict:
        suffixes = build_suffix_array(texts.data)
        matches_previous = (
            build_lcp_array(texts.data, suffixes, self.window) == self.window
        )
        match_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        positions = suffixes[match_indices]
        group_ids = np.cumsum(~matches_previous[match_indices])
        is_window_start = self._window_starts(doc_ids, texts)[positions]
        positions = positions[is_window_start]
        bounds = arrays.run_offsets(group_ids[is_window_start])
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[positions] = _is_later_document(
            _doc_ids_at_positions(doc_ids, texts, positions), bounds
        )
        return shards.pack_texts(texts) | {
            "repeated": np.packbits(is_duplicate).tobytes()
        }

    @staticmethod
    def _unpack(shard: dict) -> tuple[Texts, np.ndarray]:
        texts = shards.unpack_texts(shard)
        bits = np.unpackbits(
            np.frombuffer(shard["repeated"], np.uint8), count=len(texts.data)
        )
        return texts, bits.view(bool)

    def _stretches(
        self, shard: dict
    ) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts and the start, window count and anchor of each unresolved segment."""
        texts, is_duplicate = self._unpack(shard)
        anchor_length = self.window * 9 // 16
        anchors = _sliding_minima(
            _rolling_hashes(texts.data, anchor_length), self.window - anchor_length + 1
        )
        is_unresolved = (self._window_starts(shard["doc_ids"], texts) & ~is_duplicate)[
            : len(anchors)
        ]
        bounds = arrays.run_offsets(anchors, is_unresolved)
        segment_mask = is_unresolved[bounds[:-1]]
        starts = bounds[:-1][segment_mask]
        return (
            texts,
            starts,
            np.diff(bounds)[segment_mask],
            arrays.mix64(anchors[starts]),
        )

    def _anchors(self, shard: dict) -> np.ndarray:
        return self._stretches(shard)[-1]

    def _travellers(self, shard: dict) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return the texts, the candidate cross-shard duplicates and their partitioning hashes."""
        texts, starts, counts, anchors = self._stretches(shard)
        levels = shards.look_up_levels(anchors, shard)
        is_hot = levels > shards.quantize_counts(self.hot_anchor)
        hot_starts = arrays.expand_ranges(starts[is_hot], counts[is_hot])
        is_regular = (levels > 0) & ~is_hot
        starts = starts[is_regular]
        counts = counts[is_regular]
        hashes = anchors[is_regular]
        if len(hot_starts):
            starts = np.append(starts, hot_starts)
            counts = np.append(counts, np.ones_like(hot_starts))
            hashes = np.append(
                hashes,
                arrays.mix64(_rolling_hashes(texts.data, self.window)[hot_starts]),
            )
        occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
        occurrences["doc_id"] = _doc_ids_at_positions(shard["doc_ids"], texts, starts)
        occurrences["shard"], occurrences["start"], occurrences["count"] = (
            shard["shard"],
            starts,
            counts,
        )
        return texts, occurrences, hashes

    def _deal(self, batches: Batches, route: Route) -> Iterator[dict]:
        for shard in shards.iter_shards(batches):
            texts, occurrences, hashes = self._travellers(shard)
            for blocks in self._blocks(
                texts, occurrences["start"], occurrences, hashes, route
            ):
                yield blocks | {"sender": shard["shard"]}

    def _blocks(
        self,
        texts: Texts,
        starts: np.ndarray,
        occurrences: np.ndarray,
        hashes: np.ndarray,
        route: Route,
    ) -> Iterator[dict]:
        """Yield compressed blocks by range: occurrences, then their segments read at ``starts``."""
        order = np.argsort(hashes)
        for chunk in arrays.split_by_weight(
            occurrences["count"][order] + self.window, 2 * MAX_SLICE_BYTES
        ):
            indices = order[chunk]
            headers, range_ids = occurrences.take(indices), arrays.hash_to_bucket(
                hashes[indices], route.ranges
            )
            lengths = headers["count"] + self.window - 1
            payload = texts.data[arrays.expand_ranges(starts[indices], lengths)]
            offsets, bounds = arrays.lengths_to_offsets(lengths), arrays.run_offsets(
                range_ids
            )
            contents = [
                headers[start:end].tobytes()
                + payload[offsets[start] : offsets[end]].tobytes()
                for start, end in zip(bounds, bounds[1:])
            ]
            relay_columns = (
                {"hashes": arrays.to_binary_array(bounds, hashes[indices])}
                if route.onward
                else {}
            )
            yield relay_columns | {
                "range": range_ids[bounds[:-1]],
                "stretches": np.diff(bounds),
                "size": list(map(len, contents)),
                "content": list(map(shards.compress, contents)),
            }

    def _open_blocks(self, blocks: list[dict]) -> tuple[pa.Array, np.ndarray]:
        headers, payloads = [], []
        for block in blocks:
            content = shards.decompress(block["content"], block["size"])
            headers.append(content[: block["stretches"] * _OCCURRENCE_DTYPE.itemsize])
            payloads.append(content[block["stretches"] * _OCCURRENCE_DTYPE.itemsize :])
        occurrences = np.concatenate(headers).view(_OCCURRENCE_DTYPE)
        offsets = arrays.lengths_to_offsets(occurrences["count"] + self.window - 1)
        return arrays.to_binary_array(offsets, np.concatenate(payloads)), occurrences

    def _repeats(self, blocks_df: DataFrame, route: Route, store: Store) -> DataFrame:
        """Find the duplicates across all blocks, keyed by their source shard."""
        if not route.onward:
            by_range_df = blocks_df.drop("sender", "hashes").repartition("range")
            return map_batches(
                by_range_df.sortWithinPartitions("range"),
                self._across,
                _DUPLICATE_FIELDS,
            )
        by_relay_df = blocks_df.withColumn("relay", route.relay()).repartition("relay")
        # Relay output depends on row order, so materialize it to give both branches the same rows.
        relayed_df = store(
            map_batches(
                by_relay_df.sortWithinPartitions("relay"),
                lambda batches: self._relay(batches, route.onward),
                f"{_BLOCK_FIELDS}, {_DUPLICATE_FIELDS}",
            )
        )
        duplicates_df = relayed_df.filter(col("shard").isNotNull()).select(
            "shard", "places"
        )
        forwarded_df = relayed_df.filter(col("shard").isNull()).select(
            *blocks_df.columns
        )
        return duplicates_df.union(self._repeats(forwarded_df, route.onward, store))

    def _relay(self, batches: Batches, route: Route) -> Iterator[dict]:
        for relay_id, chunks in _iter_chunks_by_key("relay", batches):
            for chunk in chunks:
                segments, occurrences = self._open_blocks(chunk)
                hashes = np.frombuffer(
                    b"".join(block["hashes"] for block in chunk), np.uint64
                )
                duplicate_indices, first_indices = _split_duplicate_segments(
                    segments, occurrences
                )
                yield _group_duplicates_by_shard(occurrences[duplicate_indices])
                texts = Texts.of(segments)
                starts = texts.offsets[first_indices]
                for blocks in self._blocks(
                    texts,
                    starts,
                    occurrences[first_indices],
                    hashes[first_indices],
                    route,
                ):
                    yield blocks | {"sender": relay_id}

    def _across(self, batches: Batches) -> Iterator[dict]:
        for _, chunks in _iter_chunks_by_key("range", batches):
            index = _FirstOccurrenceIndex(self.window)
            for chunk in chunks:
                yield _group_duplicates_by_shard(
                    np.concatenate(list(index.add(*self._open_blocks(chunk))))
                )

    def _cut(self, batches: Batches) -> Iterator[dict]:
        for shard in shards.iter_shards(batches):
            texts, is_duplicate = self._unpack(shard)
            if shard["places"] is not None:
                starts, counts = (
                    arrays.from_binary_array(shard["places"], "<i4")[1].reshape(-1, 2).T
                )
                is_duplicate |= arrays.coverage_mask(
                    len(is_duplicate), starts, starts + counts
                )
            starts, ends = arrays.find_true_runs(is_duplicate, texts.offsets)
            is_removed = arrays.coverage_mask(
                len(is_duplicate), starts, ends + self.window - 1
            )
            starts, ends = arrays.find_true_runs(is_removed, texts.offsets)
            span_offsets = np.searchsorted(starts, texts.offsets)
            doc_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
            spans = pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            )
            kept_offsets = (
                texts.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
            )
            yield {
                "doc_id": shard["doc_ids"],
                "text_hash": shard["text_hashes"],
                "n_bytes": np.diff(texts.offsets),
                "kept": arrays.to_binary_array(kept_offsets, texts.data[~is_removed]),
                "removed": arrays.to_list_array(span_offsets, spans),
            }
